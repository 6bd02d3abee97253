"""Tests for approximate aggregates and probabilities against exact counts and exhaustive enumeration."""

from collections import defaultdict
from itertools import product
from math import comb
from statistics import median

import pytest

from evenmark.jobs import JOBS
from evenmark.plain_sql import get_sql
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    query_application_reviews,
    assert_rows_equal,
    make_entry,
    collect_sorted,
    run_sql,
    write_table,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT cohort_id, stage, list(score) FROM (SELECT DISTINCT * FROM score_entries)
           WHERE entry_type = 'submit' AND score BETWEEN 0 AND 45 GROUP BY stage, ROLLUP (cohort_id)""",
    )
    scores = {(cohort, stage): values for cohort, stage, values in groups}
    for cohort, stage, n, *quartiles in JOBS["approx_score_quartiles"](
        spark, data_dir
    ).collect():
        values = scores.pop((cohort, stage))
        assert n == len(values)
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values
            assert sum(value < quartile for value in values) <= (fraction + 0.01) * n
            assert sum(value <= quartile for value in values) >= (fraction - 0.01) * n
    assert not scores


def test_approximate_distinct_counts_are_within_tolerance_at_every_rollup_level(
    either, data_dir, tmp_path
):
    _, exact = run_sql(
        data_dir,
        """SELECT stage, date_trunc('week', entered_at)::DATE AS week,
                  count(DISTINCT cas_id), count(DISTINCT reviewer_id)
           FROM score_entries WHERE entry_type = 'submit' GROUP BY ROLLUP (stage, week) ORDER BY ALL""",
    )
    estimates = collect_sorted(
        JOBS["approx_distinct_candidates"](either, data_dir, str(tmp_path))
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    assert read_stored_table(either, f"{tmp_path}/weekly_sketches").count() == sum(
        row[1] is not None for row in exact
    )


def test_clear_chance_matches_exhaustive_bootstrap(spark, data_dir):
    scores = defaultdict(list)
    for cohort, cas_id, score in query_application_reviews(
        data_dir, "cohort_id, cas_id, score_adj"
    ):
        scores[cohort, cas_id].append(score)
    query = f"SELECT cohort_id, cas_id, standing, cut_score FROM ({get_sql('feed_standings')})"
    _, standings = run_sql(data_dir, query)
    expected = []
    for cohort, cas_id, standing, cut_score in standings:
        candidate_scores = scores[cohort, cas_id]
        meets_cut_score = [
            median(resample) >= cut_score
            for resample in product(candidate_scores, repeat=len(candidate_scores))
        ]
        expected.append(
            (
                cohort,
                cas_id,
                standing,
                cut_score,
                sum(meets_cut_score) / len(meets_cut_score),
            )
        )

    actual = collect_sorted(JOBS["shortlist_stability"](spark, data_dir))
    assert_rows_equal(actual, expected)
    assert {row for row in actual if row[-1] in (0, 1)} == {
        row for row in expected if row[-1] in (0, 1)
    }


def test_clear_chance_for_candidate_with_thousands_of_reviews(spark, tmp_path):
    entries = [
        make_entry(slot, slot=slot, score=10.0 + slot % 2) for slot in range(2000)
    ]
    (row,) = JOBS["shortlist_stability"](
        spark, write_table(tmp_path, "score_entries", entries)
    ).collect()
    assert row.clear_chance == pytest.approx(
        sum(comb(2000, high_count) for high_count in range(1000, 2001)) / 2**2000
    )
