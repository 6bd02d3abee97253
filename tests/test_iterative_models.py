"""Tests for the iterative scoring models against reference implementations, in single-task and distributed modes."""

import random
from collections import defaultdict
from itertools import permutations
from statistics import median

import numpy as np
import pytest

from evenmark.models.least_squares import fit_effects, least_squares_scores
from evenmark.models.median_polish import median_polish, median_polish_scores
from evenmark.models.per_cohort import REVIEWER_KEY, held_by
from evenmark.models.pools import find_pools
from evenmark.models.strengths import (
    fit_strengths,
    pairwise_strengths,
    reciprocal_terms,
)
from evenmark.operators.joins import null_safe_join
from evenmark.operators.skew import MAX_GROUP_ROWS_CONF
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    query_application_reviews,
    assert_rows_equal,
    make_df,
    collect_sorted,
)

REVIEW_SCHEMA = "cohort_id long, cas_id long, reviewer_id long, score double"

# Edge-case cohorts: a single review, only null reviewer IDs, and one candidate reviewed twice by the same reviewer.
TINY_COHORTS = [
    (20, 1, 5, 9.0),
    (21, 1, None, 9.0),
    (21, 2, None, 4.0),
    (21, 3, None, 4.0),
]
TINY_COHORTS += [(22, 1, 5, 9.0), (22, 1, 5, 3.0)]


@pytest.fixture(scope="module")
def reviews(awkward_dir):
    return query_application_reviews(
        awkward_dir, "cohort_id, cas_id, reviewer_id, score"
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def reference_median_polish(reviews, iterations):
    bias, level = defaultdict(float), {}
    for _ in range(iterations):
        adjusted_scores = group_by_key(
            ((cohort, cas_id), score - bias[cohort, reviewer])
            for cohort, cas_id, reviewer, score in reviews
        )
        previous_level, level = level, {
            key: median(values) for key, values in adjusted_scores.items()
        }
        residuals = group_by_key(
            ((cohort, reviewer), score - level[cohort, cas_id])
            for cohort, cas_id, reviewer, score in reviews
        )
        bias = {key: median(values) for key, values in residuals.items()}
    return [
        (
            *key,
            len(adjusted_scores[key]),
            level[key],
            abs(level[key] - previous_level[key]),
        )
        for key in level
    ]


def reference_strengths(reviews, iterations):
    comparisons = {(cohort, cas_id): [] for cohort, cas_id, _, _ in reviews}
    for (cohort, cas_id, reviewer, score), other in permutations(reviews, 2):
        if (
            (cohort, reviewer) == (other[0], other[2])
            and reviewer is not None
            and cas_id != other[1]
        ):
            comparisons[cohort, cas_id].append(
                (other[:2], (score > other[3]) + (score == other[3]) / 2)
            )
    wins = {
        key: float(sum(result for _, result in outcomes))
        for key, outcomes in comparisons.items()
    }
    strengths = dict.fromkeys(comparisons, 1.0)
    for _ in range(iterations):
        strengths = {
            key: (wins[key] + 0.5)
            / (
                1 / (strengths[key] + 1)
                + sum(
                    1 / (strengths[key] + strengths[opponent])
                    for opponent, _ in outcomes
                )
            )
            for key, outcomes in comparisons.items()
        }
    return [
        (*key, len(comparisons[key]), wins[key], strengths[key]) for key in comparisons
    ]


def reference_effects(reviews):
    effects = {"candidate": [], "reviewer": []}
    for cohort, rows in group_by_key((row[0], row[1:]) for row in reviews).items():
        terms = [
            {("candidate", cas_id), ("reviewer", reviewer)}
            for cas_id, reviewer, _ in rows
        ]
        unknowns = list(set().union(*terms))
        design = np.array(
            [[unknown in term for unknown in unknowns] for term in terms], dtype=float
        )
        scores = np.array([score for *_, score in rows])
        solution = np.linalg.solve(
            design.T @ design + np.eye(len(unknowns)),
            design.T @ (scores - scores.mean()),
        )
        for (role, key), count, effect in zip(unknowns, design.sum(axis=0), solution):
            effects[role].append((cohort, key, int(count), scores.mean(), effect))
    return effects["candidate"], effects["reviewer"]


def test_median_polish(spark, awkward_dir, reviews):
    assert_rows_equal(
        collect_sorted(median_polish_scores(spark, awkward_dir)),
        reference_median_polish(reviews, 10),
    )


def test_median_polish_on_tiny_and_oversized_cohorts(either, reviews):
    rows = reviews + TINY_COHORTS
    assert_rows_equal(
        collect_sorted(median_polish(make_df(either, rows, REVIEW_SCHEMA))),
        reference_median_polish(rows, 10),
    )


def test_pairwise_strengths(spark, awkward_dir, reviews):
    assert_rows_equal(
        collect_sorted(pairwise_strengths(spark, awkward_dir)),
        reference_strengths(reviews, 20),
    )


def test_strengths_on_tiny_and_oversized_cohorts(either, reviews):
    rows = reviews + TINY_COHORTS
    assert_rows_equal(
        collect_sorted(fit_strengths(make_df(either, rows, REVIEW_SCHEMA))),
        reference_strengths(rows, 20),
    )


@pytest.mark.parametrize(("low", "high"), [(2, 2), (0.01, 50), (1e-12, 1e7)])
def test_sum_of_exponentials_approximates_reciprocal(low, high):
    rates, weights = reciprocal_terms(low, high)
    x = np.geomspace(low, high, 2000)
    assert np.abs(np.exp(-np.outer(x, rates)) @ weights * x - 1).max() < 1e-13


def test_least_squares(spark, awkward_dir, reviews, tmp_path):
    candidate_effects, reviewer_effects = reference_effects(reviews)
    expected = [
        (cohort, cas_id, count, mean + effect)
        for cohort, cas_id, count, mean, effect in candidate_effects
    ]
    assert_rows_equal(
        collect_sorted(least_squares_scores(spark, awkward_dir, str(tmp_path))),
        expected,
    )
    assert_rows_equal(
        collect_sorted(read_stored_table(spark, f"{tmp_path}/reviewer_effects")),
        reviewer_effects,
    )


def test_least_squares_on_tiny_and_oversized_cohorts(either):
    rng = random.Random(2)
    rows = [
        (1, n // 2, rng.choice([None, 1, 2, 3]), float(rng.randrange(45)))
        for n in range(30)
    ] + TINY_COHORTS
    for result_df, expected in zip(
        fit_effects(make_df(either, rows, REVIEW_SCHEMA)), reference_effects(rows)
    ):
        assert_rows_equal(collect_sorted(result_df), expected)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_cached_reviews_are_joined_without_reshuffling(spark, reviews, adaptive):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, "5")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    reviews_df = make_df(session, reviews, REVIEW_SCHEMA)
    totals_df = make_df(
        session,
        collect_sorted(reviews_df.groupBy(*REVIEWER_KEY).count()),
        "cohort_id long, reviewer_id long, n long",
    )
    with held_by(reviews_df, REVIEWER_KEY) as join_totals:
        joined_df = join_totals(totals_df)
        assert collect_sorted(joined_df) == collect_sorted(
            null_safe_join(reviews_df, totals_df, REVIEWER_KEY)
        )
        assert (
            "Exchange"
            not in joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("InMemoryRelation")[0]
        )


def test_find_pools_merges_long_chains_into_one_connected_component(either):
    chain = random.Random(4).sample(range(10, 70), 60)
    rows = [
        (1, cas_id, reviewer, 0.0)
        for cas_id in range(59)
        for reviewer in chain[cas_id : cas_id + 2]
    ]
    rows += [(1, 100, 3, 0.0), (1, 100, None, 0.0), (1, 0, None, 0.0), (2, 0, 11, 0.0)]
    expected = [(1, reviewer, 10, 60, 59, 2) for reviewer in chain] + [
        (1, 3, 3, 1, 1, 2),
        (2, 11, 11, 1, 1, 1),
    ]
    assert_rows_equal(
        collect_sorted(find_pools(make_df(either, rows, REVIEW_SCHEMA))), expected
    )
