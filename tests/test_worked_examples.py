"""Tests for analysis jobs on small inputs with hand-computed results. All people and files are fictional."""

import math
from datetime import timedelta

import pytest

from evenmark.jobs import JOBS
from evenmark.sources.tables import WIDE_EXPORTS
from tests.helpers import (
    SEASON_START,
    assert_rows_equal,
    make_entry,
    export_file,
    collect_sorted,
    write_table,
)

SLOT_PREFIX = "assignments_application_scoring_"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. Wide exports default to one row from an unknown cohort."""

    def run_job(job_name: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in (
            dict.fromkeys(WIDE_EXPORTS.values(), [wide(99, 1)]) | tables
        ).items():
            write_table(tmp_path, name, rows)
        return collect_sorted(JOBS[job_name](spark, str(tmp_path)))

    return run_job


def make_feed(*reviews: tuple, cohort_id: int = 1) -> list[dict]:
    """Build one score entry per (candidate, reviewer, score) tuple, each in a separate slot."""
    return [
        make_entry(
            100 * cohort_id + n,
            cohort_id=cohort_id,
            slot=n,
            cas_id=cas_id,
            reviewer_id=reviewer,
            score=float(score),
        )
        for n, (cas_id, reviewer, score) in enumerate(reviews)
    ]


def wide(cohort_id: int, cas_id: int, *reviews: tuple, **cells: str) -> dict:
    """Build a wide export row with one application slot per (reviewer, score) tuple."""
    for n, (reviewer, score) in enumerate(reviews):
        cells |= {
            f"{SLOT_PREFIX}reviewer_{n}": reviewer,
            f"{SLOT_PREFIX}score_{n}": str(score),
        }
    return {"cohort_id": cohort_id, "cas_id": cas_id, **cells}


def make_cohort(
    cohort_id: int,
    year: int = 2025,
    program_id: int = 1,
    phase: int = 1,
    **extra_fields: object,
) -> dict:
    return {
        "cohort_id": cohort_id,
        "cycle_year": year,
        "program_id": program_id,
        "phase": phase,
        **extra_fields,
    }


# The median is 25. Adjusting reviewer 1 (median 15) by +5 and reviewer 2 (median 35) by -5 gives standings of 20 and 30.
SEVERE_AND_LENIENT_REVIEWS = [(1, 1, 10), (2, 1, 20), (1, 2, 30), (2, 2, 40)]


def test_reviewer_influence_with_fewer_candidates_than_places(run):
    # The cutoff is the lowest standing, 20. Without reviewer 2, candidate 1 would fall to 15.
    actual = run(
        "reviewer_influence",
        score_entries=make_feed(*SEVERE_AND_LENIENT_REVIEWS, (3, 3, 25), (4, None, 25)),
    )
    assert actual == [
        (1, 1, 2, 0, 5, 5, 0, 0),
        (1, 2, 2, 0, 5, 5, 1, 0),
        (1, 3, 1, 1, None, None, 0, 0),
    ]


def test_reviewer_pair_agreement(run):
    # Reviewer 1 scores 10 (the mean of two scores), 20 and 30; reviewer 2 scores 20, 10 and 30.
    reviews = [
        (1, 1, 5),
        (1, 1, 15),
        (2, 1, 20),
        (3, 1, 30),
        (1, 2, 20),
        (2, 2, 10),
        (3, 2, 30),
    ]
    assert_rows_equal(
        run(
            "reviewer_pair_agreement",
            score_entries=make_feed(*reviews, (1, 3, 14), (1, None, 0)),
        ),
        [
            (1, "application", 1, 2, 3, 0.0, 20 / 3, 0.5),
            (1, "application", 1, 3, 1, -4.0, 4.0, None),
            (1, "application", 2, 3, 1, 6.0, 6.0, None),
        ],
    )


def test_percentile_scores_average_ties_and_pool_null_reviewers(run):
    reviews = [
        (1, 1, 10),
        (2, 1, 10),
        (3, 1, 20),
        (4, 1, 30),
        (1, None, 40),
        (2, None, 5),
        (3, 2, 45),
    ]
    assert [
        row[3:]
        for row in run("reviewer_percentile_scores", score_entries=make_feed(*reviews))
    ] == [
        (2, 0.5, 0.25, 0.75),
        (2, 0.25, 0.25, 0.25),
        (2, 0.5625, 0.5, 0.625),
        (1, 0.875, 0.875, 0.875),
    ]


def test_panel_reliability(run):
    # Within-candidate and total variance are 200 and 500 / 3 for raw scores, and 50 and 200 / 3 for adjusted scores.
    actual = run(
        "panel_reliability",
        score_entries=make_feed(*SEVERE_AND_LENIENT_REVIEWS, (3, 3, 25)),
    )
    assert_rows_equal(actual, [(1, "application", 2, 4, -0.2, 0.25)])


def test_adjustment_sensitivity(run):
    # With the full adjustment, candidate 1 rises from 10 to 25 and the others fall from 25 and 35 to 20 and 30.
    # At 75% the first two tie at 21.25, and the lower ID ranks first.
    actual = run(
        "adjustment_sensitivity",
        score_entries=make_feed((1, 1, 10), (2, 2, 25), (3, 2, 35)),
    )
    unchanged = (3, 0, 0.0, 0, 3)
    swapped = (3, 2, 2 / 3, 1, 3)
    assert_rows_equal(
        actual,
        [
            (1, percent, *(swapped if percent > 50 else unchanged))
            for percent in range(0, 101, 25)
        ],
    )


def test_cycle_wide_ranking_pools_cohorts_and_ranks_ties_equally(run):
    entries = (
        make_feed(*SEVERE_AND_LENIENT_REVIEWS)
        + make_feed((1, 1, 40), (3, 1, 30), cohort_id=2)
        + make_feed((3, 1, 0), cohort_id=9)
    )
    assert_rows_equal(
        run(
            "cycle_wide_ranking",
            score_entries=entries,
            cohorts=[make_cohort(1), make_cohort(2)],
        ),
        [
            (2025, 1, 2, 3, 25.0, 3, 0.0),
            (2025, 2, 1, 2, 30.0, 1, 1 / 3),
            (2025, 3, 1, 1, 30.0, 1, 1 / 3),
        ],
    )


def test_ranking_at_deadline(run):
    deadline = SEASON_START + timedelta(days=1)
    on_time_entries = make_feed(*((cas_id, 1, 40 - cas_id) for cas_id in range(1, 29)))
    on_time_entries[-1]["received_at"] = deadline
    late_entry = make_entry(
        1, cas_id=0, score=45.0, received_at=deadline + timedelta(microseconds=1)
    )
    actual = run(
        "ranking_at_deadline",
        score_entries=[*on_time_entries, late_entry],
        cohorts=[make_cohort(1, review_deadline=deadline)],
    )
    assert actual[:2] == [(1, 0, None, None, 45, 1, True), (1, 1, 39, 1, 39, 2, False)]
    assert actual[-2:] == [
        (1, 27, 13, 27, 13, 28, False),
        (1, 28, 12, 28, 12, 29, True),
    ]


def test_reviewer_drift_compares_nonconsecutive_years(run):
    actual = run(
        "reviewer_drift",
        app_exports_video=[wide(1, 1, ("Ana", 10), (None, 20), (None, 30))],
        app_exports_votes=[wide(2, 1, ("ana", 7))],
        app_exports_phased=[
            wide(3, 1, ("Ana", 30), (None, 24)),
            wide(4, 1, ("Ana", 1)),
        ],
        cohorts=[
            make_cohort(1, 2019),
            make_cohort(2, 2022),
            make_cohort(3, 2025),
            make_cohort(4, 2025, phase=2),
        ],
    )
    assert actual == [
        (1, "Ana", 2019, 1, -10, None, None),
        (1, "Ana", 2025, 1, 3, 2019, 13),
        (1, "ana", 2022, 1, 0, None, None),
    ]


def test_discordant_reviews(run):
    # The scores 10, 20, 20, 22, 22 and 40 have quartiles 20 and 22. One review voting both yes and no is not a split vote.
    rows = [
        wide(1, 1, (None, 10), (None, 40)),
        wide(1, 2, (None, 20), (None, 22), vote_yes_score_0="1", vote_no_score_1="2"),
        wide(1, 3, (None, 20), (None, 22), vote_yes_score_0="1", vote_no_score_0="1"),
    ]
    actual = run("discordant_reviews", app_exports_votes=rows)
    assert actual == [(1, 1, 2, 30, 2, True, False), (1, 2, 2, 2, 2, False, True)]


def test_correlation_uses_average_rank_for_ties(run):
    # The mean-centered values are (-2, -1, 3) and (-1, -1, 2), and the centered ranks are (-1, 0, 1) and (-0.5, -0.5, 1).
    rows = [
        wide(
            1,
            x,
            (None, x),
            interview_mmi_1_2_score_0=str(y),
            interview_admin_score_0="5",
        )
        for x, y in [(1, 1), (2, 1), (6, 4)]
    ]
    assert_rows_equal(
        run(
            "application_interview_correlation",
            panel_exports=[*rows, wide(1, 9, interview_admin_score_0="9")],
        ),
        [
            (1, "admin", 3, None, None),
            (1, "mmi", 3, 9 / math.sqrt(14 * 6), 1.5 / math.sqrt(2 * 1.5)),
        ],
    )


def test_returning_candidates_are_compared_with_most_recent_prior_year(run):
    actual = run(
        "returning_candidates",
        app_exports_video=[
            wide(1, 7, (None, 10), interview_video_score_0="1"),
            wide(1, 8),
        ],
        app_exports_votes=[wide(2, 7, (None, 20))],
        app_exports_phased=[wide(3, 7, (None, 30)), wide(4, 7, phase_ii_score_0="35")],
        cohorts=[
            make_cohort(1, 2018, 1),
            make_cohort(2, 2021, 2),
            make_cohort(3, 2025, 1),
            make_cohort(4, 2025, 2),
        ],
    )
    assert actual == [(7, 2021, 2018, 1, 0, 20, 10), (7, 2025, 2021, 2, 1, 32.5, 12.5)]


def test_selection_funnel_counts_candidates_and_distinct_people(run):
    actual = run(
        "selection_funnel",
        app_exports_phased=[
            wide(1, 1, (None, 10)),
            wide(1, 1, (None, 10)),
            wide(1, 2, (None, "n/a")),
            wide(2, 1),
        ],
        station_exports=[
            wide(1, cas_id, interview_admin_score_0="9") for cas_id in (2, 3)
        ],
        cohorts=[make_cohort(1), make_cohort(2, program_id=2)],
    )
    totals = (3, 2, 1, 1, 1 / 3)
    assert actual == [
        (2025, 1, 2, 2, 1, 1, 0.5),
        (2025, 2, 1, 1, 0, 0, 0),
        (2025, None, *totals),
        (None, None, *totals),
    ]


def test_schema_drift_compares_latest_files_across_nonconsecutive_years(run):
    headers = [
        (1, "cas_id,outdated"),
        (1, "cas_id,kept,old"),
        (2, "no id"),
        (3, " KEPT ,new,cas_id"),
    ]
    files = [
        export_file(n, header, cohort_id=cohort_id)
        for n, (cohort_id, header) in enumerate(headers)
    ]
    actual = run(
        "export_schema_drift",
        export_files=files,
        cohorts=[make_cohort(n, 2020 + n) for n in (1, 2, 3)],
    )
    assert actual == [
        (3, "application", "new", 2021, "added"),
        (3, "application", "old", 2021, "removed"),
    ]


def test_header_catalog_parses_column_names(run):
    header = f"{SLOT_PREFIX}phase_ii_score_10,interview_mmi_1-2_remarks_0,interview_x_3,reference_overall_rating_2"
    files = [export_file(1, header), export_file(2, "INTERVIEW_X_3,interview_x_3")]
    assert [row[2:] for row in run("export_header_catalog", export_files=files)] == [
        ("application", None, "score", 10, 1),
        ("interview", "mmi_1-2", "remarks", 0, 1),
        ("profile", None, "interview_x_3", None, 2),
        ("reference", None, "rating", 2, 1),
    ]


def test_unreadable_scores_excludes_numeric_and_missing_values(run):
    row = wide(
        1,
        1,
        ("Ana", " 31,5 "),
        ("Bo", "NA"),
        ("Cy", "-2.50"),
        interview_video_score_1="9/10",
    )
    assert run("unreadable_scores", app_exports_video=[row, row]) == [
        ("video", 1, 1, "application", 0, "Ana", "31,5"),
        ("video", 1, 1, "video", 1, None, "9/10"),
    ]


def test_exclusion_audit_counts_exact_and_case_insensitive_name_matches(run):
    rows = [
        wide(1, cas_id, last_name=name)
        for cas_id, name in enumerate(["Oak", " Oak", "OAK", "elm"])
    ]
    cohorts = [
        make_cohort(n, excluded_last_names=["Oak", "Oak", "Elm", "Yew", None])
        for n in (1, 2)
    ]
    actual = run("exclusion_audit", app_exports_video=rows + rows, cohorts=cohorts)
    assert actual == [(1, "Elm", 0, 1), (1, "Oak", 2, 1), (1, "Yew", 0, 0)]


def test_station_medians_are_not_weighted(run):
    scores = [("10", "15"), ("20", "n/a"), ("26", None)]
    rows = [
        wide(
            1, n, interview_soap_note_score_0=first, interview_soap_note_score_1=second
        )
        for n, (first, second) in enumerate(scores)
    ]
    assert [row[2:] for row in run("station_medians", station_exports=rows)] == [
        ("soap_note", 2, 12.5, 20, -7.5),
        ("soap_note", 1, 20, 20, 0),
        ("soap_note", 1, 26, 20, 6),
    ]
