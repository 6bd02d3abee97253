"""Tests for reviewer score adjustment and the summaries built on it, using hand-calculated examples."""

import pytest
from pyspark.sql import functions as F

from evenmark.layouts import ON_SITE
from evenmark.operators import profiles, summaries
from evenmark.operators.adjustment import (
    adjust_scores,
    apply_adjustments,
    rank_by_severity,
    compute_reviewer_adjustments,
)
from tests.helpers import make_df, collect_sorted

REVIEW_SCHEMA = "cohort_id long, cas_id long, kind string, slot int, reviewer string, score double, fit double"


@pytest.fixture(scope="module")
def reviews(spark):
    """Return reviews with a median score of 30 overall, 15 for A, 35 for B and 50 for the null reviewer."""
    rows = [
        (1, 0, "A", 10.0, 8.0),
        (2, 0, "A", 20.0, 2.0),
        (1, 1, "B", 30.0, None),
        (2, 1, "B", 40.0, 1.0),
    ]
    rows += [(3, 0, None, 50.0, 5.0)]
    return make_df(
        spark,
        [(1, cas_id, "application", *rest) for cas_id, *rest in rows],
        REVIEW_SCHEMA,
    )


def test_adjustment_is_half_the_difference_between_medians(reviews):
    assert collect_sorted(
        compute_reviewer_adjustments(reviews), "reviewer", "adjustment"
    ) == [("A", 7.5), ("B", -2.5), (None, -10)]


def test_candidate_summary(reviews):
    summary_df = summaries.summarise_candidates(adjust_scores(reviews))
    actual = collect_sorted(
        summary_df,
        "cas_id",
        "score_median",
        "score_adj_median",
        "fit_median",
        "low_fit",
    )
    assert actual == [(1, 20, 22.5, 8, 0), (2, 30, 32.5, 1.5, 2), (3, 50, 40, 5, 0)]
    strict_df = summaries.summarise_candidates(
        adjust_scores(reviews), skip_missing=False
    )
    assert collect_sorted(strict_df, "cas_id", "fit_median", "low_fit") == [
        (1, None, None),
        (2, 1.5, 2),
        (3, 5, 0),
    ]


def test_cohorts_are_adjusted_independently_and_grouping_is_optional(reviews):
    other_cohort_df = reviews.withColumns(
        {"cohort_id": F.lit(2), "score": F.col("score") * 3}
    )
    ungrouped_scores = collect_sorted(
        adjust_scores(reviews.drop("cohort_id"), by=[]), "score_adj"
    )
    assert ungrouped_scores == [(17.5,), (27.5,), (27.5,), (37.5,), (40,)]
    assert (
        collect_sorted(
            adjust_scores(reviews.union(other_cohort_df)).filter("cohort_id = 1"),
            "score_adj",
        )
        == ungrouped_scores
    )


def test_zero_factor_or_single_reviewer_leaves_scores_unchanged(reviews):
    assert adjust_scores(reviews, factor=0).filter("score != score_adj").isEmpty()
    assert (
        adjust_scores(reviews.filter("reviewer = 'A'"))
        .filter("score != score_adj")
        .isEmpty()
    )


def test_partial_join_key_fans_out_rows(spark):
    reviews_df = make_df(
        spark,
        [(1, 1, kind, 0, "X", 10.0, None) for kind in ("mmi", "residents")],
        REVIEW_SCHEMA,
    )
    adjustments_df = compute_reviewer_adjustments(reviews_df, ["cohort_id", "kind"])
    assert (
        apply_adjustments(
            reviews_df, adjustments_df, ["cohort_id", "kind", "reviewer"]
        ).count()
        == 2
    )
    assert (
        apply_adjustments(reviews_df, adjustments_df, ["cohort_id", "reviewer"]).count()
        == 4
    )


def test_ranks_reviewers_by_severity(reviews):
    ranked_df = rank_by_severity(reviews, ["cohort_id"])
    assert collect_sorted(ranked_df, "severity_rank", "reviewer", "score_p25") == [
        (1, "A", 12.5),
        (2, "B", 32.5),
        (3, None, 50),
    ]


def test_totals_treat_missing_review_kind_as_zero_and_list_video_remarks_first(
    spark, reviews
):
    video_df = make_df(spark, [(1, 2, "video", 1, "C", 9.0, 7.0)], REVIEW_SCHEMA)
    applicants_df = make_df(
        spark, [(1, 1), (1, 2), (1, 4)], "cohort_id long, cas_id long"
    )
    adjusted_df = adjust_scores(reviews.union(video_df), ["cohort_id", "kind"])
    totals_df = summaries.add_applicant_totals(
        applicants_df, adjusted_df, *summaries.remark_aggregates(";")
    )
    assert collect_sorted(
        totals_df, "cas_id", "score", "score_adj", "remarks", "low_remarks"
    ) == [
        (1, 20, 22.5, None, None),
        (2, 39, 41.5, "7;2;1", 2),
        (4, 0, 0, None, None),
    ]


def test_only_case_and_note_stations_are_weighted(spark):
    column_names = [
        f"interview_{station}_score_0"
        for station in ("ice_breaker", "case_uti", "soap_note")
    ]
    df = make_df(
        spark, [("20", "20", "x")], ", ".join(f"{name} string" for name in column_names)
    )
    scores = summaries.weighted_station_scores(ON_SITE.slots(column_names), F.lit(1.15))
    assert df.select(scores).first()[0] == [20, 23, None]


def test_interest_weights_are_preserved_when_choices_are_missing(spark):
    rows = [
        (1, "Cardiology", "Not Specified", "Oncology"),
        (2, None, "Not Specified", "NA"),
    ]
    interest_schema = ", ".join(
        f"custom_field_{name} string" for name in profiles.INTEREST_COLUMNS
    )
    export_df = make_df(spark, rows, f"cas_id long, {interest_schema}")
    applicants_df = export_df.select("cas_id", *profiles.clean_interest_columns())
    assert collect_sorted(
        profiles.explode_weighted_interests(applicants_df, ["cas_id"])
    ) == [(1, 1, "Oncology"), (1, 3, "Cardiology")]
    abbreviated_df = applicants_df.selectExpr(
        "*",
        *(f"left({name}, 4) AS {name}_abbrev" for name in profiles.INTEREST_COLUMNS),
    )
    assert collect_sorted(abbreviated_df.select(profiles.concat_interests())) == [
        ("Card, Onco",),
        (None,),
    ]


def test_exclusions_are_case_sensitive_and_per_cohort(spark):
    rows = [(1, " Oak"), (1, "oak"), (1, None), (2, "Oak"), (9, "Oak")]
    export_df = make_df(spark, rows, "cohort_id long, last_name string")
    cohorts_df = make_df(
        spark,
        [(1, ["Oak", None]), (2, None)],
        "cohort_id long, excluded_last_names array<string>",
    )
    assert (
        collect_sorted(profiles.drop_excluded_candidates(export_df, cohorts_df))
        == rows[1:]
    )
