"""Reviewer severity and leniency reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmark.functions.aggregates import medians_by_level
from evenmark.functions.rowwise import row_sum
from evenmark.layouts import APPLICATION, VIDEO
from evenmark.operators.adjustment import (
    apply_adjustments,
    rank_by_severity,
    compute_reviewer_adjustments,
    compute_reviewer_quartiles,
)
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank_counts
from evenmark.operators.reshape import union_by_name
from evenmark.operators.reviews import (
    get_current_reviews,
    tidy_panel_reviews,
    tidy_reviews,
)
from evenmark.operators.summaries import repartition_by_candidate
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, PANELS
from evenmark.sources.tables import APPLICATION_EXPORTS, read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir


def reviewer_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cohort's application and video reviewers from severe to lenient, with their adjustments."""
    reviews = tidy_reviews(
        read_table(spark, data_dir, "app_exports_video"), [APPLICATION, VIDEO]
    )
    return rank_by_severity(reviews, ["cohort_id", "kind"]).withColumnRenamed(
        "overall_median", "cohort_median"
    )


def interviewer_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score quartiles and the adjustment per interviewer and panel."""
    reviews = tidy_panel_reviews(
        read_table(spark, data_dir, "panel_exports"), fields=[]
    )
    return compute_reviewer_quartiles(
        reviews, ["cohort_id", "kind"]
    ).withColumnsRenamed(
        {"kind": "panel", "reviewer": "interviewer", "overall_median": "panel_median"}
    )


def panel_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare panel totals with those of legacy reports, which joined adjustments on name without the panel.

    That join fans out: each review by an interviewer on two panels was counted twice, once per adjustment.
    """
    reviews = tidy_panel_reviews(
        read_table(spark, data_dir, "panel_exports"), fields=[]
    )
    adjustments = compute_reviewer_adjustments(
        reviews, ["cohort_id", "kind"]
    ).withColumnRenamed("kind", "corrected_for")
    fanned_out = apply_adjustments(
        reviews, adjustments, ["cohort_id", "reviewer"], ["corrected_for"]
    )
    fanned_out = fanned_out.selectExpr(
        "*", "IF(kind = corrected_for, score_adj, NULL) AS proper"
    )
    correct_columns, fanout_columns = (
        {f"{panel}_{suffix}": panel for panel in PANELS}
        for suffix in ("proper", "mixed")
    )
    medians = (
        repartition_by_candidate(fanned_out)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.expr("count(proper) AS reviews"),
            F.expr("count(*) AS fanout_values"),
            *medians_by_level("proper", "kind", correct_columns),
            *medians_by_level("score_adj", "kind", fanout_columns),
        )
    )
    totals = {
        "total": row_sum(list(correct_columns)),
        "total_fanout": row_sum(list(fanout_columns)),
    }
    return medians.withColumns(totals).drop(*correct_columns, *fanout_columns)


def reviewer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each named reviewer's first-phase leniency per programme, and its change since their last active year."""
    exports = (
        read_table(spark, data_dir, table) for table in APPLICATION_EXPORTS.values()
    )
    reviews = union_by_name(tidy_reviews(export, fields=[]) for export in exports)
    first_phase_cohorts = read_cohorts(
        spark, data_dir, "program_id", "cycle_year", phase=1
    )
    adjustments = compute_reviewer_adjustments(
        null_safe_join(reviews, first_phase_cohorts, COHORT_KEY, "inner"),
        ["program_id", "cycle_year"],
    )
    yearly_leniency = (
        checkpoint_to_shared_dir(adjustments)
        .filter("reviewer IS NOT NULL")
        .selectExpr(
            "program_id",
            "reviewer",
            "cycle_year",
            "reviews",
            "reviewer_median - overall_median AS leniency",
        )
    )
    reviewer_window = Window.partitionBy("program_id", "reviewer").orderBy("cycle_year")
    return yearly_leniency.withColumns(
        {
            "previous_year": F.lag("cycle_year").over(reviewer_window),
            "drift": F.col("leniency") - F.lag("leniency").over(reviewer_window),
        }
    )


def reviewer_percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates by their percentile rank within each reviewer's score distribution.

    Unlike a median shift, this also normalises reviewers who use only a narrow part of the scale.
    """
    reviews = get_current_reviews(read_table(spark, data_dir, "score_entries"))
    ranked = add_rank_counts(reviews, ["cohort_id", "stage", "reviewer_id"], "score")
    percentiles = ranked.selectExpr(
        *CANDIDATE_KEY, "stage", "(below + tied / 2) / total AS percentile"
    )
    return percentiles.groupBy(*CANDIDATE_KEY, "stage").agg(
        F.expr("count(*) AS reviews"),
        *(
            F.expr(f"{statistic}(percentile) AS pct_{statistic}")
            for statistic in ("median", "min", "max")
        ),
    )
