"""Audit of results that depend on the order of records in the source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.appearance import index_by_first_appearance
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, INTERVIEW_PLACES
from evenmark.sources import csv_text, record_fields
from evenmark.sources.csv_text import IS_ACCEPTED
from evenmark.sources.raw_exports import unpack_exports
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_latest_exports
from evenmark.workspace import resolve_output_dir, tabled

AUDIT_COLUMNS = (
    *CANDIDATE_KEY,
    "record_no",
    "score_adj_median",
    "file_rank",
    "id_rank",
    "crossed_cut",
    "school",
    "school_level",
)


def file_order_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each cohort's latest application file, comparing tie-breaking by file order with tie-breaking by ID.

    A manually sorted sheet keeps ties in file order, so ``crossed_cut`` flags candidates whose interview place depends
    only on the tie-breaker. The files are unpacked under ``current_exports``. Publishes the result as
    ``file_order_sheets``, and each cohort's schools in order of first appearance as ``school_levels``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    exports = unpack_exports(
        read_latest_exports(spark, data_dir, "application"),
        f"{output_dir}/current_exports",
    )
    school_position = F.get(
        csv_text.find_column_positions(record_fields.SCHOOL_COLUMN_PATTERN), 0
    )
    parsed = exports.records(
        lambda files: record_fields.with_column_positions(files).withColumn(
            "school_at", school_position
        )
    )
    eligible = parsed.filter(IS_ACCEPTED).filter(
        ~F.col("has_second_phase") | record_fields.applied_for_second_phase()
    )
    school = csv_text.cell_at("school_at").alias("school")
    reviews = record_fields.extract_reviews().alias("reviews")
    records = tabled(eligible.select(*CANDIDATE_KEY, "record_no", school, reviews))

    school_levels = index_by_first_appearance(
        records, COHORT_KEY, "school", "record_no", "school_level"
    )
    school_levels = publish(
        school_levels.orderBy("cohort_id", "school_level"),
        f"{output_dir}/school_levels",
    )
    candidates = null_safe_join(
        records.drop("reviews"), school_levels, ["cohort_id", "school"]
    )
    adjusted = adjust_scores(records.selectExpr(*CANDIDATE_KEY, "inline(reviews)"))
    medians = adjusted.groupBy(*CANDIDATE_KEY).agg(
        F.expr("median(score_adj) AS score_adj_median")
    )
    sheet = star_join(candidates, [medians], CANDIDATE_KEY)
    for rank_column, tie_break in {
        "id_rank": "cas_id",
        "file_rank": "record_no",
    }.items():
        sheet = add_rank(
            sheet,
            ranking_order("score_adj_median", tie_break=tie_break),
            name=rank_column,
            sized_by=records,
        )
    crosses_cutoff = F.expr(
        f"(file_rank <= {INTERVIEW_PLACES}) != (id_rank <= {INTERVIEW_PLACES})"
    )
    return publish(
        sheet.withColumn("crossed_cut", crosses_cutoff).select(*AUDIT_COLUMNS),
        f"{output_dir}/file_order_sheets",
    )
