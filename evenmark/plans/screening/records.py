"""Long-format records and per-candidate details derived from the wide application exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from evenmark.functions import cells, quoted
from evenmark.functions.aggregates import (
    count_low_fits,
    collect_ordered,
    quartiles_for_columns,
    null_if_any_missing,
)
from evenmark.functions.labels import concat_columns
from evenmark.layouts import APPLICATION, COMMENT_FIELDS, PHASE_TWO, VIDEO
from evenmark.operators import columns
from evenmark.operators.adjustment import (
    adjust_scores,
    apply_adjustments,
    compute_reviewer_adjustments,
)
from evenmark.operators.joins import null_safe_join
from evenmark.operators.reshape import (
    pivot_slot_columns,
    union_by_name,
    union_with_source_label,
)
from evenmark.operators.reviews import tidy_letters, tidy_reviews
from evenmark.operators.summaries import repartition_by_candidate
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.sources.csv_files import read_csv, write_csv
from evenmark.sources.sheets import overwrite_year_partitions
from evenmark.sources.tables import APPLICATION_EXPORTS, read_cohorts, read_table
from evenmark.workspace import next_version_path, resolve_output_dir


def tidy_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per application or video slot that has a numeric score."""
    return tidy_reviews(
        read_table(spark, data_dir, "app_exports_video"), [APPLICATION, VIDEO]
    )


def tidy_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per rated reference letter, from both export layouts that include letters."""
    letters_by_layout = {
        layout: tidy_letters(read_table(spark, data_dir, APPLICATION_EXPORTS[layout]))
        for layout in ("video", "votes")
    }
    return union_with_source_label(letters_by_layout, "layout")


def review_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's full comments on their three votes, one row per scored slot."""
    reviews = tidy_reviews(
        read_table(spark, data_dir, "app_exports_votes"), fields=COMMENT_FIELDS
    )
    return reviews.drop("kind", "score")


def slot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each reviewed candidate's adjusted scores and fits into one column per slot."""
    export = read_table(spark, data_dir, "app_exports_votes")
    slot_numbers = [slot.number for slot in APPLICATION.slots(export.columns)]
    return (
        adjust_scores(tidy_reviews(export))
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *pivot_slot_columns({"score": "score_adj", "fit": "fit"}, slot_numbers),
            F.array_join(
                collect_ordered(F.expr("string(int(fit))"), ["slot"]), ","
            ).alias("fit_text"),
        )
    )


def candidate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of each candidate's raw scores, adjusted scores and fits.

    The ``_strict`` columns are null if any fit is missing. The other columns ignore missing fits.
    """
    adjusted = adjust_scores(
        tidy_reviews(read_table(spark, data_dir, "app_exports_video"))
    )
    return (
        repartition_by_candidate(adjusted)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *quartiles_for_columns(["score", "score_adj", "fit"]),
            null_if_any_missing(F.median("fit"), "fit").alias("fit_median_strict"),
            count_low_fits().alias("low_fit"),
            null_if_any_missing(count_low_fits(), "fit").alias("low_fit_strict"),
        )
    )


def stack_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the application reviews of every year, phase and export layout into one table, with adjusted scores.

    Writes Parquet to ``stacked_reviews``, partitioned by year, and returns the full table after the write.
    Years absent from the input are preserved, except for stale rows of cohorts that have moved to another year.
    """
    exports = {
        layout: read_table(spark, data_dir, table)
        for layout, table in APPLICATION_EXPORTS.items()
    }
    reviews_by_layout = {
        layout: tidy_reviews(export, [APPLICATION, PHASE_TWO], ["fit", "vote_yes"])
        for layout, export in exports.items()
    }
    reviews = union_with_source_label(reviews_by_layout, "layout").withColumnRenamed(
        "vote_yes", "interview_vote"
    )
    reviews = reviews.withColumn(
        "layout", F.expr(f"IF(kind = '{PHASE_TWO.name}', kind, layout)")
    )
    # Attach programme and year to the adjustments to avoid a second join on the reviews.
    cohort_columns = ["program_id", "cycle_year"]
    adjustments = compute_reviewer_adjustments(reviews, ["cohort_id", "layout"])
    adjustments = null_safe_join(
        adjustments, read_cohorts(spark, data_dir, *cohort_columns), COHORT_KEY
    )
    stacked = apply_adjustments(
        reviews, adjustments, ["cohort_id", "layout", "reviewer"], cohort_columns
    ).selectExpr(
        "layout",
        *CANDIDATE_KEY,
        "slot",
        *cohort_columns,
        "reviewer",
        "score",
        "score_adj",
        "fit",
        "interview_vote",
    )
    cohorts = union_by_name(export.select(*COHORT_KEY) for export in exports.values())
    return overwrite_year_partitions(
        stacked,
        f"{resolve_output_dir(spark, out_dir)}/stacked_reviews",
        covering=cohorts,
    )


def sheet_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned export, including free text, as CSV for spreadsheet users and report on the round trip.

    Writes a new version under ``cleaned_export``, reads the files back, and returns each candidate's non-null cell
    count, text length and comments, which can be used to check for data loss.
    """
    export = read_table(spark, data_dir, "app_exports_votes")
    text_columns = columns.columns_of_type(export, StringType)
    cleaned = columns.map_columns(export, text_columns, cells.text).distinct()
    path = next_version_path(
        spark, f"{resolve_output_dir(spark, out_dir)}/cleaned_export"
    )
    write_csv(cleaned, path)

    slots = APPLICATION.slots(export.columns)
    comment_columns = [
        slot.columns[field]
        for slot in slots
        for field in COMMENT_FIELDS
        if field in slot.columns
    ]
    non_null_count_expr = " + ".join(
        f"nvl2({quoted(name)}, 1, 0)" for name in text_columns
    )
    char_count_expr = " + ".join(
        f"coalesce(length({quoted(name)}), 0L)" for name in text_columns
    )
    return read_csv(spark, path, cleaned.schema).select(
        *columns.between(cleaned, "cohort_id", "last_name"),
        F.expr(non_null_count_expr).alias("filled_cells"),
        F.expr(char_count_expr).alias("cell_chars"),
        F.nullif(concat_columns(comment_columns, "|"), F.lit("")).alias("all_comments"),
    )
