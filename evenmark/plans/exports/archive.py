"""Union the raw files of all cohorts into one wide table and extract its reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.layouts import APPLICATION, PHASE_TWO
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.joins import semi_join
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.type_inference import with_inferred_types
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.csv_layouts import read_exports
from evenmark.sources.raw_exports import write_raw_files
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_latest_exports
from evenmark.workspace import next_version_path, resolve_output_dir

# Only spaces should be trimmed from cells, but Spark's CSV reader would also trim tabs.
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_review_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all cohorts' latest application files under standard column names, and return their adjusted reviews.

    Files are unpacked under ``current_exports`` and read with one scan per distinct header. Records are deduplicated
    by candidate, keeping the first. Publishes the union as ``stacked_exports`` (compatible with the wide-export
    operators), a copy with inferred types as ``typed_exports``, and invalid records as ``stack_rejected_records``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    raw_dir = next_version_path(spark, f"{output_dir}/current_exports")
    rejects_dir = f"{output_dir}/stack_rejected_records"
    write_raw_files(read_latest_exports(spark, data_dir, "application"), raw_dir)
    records = read_exports(
        spark, raw_dir, rejects_dir=rejects_dir, with_origin=True, **_NO_TRIM_OPTIONS
    )
    deduplicated = semi_join(
        records,
        records.groupBy(*CANDIDATE_KEY).agg(F.min("position").alias("position")),
    )
    stacked_exports = publish(
        deduplicated.drop("position"), f"{output_dir}/stacked_exports"
    )
    publish(with_inferred_types(stacked_exports), f"{output_dir}/typed_exports")
    return adjust_scores(
        tidy_reviews(stacked_exports, [APPLICATION, PHASE_TWO]), ["cohort_id", "kind"]
    )
