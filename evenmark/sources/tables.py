"""Schemas and readers for the input tables, which share one data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenmark.operators.reviews import get_current_reviews, filter_by_stage
from evenmark.policy import CORE_PANELS
from evenmark.sources import csv_files, csv_text
from evenmark.workspace import exists

# Wide export tables by layout. They have no fixed schema because their slot columns vary.
APPLICATION_EXPORTS = {
    "video": "app_exports_video",
    "votes": "app_exports_votes",
    "phased": "app_exports_phased",
}
INTERVIEW_EXPORTS = {"panel": "panel_exports", "station": "station_exports"}
WIDE_EXPORTS = APPLICATION_EXPORTS | INTERVIEW_EXPORTS

SCHEMAS = {
    "cohorts": """
        cohort_id bigint, program_id bigint, cycle_year int, phase int, track string, delivery string,
        review_deadline timestamp_ntz, excluded_last_names array<string>""",
    "export_files": """
        file_id bigint, cohort_id bigint, kind string, file_path string, exported_at timestamp_ntz,
        received_at timestamp_ntz, csv_text string""",
    "score_entries": """
        entry_id bigint, cohort_id bigint, cas_id bigint, stage string, slot int, entry_type string,
        reviewer_id bigint, score double, fit int, note string, entered_at timestamp_ntz,
        received_at timestamp_ntz""",
    "contacts": """
        cas_id bigint, cycle_year int, first_name string, last_name string, city string, state string,
        pharmacy_school_name_0 string, pharmacy_school_graduation_date_0 string""",
    "state_outlines": """
        point_id bigint, state_name string, state_code string, polygon_no int, point_no int,
        lon double, lat double""",
    "label_rules": "rule_set string, step_no int, find_regex string, replacement string",
    "phase_two_scores": """
        row_id bigint, cohort_id bigint, designation string, last_name string, first_name string,
        pharmacy_school string, gpa double, application_score double, application_fit double, """
    + ", ".join(
        f"{panel}_{n} double, {panel}_fit_{n} double"
        for panel in CORE_PANELS
        for n in (1, 2)
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a directory of files.

    ``export_files`` may also be a directory of raw files; see :func:`csv_files.read_export_folder`.
    """
    path = f"{data_dir}/{name}"
    schema = SCHEMAS.get(name)
    if exists(spark, f"{path}.parquet"):
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            f"{path}.parquet"
        )
    if exists(spark, f"{path}.csv"):
        if schema:
            return csv_files.read_typed_csv(spark, f"{path}.csv", schema)
        return csv_files.read_export(spark, f"{path}.csv")
    if name == "export_files" and exists(spark, path):
        return csv_files.read_export_folder(spark, path)
    raise FileNotFoundError(f"{data_dir} has neither {name}.parquet nor {name}.csv")


def read_application_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current application reviews, after applying all entries in the feed."""
    return get_current_reviews(
        filter_by_stage(read_table(spark, data_dir, "score_entries"))
    )


def read_latest_exports(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read each cohort's latest readable export file of the given kind, with its header."""
    files = read_table(spark, data_dir, "export_files")
    return csv_text.get_latest_files(
        csv_text.with_headers(files.filter(files["kind"] == kind))
    )


def read_cohorts(
    spark: SparkSession, data_dir: str, *columns: str, phase: int | None = None
) -> DataFrame:
    """Read ``cohort_id`` and the given columns from the cohorts table, optionally filtered by phase."""
    cohorts = read_table(spark, data_dir, "cohorts")
    if phase is not None:
        cohorts = cohorts.filter(f"phase = {phase:d}")
    return cohorts.select("cohort_id", *columns)
