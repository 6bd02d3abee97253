"""Per-cohort sheets that reconcile each candidate's application and interview records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.skew import task_count
from evenmark.plans.exports.inspection import read_export_files
from evenmark.plans.exports.sheet_run import (
    report_file_errors,
    report_record_errors,
    record_lineage_columns,
)
from evenmark.policy import CANDIDATE_KEY
from evenmark.session import run_concurrently
from evenmark.sources import csv_text, record_fields
from evenmark.sources.csv_text import IS_ACCEPTED
from evenmark.sources.record_fields import NAME_COLUMNS, PROFILE_COLUMNS, VOTE_QUESTIONS
from evenmark.sources.sheets import write_per_cohort
from evenmark.sources.stored import publish
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir, tabled

EXPORT_KINDS = ("application", "interview")
DOSSIER_COLUMNS = (
    *CANDIDATE_KEY,
    "found_in",
    *PROFILE_COLUMNS,
    *VOTE_QUESTIONS,
    "scores_agree",
)


def export_candidate_dossier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each candidate's profile and votes from the latest exports, and whether both files' scores match.

    Name and profile values come from the application file, falling back to the interview file when null. Writes the
    sheets, including names, to ``candidate_dossiers``. ``dossier_conflicts`` lists candidates whose application scores
    differ between the files or who have no application record, with both lists of scores. Errors are published as
    ``dossier_unreadable_files`` and ``dossier_rejected_records``.
    """
    files = read_export_files(spark, data_dir).filter(F.col("kind").isin(*EXPORT_KINDS))
    parsed = csv_text.parse_records(
        record_fields.with_column_positions(csv_text.get_latest_files(files))
    )
    candidate_struct = F.struct(
        *record_fields.values(*NAME_COLUMNS, *PROFILE_COLUMNS),
        *record_fields.count_votes(),
        F.sort_array("reviews.score").alias("scores"),
    )
    parsed = parsed.withColumn("reviews", record_fields.extract_reviews())
    records = tabled(
        parsed.select(*record_lineage_columns(), "kind", candidate_struct.alias("said"))
    )

    applications, interviews = (
        records.filter(f"{IS_ACCEPTED} AND kind = '{kind}'").selectExpr(
            *CANDIDATE_KEY, f"said AS {kind}"
        )
        for kind in EXPORT_KINDS
    )
    dossiers = applications.join(interviews, list(CANDIDATE_KEY), "full").selectExpr(
        *CANDIDATE_KEY,
        "nvl2(application, nvl2(interview, 'both', 'application'), 'interview') AS found_in",
        *(
            f"coalesce(application.{name}, interview.{name}) AS {name}"
            for name in (*NAME_COLUMNS, *PROFILE_COLUMNS)
        ),
        *(f"application.{name}" for name in VOTE_QUESTIONS),
        "application.scores = interview.scores AS scores_agree",
        *(f"{kind}.scores AS {kind}_file_scores" for kind in EXPORT_KINDS),
    )
    dossiers = checkpoint_to_shared_dir(
        dossiers.repartitionByRange(task_count(files), *CANDIDATE_KEY)
    )
    conflicts = dossiers.filter("NOT scores_agree OR found_in = 'interview'").drop(
        *PROFILE_COLUMNS, *VOTE_QUESTIONS
    )

    output_dir = resolve_output_dir(spark, out_dir)
    sheets = dossiers.select(*DOSSIER_COLUMNS, *NAME_COLUMNS)
    run_concurrently(
        spark,
        lambda: write_per_cohort(
            sheets, f"{output_dir}/candidate_dossiers", order=["cas_id"], covering=files
        ),
        lambda: write_per_cohort(
            conflicts,
            f"{output_dir}/dossier_conflicts",
            order=["cas_id"],
            covering=files,
        ),
        lambda: publish(
            report_file_errors(files), f"{output_dir}/dossier_unreadable_files"
        ),
        lambda: publish(
            report_record_errors(records), f"{output_dir}/dossier_rejected_records"
        ),
    )
    return dossiers.select(*DOSSIER_COLUMNS)
