"""Live interview summaries from a stream of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.operators.summaries import interview_summary
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.sources import csv_text
from evenmark.sources.csv_text import IS_ACCEPTED, FILE_ORDER, IS_READABLE
from evenmark.sources.stored import GroupedTable, KeyedTable
from evenmark.streaming.live import StreamingJob
from evenmark.workspace import checkpoint_to_shared_dir

INTERVIEW_SCORE_PATTERN = r"(?s)\A(?=interview_).*_score_[0-9]+\z"


class InterviewSummaries(StreamingJob):
    """Maintains each cohort's unweighted interview summary from its latest readable interview export.

    An export is a full snapshot, so it overwrites all rows of its cohort unless a newer one was already processed.
    """

    name = "interview_summaries"
    source = "export_files"
    source_key = "file_id"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.unreadable = KeyedTable(
            spark, f"{self.folder}/unreadable_files", ["file_id"]
        )
        self.summaries = GroupedTable(
            spark, f"{self.folder}/summaries", COHORT_KEY, bucket_by="cohort_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return csv_text.with_headers(stream.filter("kind = 'interview'"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.unreadable.add(
            batch_id, batch.filter(f"NOT ({IS_READABLE})").drop("header")
        )
        files = csv_text.get_latest_files(batch).selectExpr(
            "*", f"struct({', '.join(FILE_ORDER)}) AS version"
        )
        if self.summaries.last_load is not None:
            stored_versions = self.summaries.groups(
                batch.select(*COHORT_KEY)
            ).withColumnRenamed("version", "stored")
            files = files.join(stored_versions, "cohort_id", "left").filter(
                "stored IS NULL OR version > stored"
            )

        files = files.withColumn(
            "scores_at", csv_text.find_column_positions(INTERVIEW_SCORE_PATTERN)
        )
        scores = F.transform(
            "scores_at", lambda position: cells.number(F.get("fields", position))
        )
        records = csv_text.parse_records(files).withColumn("scores", scores)
        records = checkpoint_to_shared_dir(
            records.select(
                *CANDIDATE_KEY,
                "file_id",
                *interview_summary("scores"),
                "status",
                "version",
            )
        )
        scored_records = records.filter(
            f"{IS_ACCEPTED} AND num_interview_scores > 0"
        ).drop("status", "version")
        self.summaries.replace(
            batch_id, records.select("cohort_id", "version").distinct(), scored_records
        )

    def result(self) -> DataFrame:
        return self.summaries.read()


def stream_export_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the received exports to update each cohort's interview summary to its latest snapshot."""
    return InterviewSummaries(spark, out_dir).replay(data_dir)
