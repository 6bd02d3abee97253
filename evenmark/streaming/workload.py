"""Streaming jobs for review progress, turnaround times and reviewer sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.ordered import NearestNonNull, with_window_columns
from evenmark.operators.reviews import ENTRY_ORDER, SLOT_KEY
from evenmark.operators.skew import repartition_unless_skewed
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.stored import GroupedTable, KeyedTable, StoredTable, SummedTable
from evenmark.streaming.history import KeyHistory
from evenmark.streaming.live import StreamingJob

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
RESPONSE_WINDOW = "INTERVAL 14 DAYS"
SESSION_GAP = "INTERVAL 30 MINUTES"

DAY_KEY = ("cohort_id", "stage", "entry_day")
TASK_KEY = (*SLOT_KEY, "reviewer_id")


class DailyProgress(StreamingJob):
    """Counts entries per cohort, stage and day, using Spark's state store to deduplicate across batches."""

    name = "daily_progress"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.counts = SummedTable(spark, f"{self.folder}/counts", DAY_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries = stream.selectExpr(
            "entry_id",
            "cohort_id",
            "stage",
            "entry_type",
            "date(entered_at) AS entry_day",
            f"received_at > entered_at + {LATENESS_THRESHOLD} AS late",
        )
        # An entry is new if it was first and last seen in the same batch. Unlike a streaming
        # dropDuplicates, this aggregation collapses large numbers of duplicates before the shuffle.
        grouped = entries.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
            *entries.columns
        )
        return grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.counts.last_load == batch_id:
            # The counts were committed before a restart, but the state store only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        counts = (
            batch.filter("is_new")
            .groupBy(*DAY_KEY)
            .agg(
                F.expr("count_if(entry_type = 'assign') AS assigned"),
                F.expr("count_if(entry_type = 'submit') AS submitted"),
                F.expr("count_if(entry_type = 'retract') AS retracted"),
                F.expr("count_if(late) AS late_entries"),
            )
        )
        self.counts.add(batch_id, counts)

    def result(self) -> DataFrame:
        return self.counts.read()


class ReviewTurnaround(StreamingJob):
    """Matches each assignment to its submission. A submission may arrive before its assignment."""

    name = "review_turnaround"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.history = KeyHistory(
            StoredTable(spark, f"{self.folder}/entries", bucket_by="cohort_id"),
            CANDIDATE_KEY,
        )
        self.assignments = KeyedTable(
            spark, f"{self.folder}/assignments", ["assign_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries = stream.filter(
            "entry_type = 'assign' OR (entry_type = 'submit' AND reviewer_id IS NOT NULL)"
        )
        return self.history.follow(
            entries.selectExpr(
                *TASK_KEY, *ENTRY_ORDER, "entry_type = 'submit' AS is_submit"
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with self.history.recalled(batch, batch_id) as entries:
            self.assignments.add(batch_id, match_assignments_to_submissions(entries))

    def result(self) -> DataFrame:
        return self.assignments.read()


class ReviewerSessions(StreamingJob):
    """Sessionizes submissions. A batch overwrites all sessions of its reviewers, since new entries may merge them."""

    name = "reviewer_sittings"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        submissions_table = StoredTable(
            spark, f"{self.folder}/submits", bucket_by="reviewer_id"
        )
        self.history = KeyHistory(submissions_table, ["reviewer_id"])
        self.sittings = GroupedTable(spark, f"{self.folder}/sittings", ["reviewer_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        submissions = stream.filter("entry_type = 'submit' AND reviewer_id IS NOT NULL")
        return self.history.follow(
            submissions.selectExpr("reviewer_id", *ENTRY_ORDER, *CANDIDATE_KEY)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with self.history.recalled(batch, batch_id) as submissions:
            self.sittings.replace(
                batch_id,
                submissions.select("reviewer_id").distinct(),
                sessionize_submissions(submissions),
            )

    def result(self) -> DataFrame:
        return self.sittings.read()


def match_assignments_to_submissions(entries: DataFrame) -> DataFrame:
    """Match each assignment to the next submission for the same slot and reviewer within ``RESPONSE_WINDOW``.

    A forward-looking window avoids a range join, which would pair every assignment with every submission.
    """
    window_columns = {
        "answer": NearestNonNull(
            "IF(is_submit, struct(entry_id, entered_at), NULL)", after=True
        )
    }
    with_next_submission = with_window_columns(
        entries.distinct(),
        TASK_KEY,
        ["entered_at", "is_submit", "entry_id"],
        window_columns,
        sized_by=entries,
    )
    is_on_time = f"coalesce(answer.entered_at <= entered_at + {RESPONSE_WINDOW}, false)"
    return with_next_submission.filter("NOT is_submit").selectExpr(
        "entry_id AS assign_id",
        "cohort_id",
        "reviewer_id",
        f"IF({is_on_time}, answer.entry_id, NULL) AS submit_id",
        f"IF({is_on_time}, (answer.entered_at - entered_at) DIV INTERVAL 1 SECOND, NULL) AS turnaround_seconds",
        f"NOT {is_on_time} AS overdue",
    )


def sessionize_submissions(submissions: DataFrame) -> DataFrame:
    """Group each reviewer's submissions into sessions, splitting at gaps longer than ``SESSION_GAP``."""
    keys = ["reviewer_id"]
    with_previous = with_window_columns(
        repartition_unless_skewed(submissions, keys).distinct(),
        keys,
        ENTRY_ORDER,
        {"before": NearestNonNull("entered_at")},
        sized_by=submissions,
    )
    session_start = f"IF(entered_at <= before + {SESSION_GAP}, NULL, entered_at)"
    with_session_start = with_window_columns(
        with_previous,
        keys,
        ENTRY_ORDER,
        {"opened_at": NearestNonNull(session_start)},
        sized_by=submissions,
    )
    return with_session_start.groupBy(
        *keys, F.expr(f"coalesce({session_start}, opened_at) AS started_at")
    ).agg(
        F.expr("max(entered_at) AS ended_at"),
        F.expr("count(*) AS submits"),
        F.expr("count(DISTINCT cohort_id, cas_id) AS candidates"),
    )


def stream_daily_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed to count assignments, submissions, retractions and late entries per day."""
    return DailyProgress(spark, out_dir).replay(data_dir)


def stream_review_turnaround(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed to compute assignment turnaround times and flag those with no submission within two weeks."""
    return ReviewTurnaround(spark, out_dir).replay(data_dir)


def stream_reviewer_sittings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed to group each reviewer's submissions into sessions, which helps detect rushed scoring."""
    return ReviewerSessions(spark, out_dir).replay(data_dir)
