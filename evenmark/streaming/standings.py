"""Streaming jobs for candidate standings, reviewer adjustments and low-fit alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.adjustment import compute_reviewer_adjustments
from evenmark.operators.joins import star_join
from evenmark.operators.ranking import top_n_per_group
from evenmark.operators.reviews import (
    ENTRY_ORDER,
    IS_VALID_REVIEW,
    SLOT_STATE_COLUMNS,
    get_current_reviews,
    get_latest_entries,
)
from evenmark.operators.skew import repartition_unless_skewed
from evenmark.operators.summaries import count_by
from evenmark.policy import CANDIDATE_KEY, CORE_PANELS, LOW_FIT_THRESHOLD, STAGE_KEY
from evenmark.sources.stored import (
    GroupedTable,
    KeyedTable,
    StoredTable,
    open_slot_table,
)
from evenmark.streaming.history import KeyHistory
from evenmark.streaming.live import StreamingJob


class CandidateStanding(StreamingJob):
    """Maintains each candidate's open slots, review counts and scores. A batch upserts only its own candidates."""

    name = "candidate_standing"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.history = KeyHistory(
            open_slot_table(spark, f"{self.folder}/slots"), CANDIDATE_KEY
        )
        self.standings = KeyedTable(spark, f"{self.folder}/standings", CANDIDATE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.history.follow(stream.selectExpr(*SLOT_STATE_COLUMNS))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        aggregations = (
            F.expr("count_if(entry_type = 'assign') AS open_slots"),
            F.expr(f"count_if({IS_VALID_REVIEW}) AS reviews"),
            F.expr(
                f"count_if({IS_VALID_REVIEW} AND fit <= {LOW_FIT_THRESHOLD}) AS low_fit"
            ),
            F.expr(
                f"median(score) FILTER (WHERE {IS_VALID_REVIEW} AND stage = 'application') AS application_median"
            ),
            F.expr(
                f"sum(score) FILTER (WHERE {IS_VALID_REVIEW} AND stage IN {CORE_PANELS}) AS interview_total"
            ),
        )
        with self.history.recalled(batch, batch_id) as entries:
            slots = get_latest_entries(
                repartition_unless_skewed(entries, CANDIDATE_KEY)
            )
            self.standings.add(
                batch_id, slots.groupBy(*CANDIDATE_KEY).agg(*aggregations)
            )

    def result(self) -> DataFrame:
        return self.standings.read()


class ReviewerAdjustments(StreamingJob):
    """Maintains each reviewer's adjustment. A batch overwrites every affected stage, since its medians all shift."""

    name = "reviewer_adjustments"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.history = KeyHistory(
            open_slot_table(spark, f"{self.folder}/slots"), STAGE_KEY
        )
        self.adjustments = GroupedTable(spark, f"{self.folder}/adjustments", STAGE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.history.follow(stream.selectExpr(*SLOT_STATE_COLUMNS))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with self.history.recalled(batch, batch_id) as entries:
            adjustments = compute_reviewer_adjustments(
                get_current_reviews(entries), STAGE_KEY, "reviewer_id"
            )
            adjustments = adjustments.withColumnRenamed(
                "overall_median", "cohort_median"
            )
            self.adjustments.replace(
                batch_id, entries.select(*STAGE_KEY).distinct(), adjustments
            )

    def result(self) -> DataFrame:
        return self.adjustments.read()


class LowFitAlerts(StreamingJob):
    """Maintains one alert per candidate rated low-fit by at least two reviewers. Late ratings update the alert."""

    name = "low_fit_alerts"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.history = KeyHistory(
            StoredTable(spark, f"{self.folder}/low_ratings", bucket_by="cohort_id"),
            CANDIDATE_KEY,
        )
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", CANDIDATE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        low_ratings = stream.filter(
            f"entry_type = 'submit' AND reviewer_id IS NOT NULL AND fit <= {LOW_FIT_THRESHOLD}"
        )
        sort_key = F.struct(*ENTRY_ORDER).alias("given")
        return self.history.follow(
            low_ratings.select(*CANDIDATE_KEY, "reviewer_id", sort_key)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with self.history.recalled(batch, batch_id) as ratings:
            self.alerts.add(batch_id, self._alerts_from(ratings))

    @staticmethod
    def _alerts_from(ratings: DataFrame) -> DataFrame:
        first_ratings = ratings.groupBy(*CANDIDATE_KEY, "reviewer_id").agg(
            F.expr("min(given) AS given")
        )
        first_two_reviewers = (
            top_n_per_group(first_ratings, CANDIDATE_KEY, ["given"], 2)
            .groupBy(*CANDIDATE_KEY)
            .agg(
                F.expr("min_by(reviewer_id, place) AS first_reviewer"),
                F.expr("max_by(reviewer_id, place) AS second_reviewer"),
                F.expr("max(given.entered_at) AS alert_at"),
            )
        )
        alerts = star_join(
            first_two_reviewers,
            [count_by(first_ratings, CANDIDATE_KEY, "low_reviewers")],
            CANDIDATE_KEY,
        )
        return alerts.filter("low_reviewers >= 2")

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_candidate_standing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed to update each candidate's standing as reviews are assigned, submitted, revised and retracted."""
    return CandidateStanding(spark, out_dir).replay(data_dir)


def stream_reviewer_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed to update reviewer adjustments, so that strict and lenient reviewers are identified early."""
    return ReviewerAdjustments(spark, out_dir).replay(data_dir)


def stream_low_fit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed to raise an alert when a second reviewer gives a candidate a low fit rating."""
    return LowFitAlerts(spark, out_dir).replay(data_dir)
