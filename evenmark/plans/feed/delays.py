"""Latency and duration statistics for the feed. Times are continuous, so quartiles use a selection algorithm."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.box_plots import compute_box_plots
from evenmark.operators.selection import exact_quartiles_for_columns
from evenmark.policy import CANDIDATE_KEY
from evenmark.session import run_concurrently
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir, release_tables, tabled


def feed_delay_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact box plots of entry arrival delay in microseconds, per cohort and overall (null ``cohort_id``).

    Negative delays indicate clock skew at the sender and are retained. Publishes the box plot statistics as
    ``delay_boxes``, and the entries beyond the whiskers as ``delay_outliers``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    entries = read_table(spark, data_dir, "score_entries")
    delay_expr = f"{_microseconds_between('entered_at', 'received_at')} AS delay"
    delays = tabled(entries.selectExpr("cohort_id", "entry_id", delay_expr).distinct())
    with_overall_group = delays.withColumn(
        "cohort_id", F.expr("explode(array(cohort_id, NULL))")
    )
    box_stats, outliers = compute_box_plots(with_overall_group, ["cohort_id"], "delay")
    published, _ = run_concurrently(
        spark,
        partial(publish, box_stats, f"{output_dir}/delay_boxes"),
        partial(publish, outliers, f"{output_dir}/delay_outliers"),
    )
    release_tables(delays)
    return published


def stage_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-stage quartiles of the seconds from a candidate's first assignment to their first and last score.

    Only candidates with both an assignment and a submission are included, and revisions count as submissions. The
    result shows how much time to allow for each stage.
    """
    event_times = (
        read_table(spark, data_dir, "score_entries")
        .groupBy(*CANDIDATE_KEY, "stage")
        .agg(
            F.expr("min(entered_at) FILTER (WHERE entry_type = 'assign') AS assigned"),
            F.expr(
                "min(entered_at) FILTER (WHERE entry_type = 'submit') AS first_score"
            ),
            F.expr(
                "max(entered_at) FILTER (WHERE entry_type = 'submit') AS last_score"
            ),
        )
    )
    columns = ["first_score", "last_score"]
    durations = event_times.selectExpr(
        "stage",
        *(
            f"{_microseconds_between('assigned', name)} / 1e6 AS {name}"
            for name in columns
        ),
    )
    return exact_quartiles_for_columns(
        tabled(durations.filter("first_score IS NOT NULL")), ["stage"], columns
    )


def _microseconds_between(start: str, end: str) -> str:
    # Unlike timestampdiff, subtraction does not convert TIMESTAMP_NTZ values through the session time zone.
    return f"bigint(CAST({end} - {start} AS decimal(19, 6)) * 1000000)"
