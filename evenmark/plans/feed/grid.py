"""Dynamically pivot the feed's current scores into a wide table, based on the stages and slots present."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import quoted
from evenmark.operators.pivot import pivot_top_keys, get_pivot_columns
from evenmark.operators.reviews import get_current_reviews
from evenmark.policy import CANDIDATE_KEY
from evenmark.session import run_concurrently
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir, release_tables, tabled

MAX_GRID_COLUMNS = 12


def feed_score_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    columns: int = MAX_GRID_COLUMNS,
) -> DataFrame:
    """Pivot each candidate's unadjusted scores on stage and slot labels derived from the feed, such as ``mmi_0``.

    Publishes ``score_grid``, with one column for each of the most frequent labels and an ``others`` map, and the
    ``score_grid_labels`` report. Returns the stored labels and scores as arrays, so the schema is the same for any feed.
    """
    reviews = get_current_reviews(read_table(spark, data_dir, "score_entries"))
    scores = reviews.selectExpr(
        *CANDIDATE_KEY, "stage || '_' || slot AS label", "score"
    )
    return _publish_grid(
        scores, f"{resolve_output_dir(spark, out_dir)}/score_grid", columns
    )


def feed_stage_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    columns: int = MAX_GRID_COLUMNS,
) -> DataFrame:
    """Pivot each candidate's median score on the stages present in the feed, so new panels need no code changes.

    Publishes ``stage_grid`` and ``stage_grid_labels``, and returns array columns like :func:`feed_score_grid`.
    """
    reviews = get_current_reviews(read_table(spark, data_dir, "score_entries"))
    medians = reviews.groupBy(*CANDIDATE_KEY, F.col("stage").alias("label")).agg(
        F.expr("median(score) AS score")
    )
    return _publish_grid(
        medians, f"{resolve_output_dir(spark, out_dir)}/stage_grid", columns
    )


def _publish_grid(scores: DataFrame, path: str, columns: int) -> DataFrame:
    scores = tabled(scores)
    pivoted, labels = pivot_top_keys(scores, CANDIDATE_KEY, "label", "score", columns)
    grid, _ = run_concurrently(
        scores.sparkSession,
        partial(publish, pivoted, path),
        partial(publish, labels.withColumnRenamed("rows", "scores"), f"{path}_labels"),
    )
    release_tables(scores)
    columns_by_label = get_pivot_columns(grid)
    return grid.select(
        *CANDIDATE_KEY,
        F.lit(list(columns_by_label)).cast("array<string>").alias("column_labels"),
        F.array(*map(quoted, columns_by_label.values()))
        .cast("array<double>")
        .alias("column_scores"),
        F.map_keys("others").alias("other_labels"),
        F.map_values("others").alias("other_scores"),
    )
