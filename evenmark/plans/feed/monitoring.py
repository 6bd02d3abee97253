"""Approximate, bounded-memory metrics for monitoring a very large feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.reviews import IS_VALID_REVIEW
from evenmark.operators.summaries import quartile_aggregates
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir

# Quartile rank error is at most 0.1% of a group's rows; distinct counts have a standard error of 0.8%.
QUARTILE_ACCURACY = 1000
SKETCH_BITS = 14


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all submitted scores, including revisions, per cohort and stage.

    Rows with a null cohort aggregate a stage across all cohorts.
    """
    submissions = read_table(spark, data_dir, "score_entries").filter(IS_VALID_REVIEW)
    scores = submissions.select("entry_id", "cohort_id", "stage", "score").distinct()
    grouped = scores.groupingSets(
        [["cohort_id", "stage"], ["stage"]], "cohort_id", "stage"
    )
    return grouped.agg(*quartile_aggregates("score", accuracy=QUARTILE_ACCURACY))


def approx_distinct_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct counts of scored candidates and reviewers per stage and week.

    Publishes HyperLogLog sketches per stage and week as ``weekly_sketches``. Stage subtotals and the grand
    total, which have null keys, are computed by merging these sketches without rescanning the feed.
    """
    id_columns = {"people": "cas_id", "reviewers": "reviewer_id"}
    submissions = read_table(spark, data_dir, "score_entries").filter(
        "entry_type = 'submit'"
    )
    sketches = submissions.groupBy(
        "stage", F.expr("trunc(date(entered_at), 'week') AS week_start")
    ).agg(
        *(
            F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        )
    )
    stored_sketches = publish(
        sketches, f"{resolve_output_dir(spark, out_dir)}/weekly_sketches"
    )
    return stored_sketches.rollup("stage", "week_start").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_columns
        )
    )
