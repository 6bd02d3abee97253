"""Unpivot the wide interview exports into long-format records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.layouts import ON_SITE
from evenmark.operators.joins import with_group_aggregates
from evenmark.operators.reviews import (
    tidy_panel_reviews,
    tidy_reviews,
    tidy_station_cells,
)
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.tables import read_table


def tidy_panel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record for each panel slot that has both an interviewer and a numeric score."""
    reviews = tidy_panel_reviews(read_table(spark, data_dir, "panel_exports"))
    return reviews.withColumnsRenamed({"kind": "panel", "reviewer": "interviewer"})


def tidy_station_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty station score or fit cell with its parsed, unweighted numeric value.

    Unparseable text is kept with a null numeric value for manual review.
    """
    return tidy_station_cells(read_table(spark, data_dir, "station_exports"))


def station_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's median at every station with the cohort median to show strengths and weaknesses.

    Scores are only compared within a station, so they are not weighted.
    """
    scores = tidy_reviews(
        read_table(spark, data_dir, "station_exports"), [ON_SITE], fields=[]
    )
    medians = scores.groupBy(*CANDIDATE_KEY, F.expr("kind AS station")).agg(
        F.expr("count(*) AS scores"), F.expr("median(score) AS station_median")
    )
    with_cohort_median = with_group_aggregates(
        medians,
        ["cohort_id", "station"],
        F.expr("median(station_median) AS cohort_median"),
    )
    return with_cohort_median.selectExpr(
        "*", "station_median - cohort_median AS lead_over_cohort"
    )
