"""Allocate places by stable matching when candidates are ranked in multiple cohorts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.allocation import stable_allocation
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ordered import RunningTotal, with_window_columns
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.summaries import count_by
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, INTERVIEW_PLACES
from evenmark.session import run_concurrently
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_application_reviews, read_cohorts
from evenmark.workspace import resolve_output_dir, materialize_step, tabled

PERSON_KEY = ("cycle_year", "cas_id")


def place_allocation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    places: int = INTERVIEW_PLACES,
) -> DataFrame:
    """Allocate each cohort's places in rank order, with at most one place per person per year.

    Each person is assigned where they rank best, freeing their other places for lower-ranked candidates. Unplaced
    candidates form each cohort's waiting list. Publishes the result as ``place_allocation``. ``unfilled_places`` lists
    cohorts with remaining capacity, limited to those that have a ranked sheet or deliver through the feed.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cohorts = read_cohorts(spark, data_dir, "cycle_year", "delivery")
    reviews = tabled(
        read_application_reviews(spark, data_dir).select(
            *CANDIDATE_KEY, "reviewer_id", "score"
        )
    )
    adjusted = adjust_scores(reviews, reviewer="reviewer_id")
    candidate_scores = adjusted.groupBy(*CANDIDATE_KEY).agg(
        F.expr("median(score_adj) AS standing")
    )
    ranked = add_rank(
        null_safe_join(candidate_scores, cohorts, COHORT_KEY, "inner"),
        ranking_order("standing"),
        sized_by=reviews,
    )
    sheets = tabled(ranked.select(*CANDIDATE_KEY, "cycle_year", "sheet_rank"))

    placements = materialize_step(stable_allocation, sheets, PERSON_KEY, places)
    outcomes = null_safe_join(
        sheets,
        placements.withColumnRenamed("cohort_id", "placed_cohort_id"),
        PERSON_KEY,
    )
    window_columns = {"waiting_no": RunningTotal("int(placed_cohort_id IS NULL)")}
    allocation = with_window_columns(
        outcomes, COHORT_KEY, ["sheet_rank"], window_columns, sized_by=sheets
    ).selectExpr(
        *sheets.columns,
        "cohort_id <=> placed_cohort_id AS placed",
        "placed_cohort_id",
        "IF(placed_cohort_id IS NULL, waiting_no, NULL) AS waiting_no",
    )

    counts = cohorts.join(
        count_by(sheets, COHORT_KEY, "candidates"), "cohort_id", "left"
    )
    counts = counts.join(
        count_by(placements, COHORT_KEY, "filled"), "cohort_id", "left"
    ).fillna(0, ["candidates", "filled"])
    unfilled = counts.filter(
        f"filled < {places:d} AND (candidates > 0 OR delivery = 'feed')"
    )
    unfilled = unfilled.selectExpr(
        "* EXCEPT (delivery)", f"{places:d} - filled AS unfilled"
    )
    stored_allocation, _ = run_concurrently(
        spark,
        partial(publish, allocation, f"{output_dir}/place_allocation"),
        partial(publish, unfilled, f"{output_dir}/unfilled_places"),
    )
    return stored_allocation
