"""Sensitivity of the ranking to the adjustment factor, individual reviewers and sampling variation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_cutoff_score, add_rank, ranking_order
from evenmark.operators.reviews import get_current_reviews, filter_by_stage
from evenmark.operators.tallies import (
    add_bootstrap_median_probability,
    add_median_excluding,
    build_histograms,
)
from evenmark.policy import ADJUSTMENT_FACTOR, CANDIDATE_KEY, INTERVIEW_PLACES
from evenmark.sources.tables import read_application_reviews, read_table
from evenmark.workspace import checkpoint_to_shared_dir

FACTOR_PERCENTAGES = (0, 25, 50, 75, 100)


def adjustment_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks and the interview shortlist with the baseline as the adjustment factor goes from 0% to 100%."""
    entries = filter_by_stage(read_table(spark, data_dir, "score_entries"))
    median_columns = ["overall_median", "reviewer_median"]
    reviews = adjust_scores(
        get_current_reviews(entries), reviewer="reviewer_id", keep=median_columns
    )
    map_entries = ", ".join(
        f"{percent}, median(score + (overall_median - reviewer_median) * {percent / 100}D)"
        for percent in FACTOR_PERCENTAGES
    )
    median_scores = reviews.groupBy(*CANDIDATE_KEY).agg(
        F.expr(f"map({map_entries}) AS standings")
    )
    median_scores = median_scores.selectExpr(
        *CANDIDATE_KEY, "explode(standings) AS (factor_pct, standing)"
    )
    ranked = add_rank(
        median_scores,
        ranking_order("standing"),
        ["cohort_id", "factor_pct"],
        sized_by=entries,
    )

    baseline_rank = F.expr(
        f"max(IF(factor_pct = {ADJUSTMENT_FACTOR * 100}, sheet_rank, NULL))"
    )
    with_baseline = ranked.withColumn(
        "usual_rank", baseline_rank.over(Window.partitionBy(*CANDIDATE_KEY))
    )
    return with_baseline.groupBy("cohort_id", "factor_pct").agg(
        F.expr("count(*) AS candidates"),
        F.expr("count_if(sheet_rank != usual_rank) AS moved"),
        F.expr("avg(abs(sheet_rank - usual_rank)) AS mean_shift"),
        F.expr("max(abs(sheet_rank - usual_rank)) AS max_shift"),
        F.expr(
            f"count_if(greatest(sheet_rank, usual_rank) <= {INTERVIEW_PLACES}) AS shortlist_kept"
        ),
    )


def reviewer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each reviewer's leave-one-out effect on candidate scores, and count candidates moved across the cutoff.

    Each candidate's median is recomputed without the reviewer, holding the adjustments and the cutoff fixed.
    """
    adjusted = adjust_scores(
        read_application_reviews(spark, data_dir), reviewer="reviewer_id"
    )
    adjusted = checkpoint_to_shared_dir(
        adjusted.select(*CANDIDATE_KEY, "reviewer_id", "score_adj")
    )
    candidate_histograms = add_cutoff_score(
        build_histograms(adjusted, CANDIDATE_KEY, "score_adj"), "median"
    )
    reviewer_histograms = build_histograms(
        adjusted.filter("reviewer_id IS NOT NULL"),
        [*CANDIDATE_KEY, "reviewer_id"],
        "score_adj",
    )
    joined = null_safe_join(
        reviewer_histograms.selectExpr(*CANDIDATE_KEY, "reviewer_id", "tally AS own"),
        candidate_histograms,
        CANDIDATE_KEY,
    )
    leave_one_out = add_median_excluding(joined, "own", "without").withColumnRenamed(
        "median", "standing"
    )
    return leave_one_out.groupBy("cohort_id", "reviewer_id").agg(
        F.expr("count(*) AS candidates"),
        F.expr("count_if(without IS NULL) AS sole"),
        F.expr("avg(abs(standing - without)) AS mean_shift"),
        F.expr("max(abs(standing - without)) AS max_shift"),
        F.expr("count_if(standing >= cut_score AND without < cut_score) AS lifted"),
        F.expr("count_if(standing < cut_score AND without >= cut_score) AS sunk"),
    )


def shortlist_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's probability of meeting the interview cutoff when reviews are resampled with replacement.

    Uses the closed-form bootstrap (the limit that resampling converges to), so the result has no sampling noise.
    """
    adjusted = adjust_scores(
        read_application_reviews(spark, data_dir), reviewer="reviewer_id"
    )
    candidate_histograms = add_cutoff_score(
        checkpoint_to_shared_dir(
            build_histograms(adjusted, CANDIDATE_KEY, "score_adj")
        ),
        "median",
    )
    probabilities = add_bootstrap_median_probability(
        candidate_histograms, "cut_score", "clear_chance"
    )
    return probabilities.selectExpr(
        *CANDIDATE_KEY, "median AS score_adj_median", "cut_score", "clear_chance"
    )
