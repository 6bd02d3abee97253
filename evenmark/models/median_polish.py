"""Tukey's median polish of the candidate-by-reviewer score matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.models.per_cohort import (
    REVIEWER_KEY,
    FactorisedColumn,
    held_by,
    factorise,
    solve_per_cohort,
)
from evenmark.operators.joins import anti_join, semi_join
from evenmark.operators.ranking import compute_medians_by_sorting
from evenmark.operators.skew import find_skewed_keys
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.tables import read_application_reviews
from evenmark.workspace import release_tables, materialize_step, tabled

SWEEPS = 10


def median_polish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate scores with ten median polish sweeps, alternating between candidates and reviewers.

    Iterating distinguishes a severe reviewer from one who was assigned weak candidates.
    ``last_change`` is the absolute change in the score during the final sweep.
    """
    return median_polish(read_application_reviews(spark, data_dir))


def median_polish(reviews: DataFrame, num_sweeps: int = SWEEPS) -> DataFrame:
    """Return ``reviews``, ``polished_score`` and ``last_change`` per candidate. Requires at least two sweeps."""
    if num_sweeps < 2:
        raise ValueError("a change can only be measured after two sweeps")
    return solve_per_cohort(
        reviews,
        "cas_id bigint, reviews bigint, polished_score double, last_change double",
        lambda cohort: _polish_in_memory(cohort, num_sweeps),
        lambda skewed_df: _polish_distributed(skewed_df, num_sweeps),
    )


def _group_medians(groups: FactorisedColumn, values: np.ndarray) -> np.ndarray:
    sorted_values = values[np.lexsort((values, groups.index))]
    offsets = groups.starts
    return (
        sorted_values[offsets + (groups.sizes - 1) // 2]
        + sorted_values[offsets + groups.sizes // 2]
    ) / 2


def _polish_in_memory(cohort: pa.Table, num_sweeps: int) -> dict:
    candidates = factorise(cohort["cas_id"])
    reviewers = factorise(cohort["reviewer_id"])
    scores = cohort["score"].to_numpy()
    polished = previous = _group_medians(candidates, scores)
    for _ in range(num_sweeps - 1):
        biases = _group_medians(reviewers, scores - polished[candidates.index])
        previous = polished
        polished = _group_medians(candidates, scores - biases[reviewers.index])
    return {
        "cas_id": candidates.ids,
        "reviews": candidates.sizes,
        "polished_score": polished,
        "last_change": np.abs(polished - previous),
    }


def _polish_distributed(reviews: DataFrame, num_sweeps: int) -> DataFrame:
    def compute_polished_scores(reviews_with_bias: DataFrame) -> DataFrame:
        polished_score = F.expr("median(score - bias) AS polished_score")
        return reviews_with_bias.groupBy(*CANDIDATE_KEY).agg(
            F.expr("count(*) AS reviews"), polished_score
        )

    def compute_biases(residuals: DataFrame) -> DataFrame:
        unskewed_df = (
            residuals if skewed_keys is None else anti_join(residuals, skewed_keys)
        )
        biases = unskewed_df.groupBy(*REVIEWER_KEY).agg(F.expr("median(bias) AS bias"))
        if skewed_keys is None:
            return biases
        return biases.unionByName(
            compute_medians_by_sorting(
                semi_join(residuals, skewed_keys), REVIEWER_KEY, "bias"
            )
        )

    def run_sweep(current_scores: DataFrame) -> DataFrame:
        residuals = join_on_candidate(current_scores).selectExpr(
            *REVIEWER_KEY, "score - polished_score AS bias"
        )
        return compute_polished_scores(join_on_reviewer(compute_biases(residuals)))

    # Residuals are not limited to the discrete scale, so a skewed key may have too many distinct values for one task.
    skewed_keys = find_skewed_keys(reviews, REVIEWER_KEY)
    with held_by(reviews, CANDIDATE_KEY) as join_on_candidate, held_by(
        reviews, REVIEWER_KEY
    ) as join_on_reviewer:
        previous = tabled(
            compute_polished_scores(reviews.selectExpr("*", "0D AS bias"))
        )
        polished = materialize_step(run_sweep, previous)
        for _ in range(num_sweeps - 2):
            release_tables(previous)
            previous, polished = polished, materialize_step(run_sweep, polished)
    joined = polished.join(
        previous.selectExpr(*CANDIDATE_KEY, "polished_score AS earlier"),
        list(CANDIDATE_KEY),
    )
    return joined.selectExpr(
        *polished.columns, "abs(polished_score - earlier) AS last_change"
    )
