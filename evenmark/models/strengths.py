"""Bradley-Terry strengths from pairwise comparisons within each reviewer's scores.

A reviewer with n reviews implies about n * n comparisons (games), which are never materialised. Wins are derived
from ranks. The update needs the sum of 1 / (p + q) over all opponents q, and 1 / (p + q) equals a short sum of terms
weight * exp(-p * rate) * exp(-q * rate) to within rounding error. Each reviewer's candidates are therefore
aggregated once per rate, and the cost is linear in the number of reviews.
"""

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
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.ranking import add_rank_counts
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.tables import read_application_reviews
from evenmark.workspace import release_tables, materialize_step, tabled

NUM_ITERATIONS = 20

# Maximum number of elements in a task's intermediate array.
BLOCK_SIZE = 2_000_000


def pairwise_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate candidates by how often they outscore others with the same reviewer, so reviewer scale has no effect.

    Each candidate also gets one tied game against a dummy opponent of strength 1, which keeps all strengths finite.
    """
    return fit_strengths(read_application_reviews(spark, data_dir))


def fit_strengths(
    reviews: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return ``games``, ``wins`` and ``strength`` per candidate. Strengths start at 1 and update simultaneously."""
    return solve_per_cohort(
        reviews,
        "cas_id bigint, games bigint, wins double, strength double",
        lambda cohort: _fit_strengths_in_memory(cohort, num_iterations),
        lambda skewed_df: _fit_strengths_distributed(skewed_df, num_iterations),
    )


def reciprocal_terms(low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Return rates and weights such that ``sum(weight * exp(-x * rate)) == 1 / x`` to 14 digits on ``[low, high]``.

    Applies the trapezoid rule to the integral of ``exp(-x * t)``, after substituting ``t = exp(s - exp(-s))``.
    """
    spacing = 0.25
    s = np.arange(-3.5, np.log(36 * high / low) + spacing, spacing)
    rates = np.exp(s - np.exp(-s)) / high
    return rates, spacing * rates * (1 + np.exp(-s))


def _fit_strengths_in_memory(cohort: pa.Table, num_iterations: int) -> dict:
    # Sort so that each reviewer's rows are contiguous and null reviewer IDs come last.
    cohort = cohort.sort_by([("reviewer_id", "ascending"), ("score", "ascending")])
    attributed_reviews = cohort.slice(
        0, cohort.num_rows - cohort["reviewer_id"].null_count
    )
    candidates = factorise(cohort["cas_id"])
    reviewers = factorise(attributed_reviews["reviewer_id"])
    num_candidates = len(candidates.ids)
    candidate_idx = candidates.index[: attributed_reviews.num_rows]

    # A reviewer may have scored a candidate several times; exclude these self-comparisons.
    _, pair_idx, pair_sizes = np.unique(
        reviewers.index * num_candidates + candidate_idx,
        return_inverse=True,
        return_counts=True,
    )
    repeat_counts = pair_sizes[pair_idx]
    games = np.bincount(
        candidate_idx, reviewers.sizes[reviewers.index] - repeat_counts, num_candidates
    ).astype(np.int64)
    wins = np.bincount(
        candidate_idx,
        _mid_ranks(reviewers, attributed_reviews["score"].to_numpy())
        - repeat_counts / 2,
        num_candidates,
    ).astype(float)

    strength = np.ones(num_candidates)
    for _ in range(num_iterations if games.any() else 0):
        exposure = _reciprocal_sums(
            reviewers, strength[candidate_idx]
        ) - repeat_counts / (2 * strength[candidate_idx])
        updated = (wins + 0.5) / (
            1 / (strength + 1) + np.bincount(candidate_idx, exposure, num_candidates)
        )
        strength = np.where(games > 0, updated, 1.0)
    return {
        "cas_id": candidates.ids,
        "games": games,
        "wins": wins,
        "strength": strength,
    }


def _mid_ranks(reviewers: FactorisedColumn, scores: np.ndarray) -> np.ndarray:
    """Return each review's mid-rank within its reviewer: the number of lower scores plus half the equal scores."""
    unique_scores, score_idx = np.unique(scores, return_inverse=True)
    sort_keys = reviewers.index * len(unique_scores) + score_idx
    global_ranks = (
        np.searchsorted(sort_keys, sort_keys, "left")
        + np.searchsorted(sort_keys, sort_keys, "right")
    ) / 2
    return global_ranks - reviewers.starts[reviewers.index]


def _reciprocal_sums(reviewers: FactorisedColumn, strengths: np.ndarray) -> np.ndarray:
    """For each review of strength p, sum 1 / (p + q) over the strengths q of all reviews by the same reviewer."""
    rates, weights = reciprocal_terms(2 * strengths.min(), 2 * strengths.max())
    unique_strengths, strength_idx = np.unique(strengths, return_inverse=True)
    sums = np.zeros(len(strengths))
    for block in np.array_split(
        np.arange(len(rates)), 1 + len(rates) * len(strengths) // BLOCK_SIZE
    ):
        decay = np.exp(np.outer(-unique_strengths, rates[block]))[strength_idx]
        reviewer_terms = np.add.reduceat(decay, reviewers.starts) * weights[block]
        sums += np.einsum("ij,ij->i", decay, reviewer_terms[reviewers.index])
    return sums


def _fit_strengths_distributed(reviews: DataFrame, num_iterations: int) -> DataFrame:
    ranked = add_rank_counts(
        reviews.filter("reviewer_id IS NOT NULL"), REVIEWER_KEY, "score"
    )
    pairs = ranked.groupBy(*CANDIDATE_KEY, "reviewer_id").agg(
        F.expr("count(*) AS times"),
        F.expr("sum(total) - count(*) * count(*) AS games"),
        F.expr("sum(below + tied / 2) - count(*) * count(*) / 2 AS wins"),
    )
    pairs = tabled(pairs)
    totals = pairs.groupBy(*CANDIDATE_KEY).agg(
        F.expr("sum(games) AS games"), F.expr("sum(wins) AS wins")
    )
    players = star_join(
        reviews.select(*CANDIDATE_KEY).distinct(), [totals], CANDIDATE_KEY
    ).fillna(0, ["games", "wins"])
    players = tabled(players.selectExpr("*", "1D AS strength"))

    with held_by(pairs.drop("games", "wins"), CANDIDATE_KEY) as join_on_candidate:
        for _ in range(num_iterations):
            prev_players, players = players, materialize_step(
                _update_strengths,
                players,
                join_on_candidate(players.drop("games", "wins")),
            )
            release_tables(prev_players)
    return players


def _update_strengths(players: DataFrame, rated: DataFrame) -> DataFrame:
    """Run one update. For a candidate of strength p, ``exposure`` is the sum of 1 / (p + q) over all their games."""
    rates, weights = reciprocal_terms(
        *players.selectExpr("2 * min(strength)", "2 * max(strength)").first()
    )
    terms_sql = ", ".join(
        f"struct({rate}D AS rate, {weight}D AS weight)"
        for rate, weight in zip(rates, weights)
    )
    rate_totals = (
        rated.selectExpr("*", f"inline(array({terms_sql}))")
        .groupBy(*REVIEWER_KEY, "rate")
        .agg(F.expr("sum(times * weight * exp(-strength * rate)) AS total"))
    )
    reviewer_terms = tabled(
        rate_totals.groupBy(*REVIEWER_KEY).agg(
            F.expr("sort_array(collect_list(struct(rate, total))) AS field")
        )
    )
    reciprocal_sum_expr = "aggregate(field, 0D, (so_far, term) -> so_far + term.total * exp(-strength * term.rate))"
    exposure = F.expr(
        f"sum(times * ({reciprocal_sum_expr} - times / (2 * strength))) AS exposure"
    )
    players_with_exposure = star_join(
        players,
        [
            null_safe_join(rated, reviewer_terms, REVIEWER_KEY)
            .groupBy(*CANDIDATE_KEY)
            .agg(exposure)
        ],
        CANDIDATE_KEY,
    )
    strength = F.expr(
        "IF(games > 0, (wins + 0.5) / (1 / (strength + 1) + exposure), 1D)"
    )
    return players_with_exposure.withColumn("strength", strength).drop("exposure")
