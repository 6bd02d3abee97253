"""Score adjustment for lenient and severe reviewers.

A reviewer whose median is below the overall median is considered severe, and a fraction of the difference is
added to each of their scores; lenient reviewers are adjusted down in the same way. The correction is partial because
the reviewer may simply have been assigned weaker candidates. Reviews with a null reviewer count as one reviewer's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions.aggregates import quartiles
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank
from evenmark.operators.selection import (
    exact_quantiles,
    score_quartiles,
    scores_are_continuous,
)
from evenmark.policy import ADJUSTMENT_FACTOR, COHORT_KEY


def compute_reviewer_adjustments(
    reviews: DataFrame,
    by: Sequence[str] = COHORT_KEY,
    reviewer: str = "reviewer",
    *,
    factor: float = ADJUSTMENT_FACTOR,
    also: Sequence[Column] = (),
    continuous: bool = False,
) -> DataFrame:
    """Compute ``reviews``, ``reviewer_median``, ``overall_median`` and ``adjustment`` per group and reviewer.

    ``also`` lists additional per-reviewer aggregates. Set ``continuous`` for scores that are not on a discrete
    scale; both medians are then computed exactly without collecting a group's distinct scores in a single task.
    """
    reviewer_key = [*by, reviewer]
    review_count = F.expr("count(*) AS reviews")
    if continuous or scores_are_continuous(reviews):
        group_stats = exact_quantiles(
            reviews, by, "score", {"overall_median": 0.5}
        ).drop("n")
        medians = exact_quantiles(
            reviews, reviewer_key, "score", {"reviewer_median": 0.5}
        ).drop("n")
        reviewer_stats = null_safe_join(
            reviews.groupBy(*reviewer_key).agg(review_count, *also),
            medians,
            reviewer_key,
        )
    else:
        # Emit each review once for its reviewer and once for its group, so both medians take one scan and one shuffle.
        stacked = reviews.selectExpr(
            f"* EXCEPT ({reviewer})",
            f"stack(2, true, {reviewer}, false) AS (_own, {reviewer})",
        )
        medians = stacked.groupBy(*reviewer_key, "_own").agg(
            review_count, F.expr("median(score) AS reviewer_median"), *also
        )
        # Filtering on the count prevents predicate pushdown, which would split the shared aggregation in two.
        reviewer_stats, group_stats = (
            medians.filter(f"int(_own) * reviews {op} 0").drop("_own")
            for op in (">", "=")
        )
        group_stats = group_stats.selectExpr(*by, "reviewer_median AS overall_median")
    adjustment_expr = f"(overall_median - reviewer_median) * {factor}D AS adjustment"
    return null_safe_join(reviewer_stats, group_stats, by).selectExpr(
        "*", adjustment_expr
    )


def apply_adjustments(
    reviews: DataFrame,
    adjustments: DataFrame,
    join_keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``score_adj`` and the ``keep`` columns from ``adjustments`` to each review.

    If ``join_keys`` is not the full key of ``adjustments``, the join fans out to one row per matching adjustment.
    """
    joined = null_safe_join(
        reviews, adjustments.selectExpr(*join_keys, "adjustment", *keep), join_keys
    )
    return joined.selectExpr("* EXCEPT (adjustment)", "score + adjustment AS score_adj")


def adjust_scores(
    reviews: DataFrame,
    by: Sequence[str] = COHORT_KEY,
    reviewer: str = "reviewer",
    *,
    factor: float = ADJUSTMENT_FACTOR,
    keep: Sequence[str] = (),
    continuous: bool = False,
) -> DataFrame:
    """Add ``score_adj`` to each review, comparing reviewers within each group."""
    adjustments = compute_reviewer_adjustments(
        reviews, by, reviewer, factor=factor, continuous=continuous
    )
    return apply_adjustments(reviews, adjustments, [*by, reviewer], keep)


def compute_reviewer_quartiles(
    reviews: DataFrame, by: Sequence[str], *also: Column
) -> DataFrame:
    """Like :func:`compute_reviewer_adjustments`, but return each reviewer's score quartiles instead of the median."""
    if not scores_are_continuous(reviews):
        return compute_reviewer_adjustments(
            reviews, by, also=[*quartiles("score", "score_"), *also]
        ).drop("reviewer_median")
    reviewer_key = [*by, "reviewer"]
    quartiles_df = score_quartiles(
        reviews, reviewer_key, "score", "score_"
    ).withColumnRenamed("n", "reviews")
    return null_safe_join(
        quartiles_df,
        compute_reviewer_adjustments(reviews, by, also=also).drop(
            "reviews", "reviewer_median"
        ),
        reviewer_key,
    )


def rank_by_severity(reviews: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each reviewer's quartiles, median fit and adjustment, ranked from most to least severe."""
    reviewers = compute_reviewer_quartiles(
        reviews, by, F.expr("median(fit) AS fit_median")
    )
    return add_rank(
        reviewers, ["score_median", F.asc_nulls_last("reviewer")], by, "severity_rank"
    )
