"""Joint estimation of candidate and reviewer effects by ridge regression.

Within a cohort, score = mean + candidate effect + reviewer effect, with an L2 penalty of weight 1 on the
effects. Given one set of effects, the other is a regularised mean of the residual scores.
Eliminating the candidate effects by substitution leaves a linear system in the reviewer effects, which is
solved by the conjugate gradient method until the residual is within tolerance.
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
from evenmark.models.training import report_regression_metrics
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, MAX_SCORES
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_application_reviews, read_cohorts
from evenmark.workspace import (
    checkpoint_to_shared_dir,
    resolve_output_dir,
    release_tables,
    tabled,
)

# The solver stops once every reviewer effect is within this tolerance of the regularised mean it should equal.
CONVERGENCE_TOLERANCE = 1e-12


def least_squares_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the score an average reviewer would give each candidate. Publishes ``reviewer_effects``."""
    candidates, reviewers = fit_effects(read_application_reviews(spark, data_dir))
    publish(reviewers, f"{resolve_output_dir(spark, out_dir)}/reviewer_effects")
    return candidates.selectExpr(
        *CANDIDATE_KEY, "reviews", "cohort_mean + effect AS fitted_score"
    )


def overdue_score_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the scores of overdue reviews with a model fitted on the on-time reviews.

    Unseen candidates and reviewers get an effect of zero, and unseen cohorts fall back to the overall mean.
    Publishes error metrics as ``overdue_score_quality``.
    """
    deadlines = read_cohorts(spark, data_dir, "review_deadline")
    reviews = tabled(
        null_safe_join(
            read_application_reviews(spark, data_dir), deadlines, COHORT_KEY, "inner"
        )
    )
    on_time = reviews.filter("entered_at <= review_deadline")
    candidates, reviewers = fit_effects(on_time)

    max_score = MAX_SCORES["application"]
    overall_mean = on_time.selectExpr(f"coalesce(avg(score), {max_score / 2})").scalar()
    overdue = reviews.filter("entered_at > review_deadline").withColumn(
        "baseline", overall_mean
    )
    overdue = null_safe_join(
        overdue, reviewers.select("cohort_id", "cohort_mean").distinct(), COHORT_KEY
    )
    overdue = null_safe_join(
        overdue, reviewers.selectExpr(*REVIEWER_KEY, "effect AS bias"), REVIEWER_KEY
    )
    overdue = null_safe_join(
        overdue, candidates.selectExpr(*CANDIDATE_KEY, "effect AS merit"), CANDIDATE_KEY
    )
    prediction_expr = (
        "coalesce(cohort_mean, baseline) + coalesce(merit, 0) + coalesce(bias, 0)"
    )
    predictions = overdue.selectExpr(
        *CANDIDATE_KEY,
        "slot",
        "reviewer_id",
        "score AS actual_score",
        "baseline",
        f"greatest(0, least({max_score}, {prediction_expr})) AS predicted_score",
    )
    return report_regression_metrics(
        predictions, f"{resolve_output_dir(spark, out_dir)}/overdue_score_quality"
    )


def fit_effects(
    reviews: DataFrame, tolerance: float = CONVERGENCE_TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate and reviewer DataFrames, each with ``reviews``, ``cohort_mean`` and ``effect``."""
    effects = solve_per_cohort(
        reviews,
        "is_reviewer boolean, id bigint, reviews bigint, cohort_mean double, effect double",
        lambda cohort: _fit_in_memory(cohort, tolerance),
        lambda skewed_df: _fit_distributed(skewed_df, tolerance),
    )
    effects = checkpoint_to_shared_dir(effects)
    return (
        effects.filter("NOT is_reviewer")
        .drop("is_reviewer")
        .withColumnRenamed("id", "cas_id"),
        effects.filter("is_reviewer")
        .drop("is_reviewer")
        .withColumnRenamed("id", "reviewer_id"),
    )


def _regularised_means(groups: FactorisedColumn, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups.index, values) / (groups.sizes + 1)


def _fit_in_memory(cohort: pa.Table, tolerance: float) -> dict:
    candidates = factorise(cohort["cas_id"])
    reviewers = factorise(cohort["reviewer_id"])
    scores = cohort["score"].to_numpy()
    centred = scores - scores.mean()

    def reviewer_residual_means(values: np.ndarray) -> np.ndarray:
        """Subtract each candidate's regularised mean, then return the regularised mean per reviewer."""
        return _regularised_means(
            reviewers, values - _regularised_means(candidates, values)[candidates.index]
        )

    weights = reviewers.sizes + 1
    bias = np.zeros(len(reviewers.ids))
    direction = residual = reviewer_residual_means(centred)
    while np.abs(residual).max() > tolerance:
        matvec = direction / weights + reviewer_residual_means(
            direction[reviewers.index]
        )
        sq_norm = weights @ residual**2
        step_size = sq_norm / (weights @ (direction * matvec))
        bias = bias + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + weights @ residual**2 / sq_norm * direction
    merit = _regularised_means(candidates, centred - bias[reviewers.index])
    return {
        "is_reviewer": np.repeat([False, True], [len(merit), len(bias)]),
        "id": pa.concat_arrays([candidates.ids, reviewers.ids]),
        "reviews": np.concatenate([candidates.sizes, reviewers.sizes]),
        "cohort_mean": np.full(len(merit) + len(bias), scores.mean()),
        "effect": np.concatenate([merit, bias]),
    }


def _fit_distributed(reviews: DataFrame, tolerance: float) -> DataFrame:
    reviews = tabled(
        with_group_aggregates(reviews, COHORT_KEY, F.expr("avg(score) AS cohort_mean"))
    )

    def regularised_means(
        df: DataFrame, by: tuple[str, ...], value_expr: str
    ) -> DataFrame:
        mean_col = F.expr(f"sum({value_expr}) / (count(*) + 1) AS mean")
        return df.groupBy(*by, "cohort_mean").agg(
            F.expr("count(*) AS reviews"), mean_col
        )

    with held_by(reviews, CANDIDATE_KEY) as join_on_candidate, held_by(
        reviews, REVIEWER_KEY
    ) as join_on_reviewer:
        merits = regularised_means(
            reviews, CANDIDATE_KEY, "score - cohort_mean"
        ).select(*CANDIDATE_KEY, "mean")
        initial_residuals = regularised_means(
            join_on_candidate(merits), REVIEWER_KEY, "score - cohort_mean - mean"
        )
        state = checkpoint = tabled(
            initial_residuals.selectExpr(
                "* EXCEPT (mean)", "0D effect", "mean residual", "mean direction"
            )
        )
        sq_norm, max_residual = _compute_residual_norms(state)
        while max_residual > tolerance:
            candidate_means = regularised_means(
                join_on_reviewer(state.select(*REVIEWER_KEY, "direction")),
                CANDIDATE_KEY,
                "direction",
            )
            reviewer_means = regularised_means(
                join_on_candidate(candidate_means.select(*CANDIDATE_KEY, "mean")),
                REVIEWER_KEY,
                "mean",
            )
            joined = null_safe_join(
                state, reviewer_means.select(*REVIEWER_KEY, "mean"), REVIEWER_KEY
            )
            prev_checkpoint, checkpoint = checkpoint, tabled(
                joined.selectExpr("* EXCEPT (mean)", "direction - mean AS response")
            )
            release_tables(prev_checkpoint)

            step_size = (
                sq_norm
                / checkpoint.selectExpr(
                    "sum((reviews + 1) * direction * response)"
                ).first()[0]
            )
            update_exprs = (
                f"effect + {step_size}D * direction AS effect",
                f"residual - {step_size}D * response AS residual",
            )
            updated, prev_sq_norm = (
                checkpoint.selectExpr(
                    "* EXCEPT (effect, residual, response)", *update_exprs
                ),
                sq_norm,
            )
            sq_norm, max_residual = _compute_residual_norms(updated)
            state = updated.withColumn(
                "direction", F.expr(f"residual + {sq_norm / prev_sq_norm}D * direction")
            )

        biases = state.select(*REVIEWER_KEY, "effect")
        merits = tabled(
            regularised_means(
                join_on_reviewer(biases), CANDIDATE_KEY, "score - cohort_mean - effect"
            )
        )
    common_cols = ("cohort_id", "reviews", "cohort_mean")
    return merits.selectExpr(
        *common_cols, "cas_id AS id", "mean AS effect", "false AS is_reviewer"
    ).unionByName(
        state.selectExpr(
            *common_cols, "reviewer_id AS id", "effect", "true AS is_reviewer"
        )
    )


def _compute_residual_norms(reviewers: DataFrame) -> tuple[float, float]:
    """Return the weighted sum of squared residuals and the maximum absolute residual."""
    return reviewers.selectExpr(
        "sum((reviews + 1) * residual * residual)", "max(abs(residual))"
    ).first()
