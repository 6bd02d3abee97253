"""Models trained on historical applications to predict interview invitations and scores."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.rowwise import array_mean
from evenmark.layouts import LETTERS, ON_SITE, VOTE_FIELDS
from evenmark.models.training import (
    MAX_ITERATIONS,
    fit_and_reload,
    predict_probabilities,
    report_classification_metrics,
    report_regression_metrics,
)
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.dedupe import deduplicate_by_key
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.profiles import clean_profiles, mark_invited
from evenmark.operators.reshape import slot_values_array
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.summaries import summarise_candidates, recommendation_counts
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, MAX_FIT, MAX_SCORES
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir

_MAX_APPLICATION_SCORE = MAX_SCORES["application"]


class Feature(NamedTuple):
    """A SQL expression and its valid range. Outliers are clipped, and nulls are imputed with the midpoint."""

    value: str
    low: float
    high: float

    def cleaned(self) -> str:
        """Return SQL that evaluates the feature as a non-null double clipped to its range."""
        imputed = f"coalesce({self.value}, {(self.low + self.high) / 2})"
        return f"double(greatest({self.low}, least({self.high}, {imputed})))"


# Names and IDs are excluded from the features.
APPLICATION_FEATURES = {
    "adjusted_median": Feature("score_adj_median", 0, _MAX_APPLICATION_SCORE),
    "lead_over_cohort": Feature(
        "lead", -_MAX_APPLICATION_SCORE, _MAX_APPLICATION_SCORE
    ),
    "fit": Feature("fit_median", 0, MAX_FIT),
    "reviewed": Feature("nvl2(reviews, 1, 0)", 0, 1),
    "gpa": Feature("gpa", 2.5, 4),
    "school_score": Feature("school_score", 0, 5),
    "in_house_rec": Feature("int(in_house_rec <=> true)", 0, 1),
}
VOTE_FEATURES = {
    "yes_share": Feature("onsite_yes / reviews", 0, 1),
    "no_share": Feature("onsite_no / reviews", 0, 1),
    "letter_rating": Feature("letter_rating", 1, 4),
}
FORECAST_PANELS = ("leadership", "preceptor")


def interview_invite_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_new_year: int = 2023,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on years before ``first_new_year`` and predict each later candidate's invitation probability.

    Saves the model under ``invite_model`` and publishes test metrics as ``invite_model_quality``, including
    whether training converged within ``max_iterations``.
    """
    export = read_table(spark, data_dir, "app_exports_votes")
    ratings = slot_values_array(
        LETTERS.slots(export.columns), "rating", cells.letter_grade
    )
    candidates = _build_candidate_summaries(
        spark, data_dir, export, array_mean(ratings).alias("letter_rating")
    )
    candidates = mark_invited(candidates, read_table(spark, data_dir, "panel_exports"))
    features = {**APPLICATION_FEATURES, **VOTE_FEATURES}
    train_df, test_df = _split_examples(candidates, "invited", features, first_new_year)

    output_dir = resolve_output_dir(spark, out_dir)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    predictions, fit_summary = predict_probabilities(
        assembler,
        "invited",
        train_df,
        test_df,
        f"{output_dir}/invite_model",
        max_iterations,
    )
    predictions = predictions.select(*CANDIDATE_KEY, "invited", "probability")
    return report_classification_metrics(
        predictions, "invited", fit_summary, f"{output_dir}/invite_model_quality"
    )


def interview_score_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_new_year: int = 2022,
) -> DataFrame:
    """Predict an invited candidate's mean leadership and preceptor score from application features only.

    Saves the model under ``interview_score_model`` and publishes test metrics as ``interview_score_quality``.
    If the training set is empty, the prediction falls back to the midpoint of the scale.
    """
    export = read_table(spark, data_dir, "panel_exports")
    slots = [
        slot for slot in ON_SITE.slots(export.columns) if slot.kind in FORECAST_PANELS
    ]
    actual_score = array_mean(slot_values_array(slots, "score", cells.number)).alias(
        "actual_score"
    )
    candidates = _build_candidate_summaries(
        spark, data_dir, export, actual_score
    ).filter("actual_score IS NOT NULL")
    train_df, test_df = _split_examples(
        candidates, "actual_score", APPLICATION_FEATURES, first_new_year
    )

    output_dir = resolve_output_dir(spark, out_dir)
    max_score = max(MAX_SCORES[panel] for panel in FORECAST_PANELS)
    train_mean = train_df.selectExpr("avg(actual_score)").first()[0]
    if train_mean is None:
        predictions = test_df.withColumns(
            dict.fromkeys(["predicted_score", "baseline"], F.lit(max_score / 2))
        )
    else:
        stages = [
            VectorAssembler(inputCols=list(APPLICATION_FEATURES), outputCol="features"),
            LinearRegression(
                regParam=0.1, solver="normal", predictionCol="predicted_score"
            ),
        ]
        labelled_df = train_df.selectExpr(
            "*", f"greatest(0, least({max_score}, actual_score)) AS label"
        )
        model = fit_and_reload(
            stages, labelled_df, f"{output_dir}/interview_score_model"
        )
        predictions = model.transform(test_df).withColumn("baseline", F.lit(train_mean))
    predictions = predictions.select(
        *CANDIDATE_KEY, "actual_score", "predicted_score", "baseline"
    )
    return report_regression_metrics(
        predictions, f"{output_dir}/interview_score_quality"
    )


def _build_candidate_summaries(
    spark: SparkSession, data_dir: str, export: DataFrame, extra_col: Column
) -> DataFrame:
    """Return one row per candidate with their cycle year, profile and review summary."""
    adjusted = adjust_scores(
        tidy_reviews(export, fields=["fit", *VOTE_FIELDS]), keep=["overall_median"]
    )
    lead = F.expr(
        f"avg(greatest(0, least({_MAX_APPLICATION_SCORE}, score_adj)) - overall_median) AS lead"
    )
    candidates = clean_profiles(export, extra_col).withColumn(
        "school_score", cells.number("school_score")
    )
    candidates = null_safe_join(
        candidates, read_cohorts(spark, data_dir, "cycle_year"), COHORT_KEY, "inner"
    )
    summary = summarise_candidates(adjusted, lead, *recommendation_counts())
    return star_join(
        deduplicate_by_key(candidates, CANDIDATE_KEY), [summary], CANDIDATE_KEY
    )


def _split_examples(
    candidates: DataFrame,
    label: str,
    features: Mapping[str, Feature],
    first_new_year: int,
) -> tuple[DataFrame, DataFrame]:
    """Compute the features and split into a training set (before ``first_new_year``) and a test set."""
    feature_exprs = (
        f"{feature.cleaned()} AS {name}" for name, feature in features.items()
    )
    examples = checkpoint_to_shared_dir(
        candidates.selectExpr(*CANDIDATE_KEY, "cycle_year", label, *feature_exprs)
    )
    return examples.filter(f"cycle_year < {first_new_year:d}"), examples.filter(
        f"cycle_year >= {first_new_year:d}"
    )
