"""Shared helpers for the forecasting jobs: model training, persistence, scoring and evaluation on held-out data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmark.sources.stored import publish
from evenmark.workspace import checkpoint_to_shared_dir, next_version_path

MAX_ITERATIONS = 200


class Fit(NamedTuple):
    """Training summary: the number of iterations run and whether the optimiser converged."""

    iterations: int
    converged: bool


def fit_and_reload(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame, model_dir: str
) -> PipelineModel:
    """Fit a pipeline, save it as a new version under ``model_dir``, and return the reloaded model.

    Scoring with the reloaded model verifies that the saved artifact is complete.
    """
    path = next_version_path(train_df.sparkSession, model_dir)
    Pipeline(stages=list(stages)).fit(train_df).save(path)
    return PipelineModel.load(path)


def predict_probabilities(
    feature_transformer: Transformer,
    label: str,
    train_df: DataFrame,
    test_df: DataFrame,
    model_dir: str,
    max_iterations: int,
) -> tuple[DataFrame, Fit]:
    """Fit a logistic regression on a boolean label; return ``test_df`` with ``probability`` and the fit summary.

    If the training set is empty, no model is saved and every probability is 0.5.
    """
    if train_df.isEmpty():
        return test_df.withColumn("probability", F.lit(0.5)), Fit(0, False)
    estimator = LogisticRegression(
        regParam=0.01,
        maxIter=max_iterations,
        family="binomial",
        probabilityCol="chances",
    )
    model = estimator.fit(
        feature_transformer.transform(train_df).selectExpr(
            "features", f"double({label}) AS label"
        )
    )
    predictions = fit_and_reload(
        [feature_transformer, model], train_df, model_dir
    ).transform(test_df)
    fit_summary = Fit(
        model.summary.totalIterations, model.summary.totalIterations < max_iterations
    )
    return (
        predictions.select(
            *test_df.columns, vector_to_array("chances")[1].alias("probability")
        ),
        fit_summary,
    )


def report_classification_metrics(
    predictions: DataFrame, label: str, fit_summary: Fit, path: str
) -> DataFrame:
    """Publish classification metrics and convergence status, and return the predictions.

    ROC AUC uses probabilities rounded to four decimals, so the unpartitioned window has at most 10,001 rows.
    """
    predictions = checkpoint_to_shared_dir(predictions)
    bins = predictions.groupBy(F.expr("round(probability, 4) AS step")).agg(
        F.expr(f"double(count_if({label})) AS positives"),
        F.expr(f"double(count_if(NOT {label})) AS negatives"),
        F.expr("sum(probability) AS expected"),
    )
    metrics = bins.withColumn(
        "negatives_so_far", F.sum("negatives").over(Window.orderBy("step"))
    ).selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS rows",
        "sum(positives) / sum(positives + negatives) AS actual_share",
        "sum(expected) / sum(positives + negatives) AS mean_probability",
        "try_divide(sum(positives * (negatives_so_far - negatives / 2)), sum(positives) * sum(negatives)) AS roc_area",
    )
    publish(
        metrics.withColumns(
            {name: F.lit(value) for name, value in fit_summary._asdict().items()}
        ),
        path,
    )
    return predictions


def report_regression_metrics(predictions: DataFrame, path: str) -> DataFrame:
    """Publish error metrics for ``predicted_score`` and ``baseline``, and return the predictions."""
    predictions = checkpoint_to_shared_dir(predictions)
    metrics = predictions.selectExpr(
        "count(*) AS rows",
        "sqrt(avg(pow(predicted_score - actual_score, 2))) AS rmse",
        "sqrt(avg(pow(baseline - actual_score, 2))) AS baseline_rmse",
        "avg(predicted_score - actual_score) AS mean_error",
    )
    publish(metrics, path)
    return predictions.drop("baseline")
