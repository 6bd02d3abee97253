"""K-means clustering of reviewers by scoring behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.joins import with_group_aggregates
from evenmark.policy import COHORT_KEY
from evenmark.sources.tables import read_application_reviews
from evenmark.workspace import checkpoint_to_shared_dir

NUM_STYLES = 4
MIN_REVIEWS = 5
STYLE_FEATURES = ("leniency", "spread")


def reviewer_styles(
    spark: SparkSession, data_dir: str, *, starts: int = 4, max_iterations: int = 300
) -> DataFrame:
    """Cluster reviewers with enough reviews into four styles by leniency and spread, to target reviewer training.

    Runs k-means to convergence from ``starts`` different seeds and keeps the model with the lowest training cost.
    Styles are numbered from most severe to most lenient; if only one reviewer qualifies, they get style 0.
    """
    reviewers = (
        read_application_reviews(spark, data_dir)
        .groupBy("cohort_id", "reviewer_id")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("sum(score) AS points"),
            F.expr("stddev_pop(score) AS spread"),
        )
    )
    reviewers = with_group_aggregates(
        reviewers, COHORT_KEY, F.expr("sum(points) / sum(reviews) AS cohort_mean")
    )
    reviewers = checkpoint_to_shared_dir(
        reviewers.filter(
            f"reviewer_id IS NOT NULL AND reviews >= {MIN_REVIEWS}"
        ).selectExpr(
            "cohort_id",
            "reviewer_id",
            "reviews",
            "points / reviews - cohort_mean AS leniency",
            "spread",
        )
    )
    num_reviewers, *feature_stats = reviewers.selectExpr(
        "count(*)",
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in STYLE_FEATURES
        ),
    ).first()
    if num_reviewers < 2:
        return reviewers.withColumn("style", F.lit(0))

    standardised = [
        (F.col(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(STYLE_FEATURES, feature_stats)
    ]
    features_df = reviewers.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    fitted_models = (
        KMeans(k=NUM_STYLES, seed=seed, maxIter=max_iterations).fit(features_df)
        for seed in range(starts)
    )
    model = min(fitted_models, key=lambda fitted: fitted.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    style_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(features_df).select(
        *reviewers.columns, F.get(style_by_cluster, "prediction").alias("style")
    )
