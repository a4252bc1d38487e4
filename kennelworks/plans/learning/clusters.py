"""Cluster breeds by their stay outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import ADOPTION, LONG_STAY_DAYS
from kennelworks.operators.frames import aggregate
from kennelworks.operators.metrics import (
    MIN_SEGMENT_STAYS,
    SEGMENT,
    filter_dogs_and_cats,
)
from kennelworks.session import run_concurrently
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize

# Clustering features: the share of a breed's stays that meet each condition.
SHARE_CONDITIONS = {
    "adoption_share": f"outcome_type = '{ADOPTION}'",
    "transfer_share": "outcome_type = 'Transfer'",
    "owner_share": "outcome_type = 'Return to Owner'",
    "long_share": f"length_of_stay >= {LONG_STAY_DAYS}",
}

# K-means converges to a local optimum, so run it with this many seeds and keep the best fit.
RESTARTS = 3


def assign_clusters(points_df: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence on a materialized DataFrame's ``point`` array column and add ``cluster_id``."""
    distinct_points = sorted(
        row.point for row in points_df.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return points_df.withColumn("cluster_id", position.cast("int") - 1)

    features_df = points_df.withColumn("features", array_to_vector(F.col("point")))

    def fit_kmeans(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300, tol=1e-6
        ).fit(features_df)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost, seed, model

    *_, best_model = min(
        run_concurrently(
            points_df.sparkSession,
            [partial(fit_kmeans, seed) for seed in range(RESTARTS)],
        )
    )
    return (
        best_model.transform(features_df)
        .withColumnRenamed("prediction", "cluster_id")
        .drop("features")
    )


def breed_outcome_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 4
) -> DataFrame:
    """Cluster dog and cat breeds by their outcome distribution and long-stay rate.

    Returns one row per breed with enough stays: its four shares and a zero-based ``cluster_id``. Breeds in
    a cluster have similar outcomes, so what helps one may help the others. Cluster IDs are arbitrary.
    """
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in SHARE_CONDITIONS.items()
    }
    stays_df = Shelter.at(spark, source).stays([*SEGMENT, "outcome_type"])
    breeds_df = aggregate(
        filter_dogs_and_cats(stays_df), SEGMENT, stays="count(*)", **share_exprs
    )
    profiles_df = materialize(
        breeds_df.filter(F.col("stays") >= MIN_SEGMENT_STAYS).drop("stays")
    )
    return assign_clusters(
        profiles_df.withColumn("point", F.array(*SHARE_CONDITIONS)), num_clusters
    ).drop("point")
