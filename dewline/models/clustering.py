"""Cluster sensors by median temperature and humidity to find groups that could share rules."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from dewline.models.training import feature_vector
from dewline.operators.readings import unpivot_finite_metrics
from dewline.scaling.ranks import compute_medians
from dewline.schemas import METRICS, SENSOR_KEYS
from dewline.sources.workspace import cached, materialize

PROFILE_FEATURES = ("t_median", "h_median")

_SENSORS_PER_TASK = 500_000
_SEEDS = range(10)


def build_sensor_profiles(readings: DataFrame) -> DataFrame:
    """Compute the exact median temperature and humidity of each sensor that has finite values for both."""
    metric_values = unpivot_finite_metrics(
        readings.filter(col("sensor_id").isNotNull()), SENSOR_KEYS
    )
    medians = compute_medians(metric_values, [*SENSOR_KEYS, "metric"], range_width=0.25)
    profiles = (
        medians.groupBy(*SENSOR_KEYS).pivot("metric", list(METRICS)).max("median")
    )
    return profiles.toDF(*SENSOR_KEYS, *PROFILE_FEATURES).dropna()


def cluster_sensor_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised profiles. Assignments are deterministic."""
    profiles = materialize(profiles)
    max_abs_exprs = (F.max(F.abs(name)) for name in PROFILE_FEATURES)
    distinct_count, *max_abs_values = profiles.agg(
        count_distinct(*PROFILE_FEATURES), *max_abs_exprs
    ).first()
    num_clusters = min(distinct_count, num_clusters)
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))

    # Apply max-abs scaling first so that squaring cannot overflow. Z-scores are scale-invariant.
    t_scaled, h_scaled = (
        col(name) / (max_abs or 1.0)
        for name, max_abs in zip(PROFILE_FEATURES, max_abs_values)
    )
    moments = (
        agg_func(column)
        for column in (t_scaled, h_scaled)
        for agg_func in (avg, stddev_pop)
    )
    t_mean, t_stddev, h_mean, h_stddev = profiles.agg(*moments).first()
    z_scores = [
        (t_scaled - t_mean) / (t_stddev or 1.0),
        (h_scaled - h_mean) / (h_stddev or 1.0),
    ]
    features = feature_vector(z_scores)
    # K-means initialisation samples by row position, so partitioning and order must depend only on the values.
    points = (
        profiles.groupBy(*PROFILE_FEATURES)
        .agg(count("*").alias("sensors"))
        .repartition(math.ceil(distinct_count / _SENSORS_PER_TASK), *PROFILE_FEATURES)
        .sortWithinPartitions(*PROFILE_FEATURES)
        .withColumn("features", features)
    )
    with cached(points):
        model = _fit_kmeans(points, num_clusters)
        empty_cluster_ids = [
            cluster_id
            for cluster_id, size in enumerate(model.summary.clusterSizes)
            if not size
        ]
    assignments = model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
    for cluster_id in empty_cluster_ids:
        assignments = _fill_empty_cluster(assignments, z_scores, model, cluster_id)
    return assignments


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with each seed until no cluster is empty.

    The model may have fewer clusters than requested if an outlier makes the other z-scores identical.
    """
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        weightCol="sensors",
        predictionCol="cluster_id",
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model


def _fill_empty_cluster(
    assignments: DataFrame, z_scores: list[Column], model: KMeansModel, cluster_id: int
) -> DataFrame:
    """Reassign the profile farthest from its centroid to an empty cluster, without emptying another cluster."""
    centroid = get(
        lit([centroid.tolist() for centroid in model.clusterCenters()]), "cluster_id"
    )
    squared_distance = sum(
        (z_score - centroid[axis]) ** 2 for axis, z_score in enumerate(z_scores)
    )
    farthest_points = assignments.groupBy("cluster_id").agg(
        count_distinct(*PROFILE_FEATURES).alias("profiles"),
        F.max(struct(squared_distance, *PROFILE_FEATURES)).alias("point"),
    )
    _, t_median, h_median = (
        farthest_points.filter("profiles > 1").agg(F.max("point")).first()[0]
    )
    should_reassign = (col("t_median") == t_median) & (col("h_median") == h_median)
    return assignments.withColumn(
        "cluster_id", when(should_reassign, cluster_id).otherwise(col("cluster_id"))
    )
