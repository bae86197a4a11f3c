"""Segment listeners by their hour-of-day listening profile."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    expr,
    from_json,
    lit,
    transform,
    zip_with,
)

from playmart.functions.time import hour_of_day
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.plans.star import plays
from playmart.schemas import TableSpec
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

HOURS = range(24)
PROFILES_PER_TASK = 50_000
SEGMENT_PROFILES = TableSpec(
    "segment_profiles", {"segment": "int", "profile": "array<double>"}
)

Centroids = list[list[float]]


def build_hourly_profiles(events: DataFrame, min_plays: int) -> DataFrame:
    """Build a `profile` of play shares by UTC hour for each user with at least `min_plays`."""
    valid_plays = plays(events).dropna(subset=["user_id", "ts"])
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in HOURS)
    return (
        deduplicate_by_fingerprint(
            valid_plays, "user_id", hour_of_day("ts").alias("hour")
        )
        .groupBy("user_id")
        .agg(count("*").alias("plays"), expr(f"array({shares_sql})").alias("profile"))
        .filter(col("plays") >= min_plays)
    )


def segment_listeners(
    warehouse: Warehouse, events: DataFrame, k: int = 4, min_plays: int = 20
) -> DataFrame:
    """Cluster the profiles with k-means and store each segment's mean profile.

    Returns each user's `segment` and squared `distance` to the segment mean.
    """
    profiles = materialize(build_hourly_profiles(events, min_plays))
    assigned = materialize(
        profiles.withColumn("segment", _nearest_centroid(_fit_centroids(profiles, k)))
    )
    mean = expr(
        f"array({', '.join(f'round(avg(profile[{hour}]), 12)' for hour in HOURS)})"
    )
    warehouse.write(
        SEGMENT_PROFILES, assigned.groupBy("segment").agg(mean.alias("profile"))
    )
    segment_means = warehouse.read(SEGMENT_PROFILES).toDF("segment", "mean")
    return assigned.join(broadcast(segment_means), "segment").select(
        "user_id", "plays", "segment", _squared_distance(col("mean")).alias("distance")
    )


def _fit_centroids(profiles: DataFrame, k: int) -> Centroids:
    """Fit up to `k` centroids and return them sorted by peak hour."""
    centroids = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    if len(centroids) > k:
        # K-means initialisation samples per partition, so partition and sort deterministically.
        num_partitions = profiles.count() // PROFILES_PER_TASK + 1
        train_df = profiles.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        kmeans = KMeans(k=k, seed=0, initSteps=5, maxIter=100, tol=1e-4)
        model = kmeans.fit(
            train_df.select(array_to_vector("profile").alias("features"))
        )
        centroids = [centroid.round(12).tolist() for centroid in model.clusterCenters()]
    return sorted(
        centroids, key=lambda centroid: (centroid.index(max(centroid)), centroid)
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    distances = transform(centroid_array, _squared_distance)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
