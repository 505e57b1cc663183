"""Segment pickup zones using k-means on each zone's hourly share of rides.

MLlib's k-means is not used because its initialization depends on partitioning, and it may leave a
cluster empty. The segments drive decisions, so they must be reproducible across runs and Spark
clusters.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    isnotnull,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from martwright.functions.dates import hour_of_day
from martwright.functions.vectors import squared_distance
from martwright.sources.conform import zone_or_unknown
from martwright.storage.scratch import materialize

CLUSTERS = 4
HOURS = 24
MOST_STEPS = 500

# Initializations share the same Spark jobs. Only the best continues after the trial iterations.
_FITS = 20
_TRIAL_STEPS = 4

# Round the centers so that Spark's floating-point summation order cannot change the result.
_CENTER_PLACES = 12
_COST_PLACES = 8
_SETTLED = 1e-10


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's trip count, peak hour and ``profile`` of 24 hourly shares."""
    hourly_counts = (
        trips.filter(isnotnull("tpep_pickup_datetime"))
        .groupBy(
            zone_or_unknown("pulocationid").alias("pu_location_id"),
            hour_of_day("tpep_pickup_datetime").alias("hour"),
        )
        .count()
    )
    zones = hourly_counts.groupBy("pu_location_id").agg(
        F.sum("count").alias("trips"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    shares = transform(
        sequence(lit(0), lit(HOURS - 1)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)) / col("trips"),
    )
    peak_hour = array_position("profile", array_max("profile")) - 1
    return zones.withColumn("profile", shares).select(
        "pu_location_id", "trips", peak_hour.cast("int").alias("peak_hour"), "profile"
    )


def cluster_pickup_zones(
    trips: DataFrame, num_clusters: int = CLUSTERS, most_steps: int = MOST_STEPS
) -> DataFrame:
    """Return each zone's ``cluster_id`` and its ``squared_distance`` to the cluster center.

    Initialization and refinement run in Spark over all zones; only centers are collected to the
    driver. Raises ``RuntimeError`` if the centers do not converge within ``most_steps`` iterations.
    Clusters are never empty and are numbered from 1 in order of their lowest zone id.
    """
    zones = materialize(build_hourly_profiles(trips), "zone-profiles")
    fits = _starting_centers(zones, num_clusters)
    for _ in range(_TRIAL_STEPS):
        fits, stats = _update_centers(zones, fits)
    costs = [sum(cluster.cost for cluster in fit_stats) for fit_stats in stats]
    centers = fits[[np.argmin(np.round(costs, _COST_PLACES))]]
    for _ in range(most_steps):
        previous_centers, (centers, (stats,)) = centers, _update_centers(zones, centers)
        if np.abs(centers - previous_centers).max() < _SETTLED:
            return _assign_cluster_ids(
                _assign_nearest_centers(zones, previous_centers), stats
            )
    raise RuntimeError(f"the clusters did not converge in {most_steps} steps")


def _starting_centers(zones: DataFrame, num_clusters: int) -> np.ndarray:
    """Sample initial centers with k-means++, indexed by fit, cluster and hour.

    Weighted sampling picks the zone with the smallest exponential variate divided by its squared
    distance. Returns fewer centers if there are not enough distinct profiles.
    """
    fits = np.zeros((_FITS, 1, HOURS))
    for center_index in range(num_clusters):
        weight = col("squared_distance") if center_index else lit(1.0)
        row_hash = xxhash64("pu_location_id", "fit", lit(center_index))
        uniform = (pmod(row_hash, lit(2**52)) + 1) / 2**52
        sampled_profile = F.min(struct(-log(uniform) / weight, "profile"))["profile"]
        samples = sorted(
            _assign_nearest_centers(zones, fits)
            .filter(weight > 0)
            .groupBy("fit")
            .agg(sampled_profile)
            .collect()
        )
        if not samples:
            break
        fits = np.hstack(
            [fits[:, :center_index], [[profile] for _, profile in samples]]
        )
    return fits


def _assign_nearest_centers(zones: DataFrame, fits: np.ndarray) -> DataFrame:
    """Return one row per zone and fit with the nearest ``center`` and its ``squared_distance``."""
    centers_by_fit = from_json(
        lit(json.dumps(fits.tolist())), "array<array<array<double>>>"
    )
    distances = transform("centers", lambda center: squared_distance(center, "profile"))
    nearest = array_min("gaps")
    return (
        zones.select("*", posexplode(centers_by_fit).alias("fit", "centers"))
        .withColumn("gaps", distances)
        .withColumns(
            {"center": array_position("gaps", nearest) - 1, "squared_distance": nearest}
        )
    )


def _update_centers(
    zones: DataFrame, fits: np.ndarray
) -> tuple[np.ndarray, list[list[Row]]]:
    """Run one k-means iteration and return the new centers and per-fit cluster statistics.

    If a fit has empty clusters, the first is reseeded with the zone farthest from its own center.
    """
    summaries = (
        _assign_nearest_centers(zones, fits)
        .groupBy("fit", "center")
        .agg(
            expr(
                f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))}) as mean"
            ),
            F.sum("squared_distance").alias("cost"),
            F.min("pu_location_id").alias("first_zone"),
            F.max(struct("squared_distance", "profile")).alias("farthest"),
        )
    )
    new_centers = fits.copy()
    stats = [[] for _ in fits]
    for cluster in sorted(summaries.collect()):
        new_centers[cluster.fit, cluster.center] = np.round(
            cluster.mean, _CENTER_PLACES
        )
        stats[cluster.fit].append(cluster)
    for centers, fit_stats in zip(new_centers, stats):
        empty_clusters = set(range(len(centers))) - {
            cluster.center for cluster in fit_stats
        }
        if fit_stats and empty_clusters:
            centers[min(empty_clusters)] = max(
                cluster.farthest for cluster in fit_stats
            ).profile
    return new_centers, stats


def _assign_cluster_ids(assigned: DataFrame, stats: list[Row]) -> DataFrame:
    center_order = [row.center for row in sorted(stats, key=lambda row: row.first_zone)]
    cluster_id = array_position(lit(center_order).cast("array<bigint>"), col("center"))
    return assigned.withColumn("cluster_id", cluster_id.cast("int")).select(
        "pu_location_id", "trips", "peak_hour", "cluster_id", "squared_distance"
    )
