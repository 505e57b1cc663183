"""Iterative sigma clipping of trip distances per zone.

An extreme outlier can inflate the standard deviation enough to mask others, so clipping repeats
until a pass removes nothing. Trips are scanned once to build a histogram by zone and distance. Each
pass aggregates that histogram in Spark, so no zone has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, sqrt

from martwright.functions.cleaning import finite_or_null
from martwright.operators.joins import join_dimension
from martwright.sources.conform import zone_or_unknown
from martwright.storage.scratch import materialize

SIGMA_THRESHOLD = 4.0
MAX_PASSES = 20

# Keep distances exactly on the threshold, even if floating-point error puts them just outside it.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-12

_ZONE_COLUMN = "pu_location_id"


def trim_distance_outliers(
    trips: DataFrame,
    sigma_threshold: float = SIGMA_THRESHOLD,
    most_passes: int = MAX_PASSES,
) -> DataFrame:
    """Sigma-clip positive distances; report each zone's outlier count and mean before and after."""
    if sigma_threshold < 1:
        raise ValueError(
            "a limit below one standard deviation could remove every distance"
        )
    valid_trips = trips.filter(finite_or_null("trip_distance") > 0)
    distance_counts = valid_trips.groupBy(
        zone_or_unknown("pulocationid").alias(_ZONE_COLUMN),
        col("trip_distance").alias("distance"),
    ).agg(count("*").alias("weight"))
    histogram = materialize(distance_counts, "distance-counts")
    return _sigma_clip(
        histogram, sigma_threshold * _BOUNDARY_TOLERANCE_FACTOR, most_passes
    )


def _sigma_clip(histogram: DataFrame, limit: float, most_passes: int) -> DataFrame:
    """Clip outliers iteratively and summarize the result per zone.

    A zone's remaining distances always form one range, so each pass only tracks its bounds.
    """
    distance, mean = col("distance"), col("mean")

    def is_inlier(value: Column) -> Column:
        return F.abs(value - mean) <= limit * col("deviation")

    history = zone_stats = _compute_zone_stats(histogram, 0)
    for pass_number in range(1, most_passes + 1):
        unconverged = zone_stats.filter(
            ~is_inlier(col("lowest")) | ~is_inlier(col("highest"))
        )
        if unconverged.isEmpty():
            break
        inliers = join_dimension(histogram, unconverged, _ZONE_COLUMN, "inner").filter(
            distance.between(col("lowest"), col("highest")) & is_inlier(distance)
        )
        zone_stats = _compute_zone_stats(inliers.select(histogram.columns), pass_number)
        history = history.unionByName(zone_stats)

    return history.groupBy(_ZONE_COLUMN).agg(
        F.max("kept").alias("trips"),
        (F.max("kept") - F.min("kept")).alias("removed"),
        F.max("passes").alias("rounds"),
        min_by(mean, "passes").alias("mean_before"),
        max_by(mean, "passes").alias("mean_after"),
        F.min("highest").alias("max_kept"),
    )


def _compute_zone_stats(histogram: DataFrame, pass_number: int) -> DataFrame:
    """Compute each zone's trip count and distance range, mean and standard deviation.

    The mean is computed first to keep the variance numerically stable.
    """
    distance = col("distance")
    weight = col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    means = histogram.groupBy(_ZONE_COLUMN).agg(weighted_mean(distance).alias("mean"))
    summary = (
        join_dimension(
            histogram, materialize(means, "zone-means"), _ZONE_COLUMN, "inner"
        )
        .groupBy(_ZONE_COLUMN, "mean")
        .agg(
            F.sum(weight).alias("kept"),
            F.min(distance).alias("lowest"),
            F.max(distance).alias("highest"),
            sqrt(weighted_mean((distance - col("mean")) ** 2)).alias("deviation"),
        )
    )
    return materialize(summary.withColumn("passes", lit(pass_number)), "zone-state")
