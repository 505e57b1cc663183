"""Ride demand by daily weather conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from martwright.models.marts import get_measures
from martwright.models.star import with_weather

# Precipitation threshold: days at or above it are wet, days below it are dry.
WET_DAY_MM = 1.0


def daily_weather_demand(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Full outer join daily ride demand with weather, keeping dates present in either input."""
    demand = staged.groupBy("pickup_date").agg(
        *get_measures("rides", "revenue", "avg_trip_distance")
    )
    return weather.join(demand, "pickup_date", "full").fillna({"rides": 0})


def zone_weather_sensitivity(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute rides per wet and dry day by pickup zone, excluding days with null precipitation."""
    is_wet = col("precip_mm") >= WET_DAY_MM
    is_dry = col("precip_mm") < WET_DAY_MM
    zone_counts = (
        with_weather(staged, weather)
        .groupBy("pu_location_id")
        .agg(count_if(is_wet).alias("wet_rides"), count_if(is_dry).alias("dry_rides"))
    )
    rates = zone_counts.withColumns(
        {
            "rides_per_wet_day": try_divide(
                "wet_rides", weather.agg(count_if(is_wet)).scalar()
            ),
            "rides_per_dry_day": try_divide(
                "dry_rides", weather.agg(count_if(is_dry)).scalar()
            ),
        }
    )
    return rates.withColumn(
        "wet_lift", try_divide("rides_per_wet_day", "rides_per_dry_day")
    )
