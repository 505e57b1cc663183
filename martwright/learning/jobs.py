"""Jobs that fit a model to the inputs in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.learning import clusters, demand, distance, flow, outliers
from martwright.models.views import ride_weather, staged_rides
from martwright.sources.tables import read_table

# Rides on or after this date are held out from training for model evaluation.
HOLDOUT_START = date(2023, 11, 1)


def weather_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each pickup zone's daily rides on temperature, rain, snow and a weekend flag."""
    return demand.weather_demand_model(
        staged_rides(spark, data_dir), ride_weather(spark, data_dir)
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each pickup zone's daily rides from calendar and weather data for fleet planning."""
    staged = staged_rides(spark, data_dir)
    return demand.forecast_zone_demand(staged, ride_weather(spark, data_dir), cutoff)


def impute_trip_distance(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Impute distances that are null after staging, and score the holdout rides for evaluation."""
    return distance.impute_and_evaluate(staged_rides(spark, data_dir), cutoff)


def trim_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each pickup zone's distance outliers, which pass staging and distort the mean."""
    return outliers.trim_distance_outliers(read_table(spark, data_dir, "taxi_trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's long-run share of cab traffic using PageRank."""
    return flow.zone_flow_rank(read_table(spark, data_dir, "taxi_trips"))


def cluster_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones into four market segments by their hourly pickup profiles."""
    return clusters.cluster_pickup_zones(read_table(spark, data_dir, "taxi_trips"))
