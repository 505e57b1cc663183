"""Lazy, unmaterialized views of each layer of the ride and retail feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.models.staging import stage_orders
from martwright.models.star import order_facts, build_weather_dimension
from martwright.sources.tables import read_table


def staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders for the ride feed."""
    return stage_orders(read_table(spark, data_dir, "ride_orders"))


def staged_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders for the retail feed."""
    return stage_orders(read_table(spark, data_dir, "retail_orders"))


def ride_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order facts for the ride feed."""
    return _build_facts(spark, data_dir, "ride_orders", "ride_customers")


def retail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order facts for the retail feed."""
    return _build_facts(spark, data_dir, "retail_orders", "retail_customers")


def ride_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather dimension for the ride feed."""
    return build_weather_dimension(read_table(spark, data_dir, "ride_weather"))


def _build_facts(
    spark: SparkSession, data_dir: str, orders: str, customers: str
) -> DataFrame:
    raw = read_table(spark, data_dir, orders)
    return order_facts(
        stage_orders(raw), read_table(spark, data_dir, customers), key_profile=raw
    )
