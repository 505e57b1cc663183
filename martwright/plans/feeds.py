"""Feeds bundle all build inputs from a single source, so that sources are never mixed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.numbering import NumberedRows
from martwright.sources import synthetic
from martwright.sources.conform import conform_trips, read_trips_for_orders
from martwright.sources.tables import read_table

# Dataset keys that report consumers use to identify the two source types.
TRIP_DATASET = "nyc_taxi_weather"
RETAIL_DATASET = "synthetic_fallback"


@dataclass(frozen=True)
class Feed:
    """Raw orders, customers and optional daily weather from one source.

    ``unique_ids`` is set when order ids were assigned during ingestion and are guaranteed unique.
    ``files`` lists the landed files read by this feed, which later loads must not ingest again.
    """

    dataset_key: str
    orders: DataFrame
    customers: DataFrame
    weather: DataFrame | None = None
    unique_ids: bool = False
    files: Sequence[str] = ()


def trip_feed(
    spark: SparkSession,
    trip_paths: Sequence[str],
    weather: DataFrame | None = None,
    max_rows: int | None = None,
    faults: bool = False,
) -> Feed:
    """Build a feed from landed trip files, with optional sampling and fault injection for demos."""
    trips = read_trips_for_orders(spark, trip_paths, with_positions=True)
    orders, customers = conform_trips(trips, max_rows, faults)
    return Feed(
        TRIP_DATASET, orders, customers, weather, not faults, trips.inputFiles()
    )


def ride_feed(spark: SparkSession, data_dir: str, with_weather: bool = True) -> Feed:
    """Build a feed from the already conformed ride orders in ``data_dir``."""
    return Feed(
        TRIP_DATASET,
        read_table(spark, data_dir, "ride_orders"),
        read_table(spark, data_dir, "ride_customers"),
        read_table(spark, data_dir, "ride_weather") if with_weather else None,
    )


def retail_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Build a feed from the retail orders in ``data_dir``, without distances, zones or weather."""
    return Feed(
        RETAIL_DATASET,
        read_table(spark, data_dir, "retail_orders"),
        read_table(spark, data_dir, "retail_customers"),
    )


def generated_feed(
    spark: SparkSession,
    orders: int = synthetic.DEFAULT_ORDERS,
    customers: int = synthetic.DEFAULT_CUSTOMERS,
    faults: bool = False,
) -> Feed:
    """Build a feed of synthetic retail data, used as the final fallback source."""
    df = synthetic.generate_orders(spark, orders, customers)
    if faults:
        df = synthetic.add_retail_faults(NumberedRows(df, orders)).select(df.columns)
    return Feed(RETAIL_DATASET, df, synthetic.generate_customers(spark, customers))
