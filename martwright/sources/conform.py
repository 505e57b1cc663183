"""Conform trips to the warehouse schema: trips become orders and meter vendors become customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from martwright.functions.cleaning import map_codes_to_labels, nan_to_null
from martwright.functions.dates import calendar_date
from martwright.operators.dedup import ascending_nulls_last
from martwright.operators.faults import Duplicates, Overwrite, inject_faults
from martwright.operators.numbering import NumberedRows, number_by_position, number_rows
from martwright.operators.sampling import sample_numbered
from martwright.sources.trips import OPTIONAL_COLUMNS, read_trip_files

# Labels for the meters' payment codes, and the fallback for unmapped codes.
PAYMENT_LABELS = {1: "card", 2: "cash"}
OTHER_PAYMENT = "other"

# Defaults for attributes that are null or absent in the trip data.
UNKNOWN_VENDOR = 0
UNKNOWN_ZONE = -1
RIDE_CATEGORY = "Taxi Ride"
VENDOR_SIGNUP_DATE = date(2020, 1, 1)
VENDOR_COUNTRY = "US"

# Demo load settings: the row cap, and row counts and seeds for fault injection.
DEMO_ROW_CAP = 300_000
DEMO_DUPLICATES = Duplicates(rows=300, seed=9)
DEMO_ORDERS_PER_DUPLICATE = 20
DEMO_OVERWRITES = (
    Overwrite("net_revenue", None, rows=120, seed=11, flag="revenue_blanked"),
    Overwrite("trip_distance", -1.0, rows=80, seed=12, flag="distance_broken"),
)
DEMO_OVERWRITE_ABOVE_ROWS = 200

_MIN_TRIPS_PER_TASK = 40_000
_MAX_TRIPS_PER_TASK = 2_000_000


def zone_or_unknown(column_name: str) -> Column:
    """Replace a null zone with ``UNKNOWN_ZONE``."""
    return coalesce(column_name, lit(UNKNOWN_ZONE))


def amount_or_zero(column_name: str) -> Column:
    """Replace a null or NaN amount or distance with 0."""
    return coalesce(nan_to_null(column_name), lit(0.0))


def trips_to_orders(numbered_trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map trips with an ``order_id`` to raw orders, passing through the columns in ``keep``.

    No cleaning is done here: undated, duplicate and negative trips are handled in staging.
    """
    return numbered_trips.select(
        "order_id",
        _vendor_or_unknown().alias("customer_id"),
        col("tpep_pickup_datetime").alias("order_date"),
        lit(RIDE_CATEGORY).alias("product_category"),
        _payment_label().alias("channel"),
        lit(1).cast("long").alias("quantity"),
        amount_or_zero("fare_amount").alias("unit_price"),
        amount_or_zero("fare_amount").alias("gross_revenue"),
        lit(0.0).alias("discount_rate"),
        amount_or_zero("total_amount").alias("net_revenue"),
        amount_or_zero("trip_distance").alias("trip_distance"),
        zone_or_unknown("pulocationid").alias("pu_location_id"),
        zone_or_unknown("dolocationid").alias("do_location_id"),
        calendar_date("tpep_pickup_datetime").alias("pickup_date"),
        *keep,
    )


def trips_to_customers(trips: DataFrame) -> DataFrame:
    """Derive one raw customer row per vendor and payment label, so up to three rows per vendor."""
    vendor_payments = trips.select(
        _vendor_or_unknown().alias("customer_id"), _payment_label().alias("segment")
    )
    return vendor_payments.distinct().select(
        "customer_id",
        lit(VENDOR_SIGNUP_DATE).alias("signup_date"),
        "segment",
        lit(VENDOR_COUNTRY).alias("country"),
    )


def read_trips_for_orders(
    spark: SparkSession, paths: Sequence[str], with_positions: bool = False
) -> DataFrame:
    """Read trip files as published; ``source_month`` is optional because orders do not use it."""
    unused_columns = (*OPTIONAL_COLUMNS, "source_month")
    return read_trip_files(spark, paths, unused_columns, with_positions).drop(
        *unused_columns
    )


def ingest_trips(
    spark: SparkSession,
    paths: Sequence[str],
    row_cap: int | None = None,
    faults: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read the trip files under ``paths`` and apply ``conform_trips``."""
    return conform_trips(
        read_trips_for_orders(spark, paths, with_positions=True), row_cap, faults
    )


def conform_trips(
    trips: DataFrame, row_cap: int | None = None, faults: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build raw orders and raw customers from the same trips, with consecutive order IDs from 1.

    IDs are assigned by position in the files, which avoids a shuffle. ``row_cap`` takes a uniform
    sample that is deterministic for the same files, and ``faults`` applies ``add_demo_faults``.
    """
    numbered = number_by_position(trips, "order_id")
    if row_cap is not None:
        numbered = sample_numbered(numbered, row_cap)
        trips = numbered.rows
    orders = trips_to_orders(_repartition_small_load(numbered))
    if faults:
        orders = add_demo_faults(NumberedRows(orders, numbered.total))
    return orders, trips_to_customers(trips)


def number_in_pickup_order(trips: DataFrame) -> DataFrame:
    """Assign a deterministic ``order_id`` by pickup time, breaking ties on all other columns."""
    tiebreakers = [name for name in trips.columns if name != "tpep_pickup_datetime"]
    return number_rows(
        trips, ascending_nulls_last(["tpep_pickup_datetime", *tiebreakers]), "order_id"
    )


def add_demo_faults(orders: NumberedRows) -> DataFrame:
    """Inject duplicates, then null revenues and negative distances; small loads get fewer faults."""
    num_duplicates = min(
        DEMO_DUPLICATES.rows, orders.total // DEMO_ORDERS_PER_DUPLICATE
    )
    overwrites = (
        DEMO_OVERWRITES
        if orders.total + num_duplicates > DEMO_OVERWRITE_ABOVE_ROWS
        else ()
    )
    duplicates = Duplicates(num_duplicates, DEMO_DUPLICATES.seed)
    return inject_faults(orders, duplicates, overwrites).select(orders.rows.columns)


def _repartition_small_load(trips: NumberedRows) -> DataFrame:
    """Repartition a small load that has too few input files to use the available cores.

    Published files often have a single row group, so each is read by one task. No downstream step
    shuffles these orders, so every layer would inherit the low parallelism.
    """
    num_cores = trips.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, trips.total // _MIN_TRIPS_PER_TASK)
    is_small = trips.total <= num_cores * _MAX_TRIPS_PER_TASK
    if is_small and len(trips.rows.inputFiles()) < num_partitions:
        return trips.rows.repartition(num_partitions, trips.id_column)
    return trips.rows


def _vendor_or_unknown() -> Column:
    return coalesce("vendorid", lit(UNKNOWN_VENDOR))


def _payment_label() -> Column:
    return map_codes_to_labels("payment_type", PAYMENT_LABELS, OTHER_PAYMENT)
