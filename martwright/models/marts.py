"""Data mart aggregations and their read-time sort orders. Marts are returned unsorted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
)

from martwright.functions.dates import month_start
from martwright.functions.measures import (
    DISTANCE_SCALE,
    exact_sum,
    round_to_double,
    rounded_mean,
    rounded_quotient,
    rounded_sum,
    unrounded_mean,
    value_count,
)
from martwright.models.star import with_weather
from martwright.operators.distinct_counts import distinct_count

_SEGMENT_KEYS = ("channel", "pu_location_id")
_AMOUNT_MEASURES = ("revenue", "avg_order_value", "avg_trip_distance")

# Measure definitions shared by all marts. ``rides`` and the averages are computed over rows, while
# ``orders`` counts distinct ids, so ``avg_order_value`` differs from ``revenue / orders`` when an
# order has multiple rows.
_MEASURES = {
    "orders": lambda: count_distinct("order_id"),
    "active_customers": lambda: count_distinct("customer_id"),
    "rides": lambda: count("*"),
    "revenue": lambda: rounded_sum("net_revenue"),
    "avg_order_value": lambda: rounded_mean("net_revenue"),
    "avg_trip_distance": lambda: rounded_mean("trip_distance", DISTANCE_SCALE),
    "avg_temp_c": lambda: unrounded_mean("temp_c_mean"),
    "avg_precip_mm": lambda: unrounded_mean("precip_mm"),
}


def get_measures(*names: str) -> list[Column]:
    """Return the named aggregates for ``groupBy(...).agg`` over staged orders or facts."""
    return [_MEASURES[name]().alias(name) for name in names]


def monthly_kpis(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Compute monthly orders, active customers, revenue, and average order value and distance.

    Distinct counts are computed separately: two in one aggregation would triple the fact rows, and
    even one would maintain every partial sum per id.

    If ``totals`` (the facts' ``segment_totals``) is provided, ``facts`` is used only to count
    customers. Staged rows can then be passed instead, as they have the same customers without the
    join fan-out.
    """
    keys = ["order_month"]
    customer_counts = distinct_count(facts, keys, "customer_id", "active_customers")
    if totals is None:
        order_counts = distinct_count(facts, keys, "order_id", "orders")
        aggregates = [
            order_counts,
            facts.groupBy(keys).agg(*get_measures(*_AMOUNT_MEASURES)),
        ]
    else:
        aggregates = [_roll_up_totals(totals, keys)]
    kpis = _combine_aggregates(keys, customer_counts, *aggregates)
    return kpis.select(*keys, "orders", "active_customers", *_AMOUNT_MEASURES)


def corrected_monthly_kpis(unique_orders: DataFrame) -> DataFrame:
    """Compute monthly KPIs from one row per order, so counting orders needs no shuffle of ids."""
    return unique_orders.groupBy(month_start("order_date").alias("order_month")).agg(
        count("*").alias("orders"),
        *get_measures(
            "active_customers", "revenue", "avg_order_value", "avg_trip_distance"
        ),
    )


def segment_totals(facts: DataFrame, unique_orders: DataFrame) -> DataFrame:
    """Pre-aggregate additive counts and exact sums by month, channel and pickup zone.

    ``unique_orders`` holds the staged rows that ``facts`` was built from, plus ``order_month``.
    Its order ids must be unique, because orders are counted without deduplication.
    """
    keys = ["order_month", *_SEGMENT_KEYS]
    amounts = facts.select(
        *keys, "net_revenue", "trip_distance", lit(True).alias("is_fact")
    )
    order_ids = unique_orders.select(*keys, "order_id", lit(False).alias("is_fact"))
    unioned = amounts.unionByName(order_ids, allowMissingColumns=True)
    return unioned.groupBy(keys).agg(
        count_if("is_fact").alias("fact_rows"),
        count_if(~col("is_fact")).alias("staged_rows"),
        count("order_id").alias("orders"),
        exact_sum("net_revenue").alias("revenue_total"),
        value_count("net_revenue").alias("revenue_values"),
        exact_sum("trip_distance").alias("distance_total"),
        value_count("trip_distance").alias("distance_values"),
    )


def segment_performance(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Compute revenue, orders, and average order value and distance by channel and pickup zone.

    If ``totals`` (the facts' ``segment_totals``) is provided, it is rolled up to produce the same
    result without another scan or a shuffle of ids.
    """
    keys = list(_SEGMENT_KEYS)
    if totals is None:
        amounts = facts.groupBy(keys).agg(*get_measures(*_AMOUNT_MEASURES))
        order_counts = distinct_count(facts, keys, "order_id", "orders")
        segments = _combine_aggregates(keys, amounts, order_counts)
    else:
        segments = _roll_up_totals(totals, keys)
    return segments.select(
        col("channel").alias("payment_channel"),
        col("pu_location_id").cast("string").alias("pickup_zone"),
        *("revenue", "orders", "avg_order_value", "avg_trip_distance"),
    )


def segment_sort_order() -> list[Column]:
    """Return the sort order: rounded revenue descending, then channel and zone as strings."""
    return [
        desc_nulls_last("revenue"),
        asc_nulls_last("payment_channel"),
        asc_nulls_last("pickup_zone"),
    ]


def weather_impact(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute monthly rides, revenue, and average distance, temperature and precipitation.

    Weather is averaged over rides, not days. Rides on days without weather data are still counted.
    """
    return (
        with_weather(facts, weather)
        .groupBy("order_month")
        .agg(
            *get_measures(
                "avg_temp_c", "avg_precip_mm", "rides", "revenue", "avg_trip_distance"
            )
        )
    )


def customer_segment_performance(facts: DataFrame) -> DataFrame:
    """Compute revenue, orders and average order value by segment, country and product category."""
    return facts.groupBy("segment", "country", "product_category").agg(
        *get_measures("revenue", "orders", "avg_order_value")
    )


def _roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``segment_totals`` into orders, revenue and averages, rounding only after summing."""
    avg_distance = rounded_quotient(
        "sum(distance_total)", "sum(distance_values)", DISTANCE_SCALE
    )
    return totals.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        round_to_double("sum(revenue_total)").alias("revenue"),
        rounded_quotient("sum(revenue_total)", "sum(revenue_values)").alias(
            "avg_order_value"
        ),
        avg_distance.alias("avg_trip_distance"),
    )


def _combine_aggregates(keys: Sequence[str], *aggregates: DataFrame) -> DataFrame:
    """Merge aggregates of the same grain into one row per group, with null-safe key matching."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    measure_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in measure_cols)
    )
