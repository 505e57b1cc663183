"""Star schema: the customer and weather dimensions and the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.functions.cleaning import nan_to_null
from martwright.functions.dates import calendar_date, hour_of_day, month_start
from martwright.operators.dedup import ascending_nulls_last, keep_first_per_key
from martwright.operators.joins import join_dimension
from martwright.schemas import CUSTOMERS

WEATHER_MEASURES = ("temp_c_mean", "precip_mm", "snow_mm")

# When a customer has multiple rows, the first in this sort order is the primary row.
_PRIMARY_ORDER = ("signup_date", "segment", "country")


def build_customer_dimension(raw: DataFrame, unique_key: bool = False) -> DataFrame:
    """Build the customer dimension. With ``unique_key``, keep only each customer's primary row."""
    customers = raw.select(CUSTOMERS.names)
    if unique_key:
        return keep_first_per_key(
            customers, "customer_id", ascending_nulls_last(_PRIMARY_ORDER)
        )
    return customers


def mark_primary_customers(customers: DataFrame) -> DataFrame:
    """Add ``is_primary``, which flags one row per customer so that joins can avoid fan-out."""
    # Ranking every row in a window would put all rows of a customer into one task.
    primary = build_customer_dimension(customers, unique_key=True)
    non_primary = build_customer_dimension(customers).exceptAll(primary)
    return primary.withColumn("is_primary", lit(True)).unionByName(
        non_primary.withColumn("is_primary", lit(False))
    )


def build_weather_dimension(daily: DataFrame) -> DataFrame:
    """Build the daily weather dimension, replacing NaN measures with null."""
    measures = [nan_to_null(name).alias(name) for name in WEATHER_MEASURES]
    return daily.select("pickup_date", *measures)


def order_facts(
    staged: DataFrame, customers: DataFrame, key_profile: DataFrame | None = None
) -> DataFrame:
    """Enrich staged orders with order month, pickup hour, and customer segment and country.

    Orders with no matching customer are kept with null attributes. A customer with multiple
    dimension rows fans out the join, inflating revenue and ride counts; vendors have one row per
    payment label. Use ``build_customer_dimension(unique_key=True)`` to avoid this. The hour is 0
    unless the orders were staged with ``keep_time``. See ``join_dimension`` for ``key_profile``.
    """
    attributes = customers.select("customer_id", "segment", "country")
    return join_dimension(
        staged, attributes, "customer_id", key_profile=key_profile
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        month_start("order_date").alias("order_month"),
        hour_of_day("order_date").alias("pickup_hour"),
        "product_category",
        "channel",
        "quantity",
        "trip_distance",
        "unit_price",
        "discount_rate",
        "net_revenue",
        "pu_location_id",
        "do_location_id",
        "segment",
        "country",
    )


def with_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join daily weather on each row's ``order_date``; days without data get nulls."""
    with_pickup_date = rows.withColumn("pickup_date", calendar_date("order_date"))
    return join_dimension(with_pickup_date, weather, "pickup_date")
