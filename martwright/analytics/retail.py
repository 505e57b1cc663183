"""Retail revenue by channel, customer, cohort, discount and trailing period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    broadcast,
    col,
    count,
    date_add,
    desc,
    grouping_id,
    isnotnull,
    lag,
    posexplode,
    sequence,
    struct,
    when,
)

from martwright.functions.dates import month_start, calendar_months_between
from martwright.functions.measures import (
    MONEY_SCALE,
    to_decimal,
    exact_sum,
    percent_change,
    ratio,
    round_to_double,
    rounded_quotient,
    rounded_sum,
    value_count,
)
from martwright.models.marts import get_measures
from martwright.operators.distinct_counts import (
    cube_distinct_counts,
    trailing_distinct_counts,
)
from martwright.operators.joins import join_dimension
from martwright.operators.numbering import running_total

TRAILING_DAYS = 30

_DISTINCT_COUNTS = {"orders": "order_id", "active_customers": "customer_id"}


def channel_mix_trend(staged: DataFrame) -> DataFrame:
    """Compute each channel's monthly revenue share and month-over-month revenue change."""
    month = month_start("order_date").alias("order_month")
    monthly = staged.groupBy(month, "channel").agg(*get_measures("revenue"))
    # One row per calendar month, so it can be broadcast. Channel is free text with unbounded
    # cardinality, and a window partitioned by month would put all its channels in one task.
    totals = monthly.groupBy("order_month").agg(exact_sum("revenue").alias("total"))

    channel_window = Window.partitionBy("channel").orderBy("order_month")
    is_consecutive = lag("order_month").over(channel_window) == add_months(
        "order_month", -1
    )
    channel_mix = monthly.join(broadcast(totals), "order_month").select(
        *monthly.columns,
        ratio("revenue", "total").alias("revenue_share"),
        when(is_consecutive, lag("revenue").over(channel_window)).alias(
            "previous_revenue"
        ),
    )
    return channel_mix.withColumn(
        "change_pct", percent_change("previous_revenue", "revenue")
    )


def customer_concentration(staged: DataFrame) -> DataFrame:
    """Rank all customers with positive revenue and compute their cumulative revenue share."""
    customers = (
        staged.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*get_measures("orders", "revenue"))
        .filter(col("revenue") > 0)
        .withColumn("amount", to_decimal("revenue"))
    )
    return running_total(
        customers, [desc("revenue"), asc("customer_id")], "amount"
    ).select(
        "customer_id",
        "orders",
        "revenue",
        col("row_number").alias("revenue_rank"),
        ratio("running_total", "grand_total").alias("cumulative_share"),
    )


def kpi_subtotals(facts: DataFrame) -> DataFrame:
    """Compute a KPI cube over month, segment and channel, with exact distinct counts.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for segment, 1 for channel.
    """
    dimensions = ["order_month", "segment", "channel"]
    preaggregated = facts.groupBy(dimensions).agg(
        exact_sum("net_revenue").alias("total"),
        value_count("net_revenue").alias("amounts"),
    )
    revenue_cube = preaggregated.cube(dimensions).agg(
        grouping_id().alias("grouping_id"),
        round_to_double("sum(total)").alias("revenue"),
        rounded_quotient("sum(total)", "sum(amounts)").alias("avg_order_value"),
    )
    distinct_counts = cube_distinct_counts(facts, dimensions, _DISTINCT_COUNTS)

    # Join on a struct for null-safe equality; null dimensions would not match as plain join keys.
    join_key = struct(
        col("grouping_id").cast("int").alias("totalled"), *dimensions
    ).alias("cell")
    return (
        revenue_cube.select(join_key, "revenue", "avg_order_value")
        .join(distinct_counts.select(join_key, *_DISTINCT_COUNTS), "cell", "left")
        .fillna(0, list(_DISTINCT_COUNTS))
        .select("cell.*", *_DISTINCT_COUNTS, "revenue", "avg_order_value")
    )


def rolling_kpis(staged: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute orders, active customers and revenue over the last ``days`` days per order date."""
    daily = staged.groupBy("order_date").agg(exact_sum("net_revenue").alias("total"))
    window_end_dates = sequence("order_date", date_add("order_date", days - 1))
    rolling_revenue = (
        daily.select(posexplode(window_end_dates).alias("age", "order_date"), "total")
        .groupBy("order_date")
        .agg(
            round_to_double("sum(total)").alias("revenue"),
            F.min("age").alias("days_since_order"),
        )
        .filter(col("days_since_order") == 0)
    )
    distinct_counts = trailing_distinct_counts(
        staged, "order_date", days, _DISTINCT_COUNTS
    )
    return (
        rolling_revenue.join(distinct_counts, "order_date", "left")
        .fillna(0, list(_DISTINCT_COUNTS))
        .select("order_date", *_DISTINCT_COUNTS, "revenue")
    )


def signup_cohort_activity(
    staged: DataFrame, customers: DataFrame, key_profile: DataFrame | None = None
) -> DataFrame:
    """Compute active customer share, orders and revenue per signup month and order month."""
    signups = customers.filter(isnotnull("signup_date")).select(
        "customer_id", month_start("signup_date").alias("signup_month")
    )
    cohort_sizes = signups.groupBy("signup_month").agg(count("*").alias("cohort_size"))
    activity = (
        join_dimension(staged, signups, "customer_id", "inner", key_profile)
        .groupBy("signup_month", month_start("order_date").alias("order_month"))
        .agg(*get_measures("active_customers", "orders", "revenue"))
    )
    return activity.join(cohort_sizes, "signup_month").select(
        "signup_month",
        "order_month",
        calendar_months_between("signup_month", "order_month").alias(
            "months_since_signup"
        ),
        "cohort_size",
        "active_customers",
        "orders",
        ratio("active_customers", "cohort_size").alias("active_share"),
        "revenue",
    )


def discount_performance(staged: DataFrame) -> DataFrame:
    """Aggregate sales and discount cost by product category and rate; cost excludes refunds."""
    is_sale = (col("net_revenue") >= 0) & isnotnull("gross_revenue")
    cost = exact_sum("if(sale, gross_revenue, null)") - exact_sum(
        "if(sale, net_revenue, null)"
    )
    return (
        staged.withColumn("sale", is_sale)
        .groupBy("product_category", "discount_rate")
        .agg(
            *get_measures("orders"),
            F.sum("quantity").alias("units"),
            rounded_sum("gross_revenue").alias("gross_revenue"),
            rounded_sum("net_revenue").alias("net_revenue"),
            F.round(cost, MONEY_SCALE).cast("double").alias("discount_cost"),
        )
    )
