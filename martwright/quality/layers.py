"""Cross-layer audits that reconcile row counts and revenue between raw orders and facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from martwright.functions.measures import exact_sum, round_to_double, sum_or_zero
from martwright.models.staging import normalize_orders, repairs
from martwright.models.star import with_weather
from martwright.operators.joins import join_dimension

STAGES = ("raw", "dated", "repaired", "staged", "facts")


def reconcile_layers(raw: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the row count, order count, revenue and row count change for each of ``STAGES``."""
    include_all = lit(True)
    has_order_date = isnotnull("order_date")
    revenue = col("net_revenue")
    row_level_stages = {
        "raw": (include_all, revenue),
        "dated": (has_order_date, revenue),
        "repaired": (has_order_date, repairs()["net_revenue"]),
    }
    stage_metrics = (
        _compute_stage_metrics(normalize_orders(raw), row_level_stages)
        .unionByName(_compute_stage_metrics(staged, {"staged": (include_all, revenue)}))
        .unionByName(_compute_stage_metrics(facts, {"facts": (include_all, revenue)}))
    )
    # The unpartitioned window is safe because it covers only five rows.
    previous_count = lag("row_count").over(Window.orderBy("step"))
    return stage_metrics.withColumn("row_change", col("row_count") - previous_count)


def audit_join_fanout(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Measure how much the customer join inflates row counts and revenue for each customer.

    Both sides are pre-aggregated to one row per customer before the join, so the audit itself does
    not fan out and is unaffected by skewed customer keys.
    """
    order_totals = staged.groupBy("customer_id").agg(
        count("*").alias("staged_rows"), exact_sum("net_revenue").alias("total")
    )
    dimension_counts = customers.groupBy("customer_id").agg(
        count("*").alias("dimension_rows")
    )
    joined = order_totals.join(dimension_counts, "customer_id", "full").fillna(
        0, ["staged_rows", "dimension_rows"]
    )
    fanout_factor = "greatest(dimension_rows, 1)"
    status = (
        when(col("dimension_rows") == 0, "orphan")
        .when(col("staged_rows") == 0, "unused")
        .when(col("dimension_rows") > 1, "fans_out")
        .otherwise("ok")
    )
    return joined.select(
        "customer_id",
        "dimension_rows",
        "staged_rows",
        expr(f"staged_rows * {fanout_factor}").alias("fact_rows"),
        round_to_double("total").alias("staged_revenue"),
        round_to_double(f"total * {fanout_factor}").alias("fact_revenue"),
        status.alias("status"),
    )


def orphan_orders(
    staged: DataFrame, customers: DataFrame, key_profile: DataFrame | None = None
) -> DataFrame:
    """Return staged rows with a null or unknown customer id, or an order date before signup."""
    signups = customers.select("customer_id", "signup_date", lit(True).alias("known"))
    problem = (
        when(isnull("customer_id"), "no_customer_id")
        .when(isnull("known"), "unknown_customer")
        .when(col("order_date") < col("signup_date"), "before_signup")
    )
    return (
        join_dimension(staged, signups, "customer_id", key_profile=key_profile)
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "signup_date",
            "net_revenue",
            "problem",
        )
    )


def audit_weather_coverage(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the days and rides per month with missing temperature or precipitation readings.

    As in the weather mart, each fact row is one ride, and each average skips nulls independently.
    """
    daily_rides = facts.groupBy("order_month", "order_date").agg(
        count("*").alias("rides")
    )
    missing_counts = []
    for metric, column in {"temp": "temp_c_mean", "precip": "precip_mm"}.items():
        missing_counts += [
            count_if(isnull(column)).alias(f"days_without_{metric}"),
            sum_or_zero(f"if({column} is null, rides, 0)").alias(
                f"rides_without_{metric}"
            ),
        ]
    by_month = with_weather(daily_rides, weather).groupBy("order_month")
    return by_month.agg(
        count("*").alias("ride_days"), F.sum("rides").alias("rides"), *missing_counts
    )


def _compute_stage_metrics(
    df: DataFrame, stages: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute metrics in one pass for stages given as (filter condition, revenue expression)."""
    order_aggs, summaries = [], []
    for stage, (condition, revenue) in stages.items():
        df = df.withColumn(f"{stage}_revenue", when(condition, revenue))
        order_aggs += [
            count_if(condition).alias(f"{stage}_rows"),
            count_if(condition & revenue.isNull()).alias(f"{stage}_blanks"),
            exact_sum(f"{stage}_revenue").alias(f"{stage}_total"),
        ]
        summary = struct(
            lit(STAGES.index(stage) + 1).alias("step"),
            lit(stage).alias("stage"),
            sum_or_zero(f"{stage}_rows").alias("row_count"),
            count_if(col(f"{stage}_rows") > 0).alias("orders"),
            sum_or_zero(f"{stage}_blanks").alias("null_revenue_rows"),
            round_to_double(f"sum({stage}_total)").alias("revenue"),
        )
        summaries.append(summary)
    order_metrics = df.groupBy("order_id").agg(*order_aggs)
    return order_metrics.agg(array(*summaries).alias("stages")).select(inline("stages"))
