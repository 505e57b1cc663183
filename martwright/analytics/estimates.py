"""Approximate aggregations with known error, for when exact computation is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
)

from martwright.functions.dates import calendar_date, month_start
from martwright.functions.measures import exact_sum
from martwright.operators.sampling import DEFAULT_SEED, sample_at_most
from martwright.sources.conform import DEMO_ROW_CAP, amount_or_zero

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# Sample one in every SAMPLING_FACTOR trips, up to the row cap.
SAMPLING_FACTOR = 10


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of order ids and customer ids."""
    return (
        orders.filter(isnotnull("order_date"))
        .groupBy(calendar_date("order_date").alias("day"))
        .agg(
            hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("order_sketch"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customer_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per day, month and year by merging daily sketches."""
    period_cols = [
        "day",
        *(trunc("day", grain).alias(grain) for grain in ("month", "year")),
    ]
    periods = sketches.unpivot(
        ["order_sketch", "customer_sketch"], period_cols, "grain", "period_start"
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    return periods.groupBy("grain", "period_start").agg(
        estimate_cardinality("order_sketch").alias("orders"),
        estimate_cardinality("customer_sketch").alias("active_customers"),
    )


def estimate_order_value_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate order value quantiles per month and channel using bounded-size summaries."""
    quantiles = percentile_approx(
        "net_revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    aggregated = (
        staged.filter(isnotnull("net_revenue"))
        .groupBy(month_start("order_date").alias("order_month"), "channel")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("quantiles")


def sampled_kpi_estimates(
    trips: DataFrame, row_cap: int = DEMO_ROW_CAP, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Extrapolate rides and revenue per source month from a uniform sample of all trips."""
    total_rows = trips.count()
    sample_size = min(row_cap, math.ceil(total_rows / SAMPLING_FACTOR))
    scale_factor = total_rows / sample_size if sample_size else 0.0
    amounts = trips.select(
        "source_month", amount_or_zero("total_amount").alias("amount")
    )
    sample_totals = (
        sample_at_most(amounts, sample_size, seed)
        .groupBy("source_month")
        .agg(
            count("*").alias("rides"),
            exact_sum("amount").cast("double").alias("revenue"),
        )
    )
    monthly = (
        trips.select("source_month")
        .distinct()
        .join(sample_totals, "source_month", "left")
    )
    return monthly.fillna(0).select(
        "source_month",
        lit(sample_size).cast("long").alias("sample_size"),
        col("rides").alias("sampled_rides"),
        (col("rides") * scale_factor).alias("estimated_rides"),
        (col("revenue") * scale_factor).alias("estimated_revenue"),
    )
