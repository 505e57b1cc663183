"""Raw order audits for rule violations, revenue mismatches, duplicates and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from martwright.functions.dates import calendar_date
from martwright.functions.pricing import gross_amount, net_amount
from martwright.models.staging import (
    COMPARED_COLUMNS,
    cleaning_rules,
    violates_cleaning_rules,
    normalize_orders,
    repairs,
    with_ride_details,
)
from martwright.operators.joins import join_dimension

# Two amounts match if they differ by at most half a cent.
AMOUNT_TOLERANCE = 0.005

# A row is late if it is loaded more than this many days after the order date.
ON_TIME_DAYS = 1


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the unmodified rows that violate a cleaning rule, with a ``broken_rules`` array."""
    violated_rules = array(
        *(when(rule, name) for name, rule in cleaning_rules().items())
    )
    invalid_orders = with_ride_details(raw).filter(violates_cleaning_rules())
    return invalid_orders.select(
        *raw.columns, array_compact(violated_rules).alias("broken_rules")
    )


def explode_rule_violations(invalid_orders: DataFrame) -> DataFrame:
    """Explode invalid orders into one row per rule violation, with its staging outcome."""
    violations = normalize_orders(invalid_orders).withColumn(
        "broken_rule", explode("broken_rules")
    )
    cannot_impute = isnull("gross_revenue") | isnull("discount_rate")
    outcome = (
        when(isnull("order_date"), "dropped")
        .when((col("broken_rule") == "null_net_revenue") & cannot_impute, "unrepaired")
        .otherwise("repaired")
    )
    return violations.select(
        "order_id", "loaded_at", "broken_rule", outcome.alias("outcome")
    )


def find_revenue_mismatches(raw: DataFrame) -> DataFrame:
    """Return rows whose amounts differ from those recomputed from quantity, price and discount."""
    expected_gross = gross_amount("quantity", "unit_price")
    recomputed = normalize_orders(raw).select(
        "order_id",
        "quantity",
        "unit_price",
        "discount_rate",
        "gross_revenue",
        expected_gross.alias("expected_gross"),
        "net_revenue",
        net_amount(expected_gross, "discount_rate").alias("expected_net"),
    )
    return recomputed.filter(
        _amounts_differ("gross_revenue", "expected_gross")
        | _amounts_differ("net_revenue", "expected_net")
    )


def find_duplicate_orders(raw: DataFrame) -> DataFrame:
    """Return each duplicated order with its differing columns and raw and staged row counts.

    Duplicate ids are found first using only the id column, so the full comparison runs only on
    their rows. Comparing min and max allows partial aggregation before the shuffle and avoids
    pairwise comparisons.
    """
    duplicate_ids = (
        raw.groupBy("order_id").count().filter(col("count") > 1).select("order_id")
    )
    duplicates = join_dimension(
        normalize_orders(raw), duplicate_ids, "order_id", how="inner"
    )

    non_key_columns = sorted(name for name in COMPARED_COLUMNS if name != "order_id")
    cleaning_exprs = {**repairs(), "order_date": calendar_date("order_date")}
    staged_row = struct(
        *(cleaning_exprs.get(name, col(name)).alias(name) for name in non_key_columns)
    )
    differing_columns = (
        when(_has_multiple_values(name), name) for name in non_key_columns
    )
    return duplicates.groupBy("order_id").agg(
        count("*").alias("raw_rows"),
        count_distinct(when(isnotnull("order_date"), staged_row)).alias("staged_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def daily_load_quality(raw: DataFrame) -> DataFrame:
    """Count duplicates, rule violations and late-arriving rows by load date."""
    rules = cleaning_rules()
    load_date = calendar_date("loaded_at")
    delay = datediff(load_date, calendar_date("order_date"))
    quality_metrics = {
        "null_dates": count_if(rules["null_order_date"]),
        "null_revenue": count_if(rules["null_net_revenue"]),
        "negative_distances": count_if(rules["negative_distance"]),
        "late_rows": count_if(delay > ON_TIME_DAYS),
        "max_delay_days": F.max(delay),
    }
    daily_loads = (
        with_ride_details(raw)
        .groupBy(load_date.alias("load_date"))
        .agg(
            count("*").alias("raw_rows"),
            *(agg_expr.alias(name) for name, agg_expr in quality_metrics.items()),
        )
    )
    first_loads = raw.groupBy("order_id").agg(F.min(load_date).alias("load_date"))
    new_order_count = coalesce("count", lit(0))
    return daily_loads.join(
        first_loads.groupBy("load_date").count(), "load_date", "left"
    ).select(
        "load_date",
        "raw_rows",
        new_order_count.alias("new_orders"),
        (col("raw_rows") - new_order_count).alias("duplicate_rows"),
        *quality_metrics,
    )


def compute_arrival_delays(raw: DataFrame) -> DataFrame:
    """Return the order count and cumulative share for each first-arrival delay in days.

    This shows how long late-arriving data can change a month's figures. An order dated after its
    load, which can only result from clock skew, counts as on time.
    """
    delay = datediff(calendar_date("loaded_at"), calendar_date("order_date"))
    first_arrival = F.min(struct("loaded_at", delay.alias("delay")))
    delay_counts = (
        raw.filter(isnotnull("order_date"))
        .groupBy("order_id")
        .agg(greatest(first_arrival["delay"], lit(0)).alias("delay_days"))
        .groupBy("delay_days")
        .agg(count("*").alias("orders"))
    )
    # The unpartitioned windows are safe: there is one row per delay, bounded by the date range.
    cumulative_orders = F.sum("orders").over(Window.orderBy("delay_days"))
    return delay_counts.withColumn(
        "arrived_share", cumulative_orders / F.sum("orders").over(Window.partitionBy())
    )


def _amounts_differ(actual: str, expected: str) -> Column:
    null_mismatch = isnull(actual) != isnull(expected)
    return null_mismatch | (F.abs(col(actual) - col(expected)) > AMOUNT_TOLERANCE)


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that tests for multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
