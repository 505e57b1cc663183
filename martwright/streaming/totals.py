"""Streams that maintain exact running totals. See ``start_updates`` for ``interval``.

Each micro-batch is aggregated into increments that are added to the stored totals, so its cost
depends on the batch size and not on the history. Amounts are stored as exact decimals alongside
their rounded values, so batch boundaries cannot introduce rounding errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import hour_start, month_start
from martwright.functions.measures import (
    DISTANCE_SCALE,
    exact_sum,
    round_to_double,
    rounded_quotient,
    sum_or_zero,
    value_count,
)
from martwright.models.staging import COMPARED_COLUMNS, cleaning_rules, repair_orders
from martwright.operators.joins import join_dimension
from martwright.quality.checks import DUPLICATES_CHECK
from martwright.sources.conform import amount_or_zero, zone_or_unknown
from martwright.storage.scratch import temporary_tables
from martwright.storage.warehouse import Transaction, Warehouse, create_empty_table
from martwright.streaming.batches import (
    computed_once,
    customers_of,
    deduplicate_stream,
    is_new_group,
    start_updates,
    with_batch_time,
)

# The cleaning rules whose violations the quality stream counts.
MONITORED_RULES = ("null_net_revenue", "null_order_date", "low_quantity")

# Columns of the streaming mart that are only used for incremental aggregation.
KPI_ACCUMULATORS = (
    "revenue_total",
    "revenue_values",
    "distance_total",
    "distance_values",
)


def start_monthly_kpis(
    raw_orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``mart_kpis`` to match a full rebuild, including past months.

    The KPIs need distinct staged rows, distinct orders per month and distinct customers per
    month. Each row is expanded into these three deduplication keys, and a single state store
    emits the first occurrence of each. Every KPI can then be computed from plain sums.
    """
    dedup_keys = repair_orders(raw_orders).select(
        month_start("order_date").alias("order_month"),
        expr(f"""stack(3,
                struct({", ".join(COMPARED_COLUMNS)}), null, null,
                null, order_id, null,
                null, null, customer_id
            ) as (staged_row, seen_order, seen_customer)"""),
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        with customers_of(
            batch, "staged_row.customer_id", customers
        ) as batch_customers:
            increments = _compute_kpi_increments(batch, batch_customers)
            current_totals = txn.read("mart_kpis").select(increments.columns)
            txn.replace(
                "mart_kpis", _compute_kpi_totals(increments.unionByName(current_totals))
            )

    with temporary_tables():
        empty_keys = create_empty_table(warehouse.spark, dedup_keys.schema)
        empty_increments = _compute_kpi_increments(empty_keys, customers.limit(0))
    warehouse.create("mart_kpis", _compute_kpi_totals(empty_increments).schema)
    return start_updates(
        deduplicate_stream(dedup_keys), warehouse, "mart_kpis", merge_batch, interval
    )


def start_quality_checks(
    raw_orders: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain running counts over all raw rows in the single-row ``quality_totals`` table.

    The rollup has one group per order, used to detect new orders, and a grand total group, whose
    streaming state accumulates the other counts. Read the table with ``evaluate_quality_checks``.
    """
    rules = cleaning_rules()
    counters = {
        "rows_seen": count("*"),
        **{r: count_if(rules[r]) for r in MONITORED_RULES},
    }
    rollup_counts = (
        with_batch_time(raw_orders)
        .rollup("order_id")
        .agg(
            is_new_group().alias("is_new"),
            *(c.alias(name) for name, c in counters.items()),
        )
        .select(
            (col("is_new") & isnotnull("order_id")).cast("long").alias("orders"),
            *counters,
        )
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        # The max is the latest grand total, since no other group's count can exceed it.
        latest_counts = (F.max(name).alias(name) for name in counters)
        combined = batch.unionByName(txn.read("quality_totals"))
        txn.replace(
            "quality_totals",
            combined.agg(F.sum("orders").alias("orders"), *latest_counts),
        )

    warehouse.create("quality_totals", rollup_counts.schema)
    return start_updates(
        rollup_counts, warehouse, "quality_totals", merge_batch, interval
    )


def evaluate_quality_checks(quality_totals: DataFrame) -> DataFrame:
    """Unpivot the running totals into one row per check, with its ``value`` and ``failed`` flag."""
    totals = quality_totals.agg(
        *(sum_or_zero(name).alias(name) for name in quality_totals.columns)
    )
    duplicates = (col("rows_seen") - col("orders")).alias(DUPLICATES_CHECK)
    checks = totals.unpivot(
        "rows_seen", [duplicates, *MONITORED_RULES], "test", "value"
    )
    return checks.select(
        "test", "value", "rows_seen", (col("value") > 0).alias("failed")
    )


def start_zone_demand(
    trips: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ride counts and revenue per hour and pickup zone in ``hourly_zone_demand``.

    The table is the only state, and each micro-batch rewrites only the months it has trips for.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        with computed_once(
            _compute_hourly_totals(_compute_hourly_increments(batch))
        ) as batch_totals:
            txn.merge(
                "hourly_zone_demand",
                batch_totals,
                month_start("hour_start"),
                _compute_hourly_totals,
            )

    # Select columns here because column pruning does not cross the micro-batch boundary.
    dated_trips = trips.filter(isnotnull("tpep_pickup_datetime")).select(
        hour_start("tpep_pickup_datetime").alias("hour_start"),
        zone_or_unknown("pulocationid").alias("pu_location_id"),
        amount_or_zero("total_amount").alias("amount"),
    )
    warehouse.create(
        "hourly_zone_demand",
        _compute_hourly_totals(_compute_hourly_increments(dated_trips)).schema,
    )
    return start_updates(
        dated_trips, warehouse, "hourly_zone_demand", merge_batch, interval
    )


def _compute_kpi_increments(dedup_keys: DataFrame, customers: DataFrame) -> DataFrame:
    # Only staged rows have a customer_id here, so only they fan out in the join.
    flattened = dedup_keys.select(
        "order_month", "seen_order", "seen_customer", "staged_row.*"
    )
    return (
        join_dimension(flattened, customers.select("customer_id"), "customer_id")
        .groupBy("order_month")
        .agg(
            count("seen_order").alias("orders"),
            count("seen_customer").alias("active_customers"),
            exact_sum("net_revenue").alias("revenue_total"),
            value_count("net_revenue").alias("revenue_values"),
            exact_sum("trip_distance").alias("distance_total"),
            value_count("trip_distance").alias("distance_values"),
        )
    )


def _compute_kpi_totals(increments: DataFrame) -> DataFrame:
    mean_distance = rounded_quotient(
        "sum(distance_total)", "sum(distance_values)", DISTANCE_SCALE
    )
    return increments.groupBy("order_month").agg(
        F.sum("orders").alias("orders"),
        F.sum("active_customers").alias("active_customers"),
        round_to_double("sum(revenue_total)").alias("revenue"),
        rounded_quotient("sum(revenue_total)", "sum(revenue_values)").alias(
            "avg_order_value"
        ),
        mean_distance.alias("avg_trip_distance"),
        *(F.sum(name).alias(name) for name in KPI_ACCUMULATORS),
    )


def _compute_hourly_increments(dated_trips: DataFrame) -> DataFrame:
    return dated_trips.groupBy("hour_start", "pu_location_id").agg(
        count("*").alias("rides"), exact_sum("amount").alias("revenue_total")
    )


def _compute_hourly_totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy("hour_start", "pu_location_id").agg(
        F.sum("rides").alias("rides"),
        round_to_double("sum(revenue_total)").alias("revenue"),
        F.sum("revenue_total").alias("revenue_total"),
    )
