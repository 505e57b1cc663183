"""Incremental loads that rewrite only the partitions affected by a delivery.

Each load commits its data and progress metadata atomically. An interrupted load leaves the
warehouse unchanged and is safe to retry.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, substr, substring_index

from martwright.functions.measures import rounded_sum
from martwright.models.marts import monthly_kpis, segment_totals
from martwright.models.staging import (
    to_staging_schema,
    get_compared_columns,
    repair_orders,
)
from martwright.models.star import build_customer_dimension
from martwright.operators.dedup import ascending_nulls_last, keep_first_per_key
from martwright.operators.joins import join_dimension
from martwright.operators.numbering import number_by_position
from martwright.plans import build
from martwright.plans.build import MONTH, TOTALS
from martwright.plans.feeds import TRIP_DATASET
from martwright.quality.checks import merge_quality_reports, build_quality_report
from martwright.schemas import DELIVERED_ORDERS
from martwright.sources.conform import trips_to_customers, trips_to_orders
from martwright.sources.trips import OPTIONAL_COLUMNS, read_trip_files
from martwright.storage.files import Location
from martwright.storage.scratch import materialize, temporary_tables
from martwright.storage.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

# Consecutive order ids per partition of the upserted table, a few hundred megabytes of data.
IDS_PER_PART = 2**22


def load_new_deliveries(warehouse: Warehouse, landing_path: str) -> list[str]:
    """Ingest trips from unprocessed deliveries and return the delivery names.

    A delivery is a file or directory in ``landing_path``. It should be copied with a ``_`` prefix
    and renamed when complete. Order ids continue without gaps, in delivery name order.

    If a full build exists, the marts and report are also updated, and the ``touched_months``
    metadata entry lists the rewritten months. Otherwise, only the raw layer is appended to.
    """
    warehouse.create("raw_orders", DELIVERED_ORDERS)
    landing_dir = Location(warehouse.spark, landing_path)
    new_deliveries = sorted(
        set(landing_dir.children())
        - _get_loaded_deliveries(warehouse.snapshot(), landing_dir)
    )
    if not new_deliveries:
        return []
    logger.info("Loading %s", ", ".join(new_deliveries))
    paths = [(landing_dir / name).path for name in new_deliveries]
    optional_columns = (*OPTIONAL_COLUMNS, "source_month")
    trips = read_trip_files(
        warehouse.spark, paths, optional_columns, with_positions=True
    )
    with temporary_tables(), warehouse.change() as txn:
        metadata = txn.notes
        existing_orders = txn.read("raw_orders")
        if metadata.setdefault("dataset_key", TRIP_DATASET) != TRIP_DATASET:
            raise ValueError(
                f"trips cannot be added to a build from {metadata['dataset_key']}"
            )
        metadata.setdefault("unique_ids", True)
        first_id = (
            metadata.get("next_order_id")
            or (existing_orders.agg(F.max("order_id")).first()[0] or 0) + 1
        )
        numbered_trips, trip_count = number_by_position(trips, "order_id", first_id)
        orders = trips_to_orders(numbered_trips, keep=["source_month"]).select(
            existing_orders.columns
        )
        new_orders = txn.append("raw_orders", orders)
        new_customers = _append_new_customers(txn, trips_to_customers(trips))
        metadata["loaded_deliveries"] = (
            metadata.get("loaded_deliveries", []) + new_deliveries
        )
        metadata["next_order_id"] = first_id + trip_count
        if _is_full_build(txn):
            _update_build_incrementally(
                warehouse, txn, new_orders, new_customers, first_id
            )
    build.register_current_tables(warehouse)
    return new_deliveries


def summarize_deliveries(raw_orders: DataFrame) -> DataFrame:
    """Return the order count, order id range and revenue for each monthly source file."""
    return raw_orders.groupBy("source_month").agg(
        count("*").alias("orders"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        rounded_sum("net_revenue").alias("revenue"),
    )


def upsert_orders(
    warehouse: Warehouse, delivery: DataFrame, ids_per_part: int = IDS_PER_PART
) -> list[str]:
    """Upsert raw orders into ``current_orders``, keeping the latest cleaned version of each.

    The row with the latest ``loaded_at`` is kept, with ties broken by sort order, so the upsert is
    idempotent and independent of delivery order. The table is range-partitioned by order id; only
    affected partitions are rewritten, and their keys are returned. Growth adds partitions without
    widening them. ``ids_per_part`` is fixed at table creation and should be larger for sparse ids.
    """
    columns = get_compared_columns(delivery)
    updates = repair_orders(delivery).select(*columns, "loaded_at")
    latest_first = [desc("loaded_at"), *ascending_nulls_last(columns)]
    with warehouse.change() as txn:
        range_size = txn.notes.setdefault("current_orders_ids_per_part", ids_per_part)
        return txn.merge(
            "current_orders",
            updates,
            expr(f"order_id div {range_size}"),
            lambda df: keep_first_per_key(df, "order_id", latest_first),
        )


def refresh_months(
    warehouse: Warehouse, delivery: DataFrame, from_scratch: bool = False
) -> DataFrame:
    """Load raw orders and rebuild only the affected month partitions.

    Exact duplicates share a date, so any duplicate from an earlier load is in a rebuilt month. If
    a full build exists, all its layers and its report are updated. Otherwise, or with
    ``from_scratch``, only ``stg_orders`` and ``mart_kpis`` are built; customers are not joined in
    that case, so there is no join fan-out.

    Returns the updated mart with ``revenue_before`` and a ``refreshed`` flag for each month.
    """
    with temporary_tables(), warehouse.change() as txn:
        # The delivery may repeat existing ids, making order counts non-additive across months.
        txn.drop(TOTALS)
        if from_scratch:
            for name in {"stg_orders", "mart_kpis", *txn.notes.pop("built_in_run", ())}:
                txn.drop(name)
        txn.create("mart_kpis", monthly_kpis(_stage_with_month(delivery)).schema)
        previous_kpis = txn.read("mart_kpis")
        if _is_full_build(txn):
            txn.notes.update(unique_ids=False, next_order_id=None)
            new_orders = txn.append(
                "raw_orders", delivery.to(txn.read("raw_orders").schema)
            )
            months = _update_build_incrementally(warehouse, txn, new_orders)
        else:
            months = txn.merge(
                "stg_orders", _stage_with_month(delivery), MONTH, DataFrame.distinct
            )
            rebuilt_kpis = monthly_kpis(txn.read("stg_orders", months))
            txn.replace_parts("mart_kpis", rebuilt_kpis, MONTH)

    previous_revenue = previous_kpis.select(
        MONTH, col("revenue").alias("revenue_before")
    )
    restated_kpis = (
        build.register_current_tables(warehouse)
        .read("mart_kpis")
        .join(previous_revenue, MONTH, "left")
    )
    return restated_kpis.withColumn("refreshed", _in_months(months))


def _is_full_build(snapshot: Snapshot) -> bool:
    return "built_in_run" in snapshot.notes


def _stage_with_month(raw: DataFrame) -> DataFrame:
    return build.with_month_partition(to_staging_schema(repair_orders(raw)))


def _get_loaded_deliveries(snapshot: Snapshot, landing_dir: Location) -> set[str]:
    """Return the names of deliveries already read by an incremental load or the full build."""
    loaded = set(snapshot.notes.get("loaded_deliveries", []))
    if "source_files" in snapshot:
        prefix = unquote(urlsplit(quote(landing_dir.uri(), safe="/:")).path) + "/"
        delivery_name = substring_index(substr("path", lit(len(prefix) + 1)), "/", 1)
        landing_files = snapshot.read("source_files").filter(
            col("path").startswith(prefix)
        )
        loaded.update(
            row[0] for row in landing_files.select(delivery_name).distinct().collect()
        )
    return loaded


def _append_new_customers(txn: Transaction, customers: DataFrame) -> DataFrame | None:
    """Append and return rows not yet in ``raw_customers``, or return None if there are none."""
    txn.create("raw_customers", customers.schema)
    new_customers = materialize(
        customers.subtract(txn.read("raw_customers")), "new-customers"
    )
    return (
        None if new_customers.isEmpty() else txn.append("raw_customers", new_customers)
    )


def _update_build_incrementally(
    warehouse: Warehouse,
    txn: Transaction,
    new_orders: DataFrame,
    new_customers: DataFrame | None = None,
    first_id: int | None = None,
) -> list[str]:
    """Propagate new raw rows to downstream tables and the report; return the rewritten months.

    The quality checks and segment mart count distinct ids across months, so they need full scans
    only when ids can repeat. Pass ``first_id`` if all new ids are greater than the existing ones.
    """
    merge_fn = (lambda df: df) if txn.notes["unique_ids"] else DataFrame.distinct
    months = txn.merge("stg_orders", _stage_with_month(new_orders), MONTH, merge_fn)
    staged = txn.read("stg_orders")
    if new_customers is not None:
        txn.append("dim_customers", build_customer_dimension(new_customers))
        # An extra dimension row for an existing customer fans out its facts in every month.
        affected_orders = join_dimension(
            staged, new_customers.select("customer_id"), "customer_id", "inner"
        )
        affected_months = (
            affected_orders.select(col(MONTH).cast("string")).distinct().collect()
        )
        months = sorted({*months, *(row[0] for row in affected_months)})

    filtered_tables = {"stg_orders": txn.read("stg_orders", months)}
    if months:
        facts = build.build_facts_by_month(
            filtered_tables["stg_orders"], txn["dim_customers"], len(months)
        )
        txn.replace_parts("fct_orders", facts, MONTH)
    if txn.notes["unique_ids"]:
        txn.replace(TOTALS, _refresh_totals(txn, months))
        filtered_tables[TOTALS] = txn[TOTALS].filter(_in_months(months))
    rebuilt_marts = build.build_monthly_marts(
        txn.read("fct_orders", months), ChainMap(filtered_tables, txn)
    )
    txn.replace_all(
        {
            **{
                name: _replace_months(txn[name], months, rebuilt_marts[name])
                for name in rebuilt_marts
            },
            "mart_segment_performance": build.build_segment_mart(txn),
            "quality_checks": _refresh_quality_checks(
                txn, months, new_orders, first_id
            ),
        }
    )
    txn.notes["touched_months"] = months
    build.publish_warehouse_report(warehouse, txn)
    return months


def _refresh_totals(snapshot: Snapshot, months: list[str]) -> DataFrame:
    """Return the totals with ``months`` recomputed, or compute all months if no totals exist."""
    if TOTALS not in snapshot:
        return segment_totals(snapshot["fct_orders"], snapshot["stg_orders"])
    rebuilt_totals = segment_totals(
        snapshot.read("fct_orders", months), snapshot.read("stg_orders", months)
    )
    return _replace_months(snapshot[TOTALS], months, rebuilt_totals)


def _refresh_quality_checks(
    snapshot: Snapshot, months: list[str], new_orders: DataFrame, first_id: int | None
) -> DataFrame:
    """Return the quality report for all orders.

    If ``first_id`` is given, only the new orders are checked, as read back from storage, and the
    results are merged into the existing report.
    """
    if first_id is None:
        return build_quality_report(snapshot["raw_orders"], snapshot["stg_orders"])
    staged = snapshot.read("stg_orders", months).filter(col("order_id") >= first_id)
    return merge_quality_reports(
        snapshot["quality_checks"], build_quality_report(new_orders, staged)
    )


def _replace_months(
    existing: DataFrame, months: list[str], rebuilt: DataFrame
) -> DataFrame:
    return existing.filter(~_in_months(months)).unionByName(rebuilt)


def _in_months(months: list[str]) -> Column:
    return col(MONTH).cast("string").isin(months)
