"""The full build: from a feed through every layer to the published report.

Each layer reads the persisted tables of its upstream layers and is committed together with a
completion marker, so an interrupted build loses at most the layer in progress. The build runs in
a draft, so readers see the last complete build until the new one is published.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from martwright.functions.dates import month_start
from martwright.models import marts, star
from martwright.models.staging import stage_orders
from martwright.operators.joins import can_broadcast
from martwright.plans.feeds import Feed
from martwright.quality.checks import build_quality_report
from martwright.report.bundle import Report, assemble_report, publish_report
from martwright.schemas import DAILY_WEATHER
from martwright.storage.catalog import refresh_registered_tables
from martwright.storage.parts import MAX_CONCURRENT_WRITERS
from martwright.storage.scratch import materialize, temporary_tables
from martwright.storage.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    create_empty_table,
)

logger = logging.getLogger(__name__)

WEATHER_TABLES = ("dim_weather_daily", "mart_weather_impact")
RAW_TABLES = ("raw_orders", "raw_customers", "dim_weather_daily", "source_files")

# Maintained only while order ids are unique, as only then are order counts additive across months.
TOTALS = "segment_totals"

# Source-dependent tables that may exist in one build but not the next.
_SOURCE_TABLES = (*WEATHER_TABLES, *RAW_TABLES, TOTALS)

# Large tables that incremental loads update are partitioned by month.
MONTH = "order_month"
_PARTS = {"stg_orders": MONTH, "fct_orders": MONTH}


def build_warehouse(warehouse: Warehouse, feed: Feed) -> Snapshot:
    """Rebuild every table and the report, and register the tables as SQL views."""
    load_raw_layer(warehouse, feed)
    return finish_build(warehouse)


def refresh_warehouse(
    warehouse: Warehouse, primary: Callable[[], Feed], fallback: Callable[[], Feed]
) -> Snapshot:
    """Run a full build from the primary source or, if it fails to load, from the fallback."""
    load_with_fallback(warehouse, primary, fallback)
    return finish_build(warehouse)


def resume_build(warehouse: Warehouse) -> Snapshot:
    """Resume an interrupted build from its committed tables, without rereading the source.

    ``notes["built_in_run"]`` records which attempt wrote each table.
    """
    metadata = warehouse.draft().notes
    if not metadata:
        raise LookupError(f"{warehouse.root.path} has no unfinished build")
    return finish_build(warehouse, run=max(metadata["built_in_run"].values()) + 1)


def load_raw_layer(
    warehouse: Warehouse, feed: Feed, fallback_reason: str | None = None
) -> None:
    """Start a build by writing the raw tables and dataset key, replacing any unfinished build."""
    with warehouse.change(draft=True) as transaction:
        transaction.clear()
        transaction.notes.update(
            dataset_key=feed.dataset_key,
            unique_ids=feed.unique_ids,
            fallback_reason=fallback_reason,
            built_in_run={},
            loaded_deliveries=[],
            next_order_id=None,
        )
        _write_tables(transaction, _build_raw_layer(feed), run=1)
        if feed.weather is not None and transaction.read("dim_weather_daily").isEmpty():
            transaction.drop("dim_weather_daily")


def load_with_fallback(
    warehouse: Warehouse, primary: Callable[[], Feed], fallback: Callable[[], Feed]
) -> Snapshot:
    """Load the raw layer from the primary source or, if any part of it fails, from the fallback.

    A corrupt file may not fail until midway through the write, so the write is part of the attempt.
    The reason is logged and recorded in ``notes["fallback_reason"]``. Returns the draft.
    """
    try:
        load_raw_layer(warehouse, primary())
    except Exception as error:
        reason = _format_error(error)
        logger.warning(
            "The primary source failed, so the fallback is loaded. %s", reason
        )
        load_raw_layer(warehouse, fallback(), reason)
    return warehouse.draft()


def finish_build(warehouse: Warehouse, run: int = 1) -> Snapshot:
    """Build the tables missing from the draft, then publish the draft and the report.

    If there is no draft, start from the published raw layer, e.g. after appending deliveries.
    """
    if not warehouse.draft():
        _create_draft_from_raw_layer(warehouse)
    draft = warehouse.draft()
    unique_ids = draft.notes["unique_ids"]
    totals_layer = [_build_totals_layer] if unique_ids else []
    for build_layer in (
        partial(_build_staging_layer, unique_ids),
        _build_fact_layer,
        *totals_layer,
        _build_mart_layer,
    ):
        with temporary_tables():
            layer_tables = build_layer(draft)
            if layer_tables.keys() - draft.keys():
                with warehouse.change(draft=True) as draft:
                    _write_tables(draft, layer_tables, run)
    publish_warehouse_report(warehouse, draft)
    warehouse.publish_draft(outdated=_SOURCE_TABLES)
    return register_current_tables(warehouse)


def publish_warehouse_report(warehouse: Warehouse, tables: Snapshot) -> None:
    """Replace the warehouse's report with one built from ``tables``."""
    report = assemble_report(tables, tables.notes["dataset_key"])
    publish_report(warehouse.spark, report, report_root(warehouse))


def register_current_tables(warehouse: Warehouse) -> Snapshot:
    """Point the session's temp views and any registered catalog tables at the current snapshot."""
    refresh_registered_tables(warehouse)
    tables = warehouse.snapshot()
    for name in set(_SOURCE_TABLES) - tables.keys():
        warehouse.spark.catalog.dropTempView(name)
    tables.register_views()
    return tables


def expire_builds(warehouse: Warehouse, kept_versions: int = 1) -> list[str]:
    """Delete this run's superseded tables, reports and abandoned builds, and return their paths."""
    stores = (warehouse, Warehouse(warehouse.spark, report_root(warehouse)))
    deleted_paths = [path for store in stores for path in store.expire(kept_versions)]
    logger.info("Freed %d superseded folders and manifests", len(deleted_paths))
    return deleted_paths


def with_month_partition(staged: DataFrame) -> DataFrame:
    """Add the month partition column to staged orders."""
    return staged.withColumn(MONTH, month_start("order_date"))


def build_facts_by_month(
    staged: DataFrame, customers: DataFrame, months: int | None = None
) -> DataFrame:
    """Build facts from persisted staging, rebalancing after a shuffle join over many months.

    Pass ``months``, the number of distinct months in ``staged``, to avoid a scan to count them.
    """
    facts = star.order_facts(staged, customers)
    return (
        facts
        if can_broadcast(customers)
        else _gather_many_months(facts, staged, months)
    )


def build_monthly_marts(
    facts: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the marts in which each month depends only on its own facts.

    If ``tables`` has a totals table, both it and staging must cover the same months as ``facts``.
    """
    orders = tables["stg_orders"] if TOTALS in tables else facts
    layer = {"mart_kpis": marts.monthly_kpis(orders, tables.get(TOTALS))}
    if "dim_weather_daily" in tables:
        layer["mart_weather_impact"] = marts.weather_impact(
            facts, tables["dim_weather_daily"]
        )
    return layer


def build_segment_mart(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the segment performance mart, which aggregates facts across all months."""
    return marts.segment_performance(tables["fct_orders"], tables.get(TOTALS))


def build_monthly_overview(tables: Snapshot) -> DataFrame:
    """Join the two monthly marts. Without weather data, rides are counted from the facts."""
    if "mart_weather_impact" in tables:
        impact = tables["mart_weather_impact"]
    else:
        facts = tables["fct_orders"]
        impact = marts.weather_impact(
            facts, create_empty_table(facts.sparkSession, DAILY_WEATHER)
        )
    weather_metrics = impact.select(MONTH, "rides", "avg_temp_c", "avg_precip_mm")
    return (
        tables["mart_kpis"]
        .join(weather_metrics, MONTH)
        .select(
            *(MONTH, "orders", "active_customers", "rides", "revenue"),
            *("avg_order_value", "avg_trip_distance", "avg_temp_c", "avg_precip_mm"),
        )
    )


def build_report_from_feed(feed: Feed) -> Report:
    """Return the report that a full build would publish, without writing the warehouse.

    Only staging and any totals, which several report sections share, are materialized to scratch.
    """
    tables = _build_raw_layer(feed)
    if feed.weather is not None and feed.weather.isEmpty():
        del tables["dim_weather_daily"]
    tables["dim_customers"] = star.build_customer_dimension(feed.customers)
    staged = stage_orders(feed.orders, unique_ids=feed.unique_ids)
    tables["stg_orders"] = materialize(staged, "staged")
    tables |= _build_fact_layer(tables)
    if feed.unique_ids:
        tables["stg_orders"] = with_month_partition(tables["stg_orders"])
        tables[TOTALS] = materialize(_build_totals_layer(tables)[TOTALS], "totals")
    tables |= _build_mart_layer(tables)
    return assemble_report(tables, feed.dataset_key)


def report_root(warehouse: Warehouse) -> str:
    """Return the path where a build publishes its report."""
    return (warehouse.root / "report").path


def _create_draft_from_raw_layer(warehouse: Warehouse) -> None:
    published = warehouse.snapshot()
    if "dataset_key" not in published.notes:
        raise LookupError(f"{warehouse.root.path} has no raw layer to build on")
    with warehouse.change(draft=True) as transaction:
        for name in published.keys() & RAW_TABLES:
            transaction.adopt(name, published)
        transaction.notes.update(
            published.notes, built_in_run=dict.fromkeys(transaction, 1)
        )


def _build_raw_layer(feed: Feed) -> dict[str, DataFrame]:
    layer = {"raw_orders": feed.orders, "raw_customers": feed.customers}
    if feed.weather is not None:
        layer["dim_weather_daily"] = star.build_weather_dimension(feed.weather)
    if feed.files:
        paths = pa.table({"path": [unquote(urlsplit(uri).path) for uri in feed.files]})
        layer["source_files"] = feed.orders.sparkSession.createDataFrame(paths)
    return layer


def _build_staging_layer(
    unique_ids: bool, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    raw_orders = tables["raw_orders"]
    staged = with_month_partition(stage_orders(raw_orders, unique_ids=unique_ids))
    return {
        "stg_orders": _gather_many_months(staged, raw_orders),
        "dim_customers": star.build_customer_dimension(tables["raw_customers"]),
    }


def _build_fact_layer(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    staged = tables["stg_orders"]
    months = len(tables.folders("stg_orders")) if isinstance(tables, Snapshot) else None
    return {
        "fct_orders": build_facts_by_month(staged, tables["dim_customers"], months),
        "quality_checks": build_quality_report(tables["raw_orders"], staged),
    }


def _build_totals_layer(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {TOTALS: marts.segment_totals(tables["fct_orders"], tables["stg_orders"])}


def _build_mart_layer(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    segments = {"mart_segment_performance": build_segment_mart(tables)}
    return build_monthly_marts(tables["fct_orders"], tables) | segments


def _gather_many_months(
    rows: DataFrame, orders: DataFrame, months: int | None = None
) -> DataFrame:
    """Rebalance ``rows`` if the persisted ``orders`` span more months than a task's writer limit.

    Within that limit, writing one file per task and month is cheaper than another full shuffle.
    """
    if months is None:
        months = orders.agg(count_distinct(month_start("order_date"))).first()[0]
    return rows.hint("rebalance", MONTH) if months > MAX_CONCURRENT_WRITERS else rows


def _write_tables(
    transaction: Transaction, tables: Mapping[str, DataFrame], run: int
) -> None:
    logger.info("Building %s", ", ".join(tables))
    transaction.replace_all(tables, _PARTS)
    transaction.notes["built_in_run"].update(dict.fromkeys(tables, run))


def _format_error(error: Exception) -> str:
    """Format an error's type and the messages in its cause chain, omitting stack traces."""
    lines = (
        line for line in str(error).splitlines() if line.strip() and line[0] != "\t"
    )
    return f"{type(error).__name__}: {' '.join(dict.fromkeys(lines))}"
