"""Jobs that rebuild the warehouse or the report at ``root`` from the inputs in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from martwright.functions.measures import sum_or_zero
from martwright.functions.text import format_count
from martwright.plans import build, feeds
from martwright.plans.incremental import refresh_months
from martwright.quality.checks import DUPLICATES_CHECK, STAGING_CHECKS, row_counts
from martwright.report import bundle
from martwright.report.headlines import build_takeaways
from martwright.sources.tables import read_table, table_path
from martwright.sources.weather import get_site_weather
from martwright.storage.warehouse import Warehouse

# The weather site where the trips took place.
TRIP_SITE = "city"

# Date of the most recent retail accounting close.
LAST_CLOSE_DATE = date(2023, 12, 1)


def refresh_trip_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    row_cap: int | None = None,
    faults: bool = False,
) -> DataFrame:
    """Run a full refresh from trip and weather data and return the two monthly marts combined."""
    feed = _trip_feed(spark, data_dir, row_cap, faults)
    return build.build_monthly_overview(
        build.build_warehouse(Warehouse(spark, root), feed)
    )


def refresh_demo_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh from all trips with injected faults; return counts and check results."""
    feed = _trip_feed(spark, data_dir, row_cap=None, faults=True)
    tables = build.build_warehouse(Warehouse(spark, root), feed)
    metrics = {
        "raw_customers": ("raw_customers", count("*")),
        "raw_orders": ("raw_orders", count("*")),
        "raw_null_revenue": ("raw_orders", count_if(isnull("net_revenue"))),
        "raw_sentinel_distances": ("raw_orders", count_if(col("trip_distance") == -1)),
        "stg_orders": ("stg_orders", count("*")),
        "fct_orders": ("fct_orders", count("*")),
        "mart_orders": ("mart_kpis", sum_or_zero("orders")),
    }
    metric_columns = (
        tables[table].agg(agg_expr).scalar().alias(name)
        for name, (table, agg_expr) in metrics.items()
    )
    check_columns = (
        F.max(when(col("test") == check_name, col("value"))).alias(check_name)
        for check_name in (DUPLICATES_CHECK, *STAGING_CHECKS)
    )
    results = tables["quality_checks"].agg(
        *check_columns, count_if("failed").alias("failed_checks")
    )
    return results.select(*metric_columns, "*")


def refresh_retail_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh from the retail feed and return the monthly mart with ``dataset_key``."""
    warehouse = Warehouse(spark, root)
    report = _build_and_load(warehouse, feeds.retail_feed(spark, data_dir))
    return warehouse.read("mart_kpis").withColumn(
        "dataset_key", report.dataset_key.scalar()
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh from the ride feed and return row counts for each layer's tables."""
    tables = build.build_warehouse(
        Warehouse(spark, root), feeds.ride_feed(spark, data_dir)
    )
    counts = row_counts(
        {name: tables[name] for name in tables if name != "quality_checks"}
    )
    return counts.withColumn("row_count_text", format_count("row_count"))


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    close_date: date = LAST_CLOSE_DATE,
) -> DataFrame:
    """Show how retail loads since the accounting close have restated each month's revenue.

    Staging and the mart are built as of ``close_date``; later loads rebuild only affected months.
    """
    orders = read_table(spark, data_dir, "retail_orders")
    before_close = col("loaded_at") < lit(close_date).cast("timestamp_ntz")
    warehouse = Warehouse(spark, root)
    refresh_months(warehouse, orders.filter(before_close), from_scratch=True)
    return refresh_months(warehouse, orders.filter(~before_close)).drop(
        "avg_trip_distance"
    )


def publish_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the ride feed report, read it back, and return a row count per bundle member."""
    report = _publish_and_load(Warehouse(spark, root), feeds.ride_feed(spark, data_dir))
    return row_counts(report.members()).select(
        col("table_name").alias("member"),
        "row_count",
        report.dataset_key.scalar().alias("dataset_key"),
    )


def report_takeaways(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the ride orders report and derive its takeaways using only the published bundle."""
    feed = feeds.ride_feed(spark, data_dir, with_weather=False)
    report = _publish_and_load(Warehouse(spark, root), feed)
    return build_takeaways(report.row_counts, report.tests, report.monthly_kpis)


def _trip_feed(
    spark: SparkSession, data_dir: str, row_cap: int | None, faults: bool
) -> feeds.Feed:
    paths = [table_path(data_dir, "taxi_trips"), table_path(data_dir, "legacy_trips")]
    weather = get_site_weather(
        read_table(spark, data_dir, "weather_payloads"), TRIP_SITE
    )
    return feeds.trip_feed(spark, paths, weather, row_cap, faults)


def _build_and_load(warehouse: Warehouse, feed: feeds.Feed) -> bundle.Report:
    build.build_warehouse(warehouse, feed)
    return bundle.load_report(warehouse.spark, build.report_root(warehouse))


def _publish_and_load(warehouse: Warehouse, feed: feeds.Feed) -> bundle.Report:
    bundle.publish_report(
        warehouse.spark,
        build.build_report_from_feed(feed),
        build.report_root(warehouse),
    )
    return bundle.load_report(warehouse.spark, build.report_root(warehouse))
