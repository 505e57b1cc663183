"""Jobs that run data quality checks and audits on the inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.models import views
from martwright.models.staging import stage_orders
from martwright.quality import checks, layers, raw_orders, trip_files
from martwright.sources.tables import read_table
from martwright.storage.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four quality checks on the ride orders, including counts before cleaning."""
    raw = read_table(spark, data_dir, "ride_orders")
    return checks.build_quality_report(raw, stage_orders(raw))


def quarantine_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy invalid ride orders to ``quarantined_orders``; list violations and staging outcomes."""
    invalid_orders = raw_orders.find_invalid_rows(
        read_table(spark, data_dir, "ride_orders")
    )
    return raw_orders.explode_rule_violations(
        Warehouse(spark, root).replace("quarantined_orders", invalid_orders)
    )


def audit_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List retail orders whose stored amounts do not match their quantity, price and discount."""
    return raw_orders.find_revenue_mismatches(
        read_table(spark, data_dir, "retail_orders")
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated ride orders and the columns that differ between their rows."""
    return raw_orders.find_duplicate_orders(read_table(spark, data_dir, "ride_orders"))


def daily_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late-arriving rows by load date to find when ride feed quality degraded."""
    return raw_orders.daily_load_quality(read_table(spark, data_dir, "ride_orders"))


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long ride orders take to arrive, to decide when a month can be closed."""
    return raw_orders.compute_arrival_delays(read_table(spark, data_dir, "ride_orders"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue at each stage from raw ride orders to facts."""
    raw = read_table(spark, data_dir, "ride_orders")
    return layers.reconcile_layers(
        raw, stage_orders(raw), views.ride_facts(spark, data_dir)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer join fan-out per vendor and flag missing or unused dimension keys."""
    customers = read_table(spark, data_dir, "ride_customers")
    return layers.audit_join_fanout(views.staged_rides(spark, data_dir), customers)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List retail orders with a null or unknown customer id, or an order date before signup."""
    raw = read_table(spark, data_dir, "retail_orders")
    customers = read_table(spark, data_dir, "retail_customers")
    return layers.orphan_orders(stage_orders(raw), customers, key_profile=raw)


def weather_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per month that lack temperature or precipitation data in the weather mart."""
    facts = views.ride_facts(spark, data_dir)
    return layers.audit_weather_coverage(facts, views.ride_weather(spark, data_dir))


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that reduce monthly revenue but have no matching charge."""
    return trip_files.audit_refunds(read_table(spark, data_dir, "taxi_trips"))


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undated, out-of-month, duplicate, resent and negative-value records per trip file."""
    return trip_files.audit_trip_files(read_table(spark, data_dir, "taxi_trips"))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each trip file to detect drift and missing values."""
    return trip_files.profile_columns(read_table(spark, data_dir, "taxi_trips"))
