"""Jobs that compute individual report tables directly from the inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.models import marts, views
from martwright.report import bundle, charts, previews
from martwright.sources.tables import read_table


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 payment channel and pickup zone pairs by revenue."""
    return bundle.top_segments(
        marts.segment_performance(views.ride_facts(spark, data_dir))
    )


def raw_vs_staged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 raw and 20 staged ride orders, selected to show the effect of cleaning."""
    raw_orders = read_table(spark, data_dir, "ride_orders")
    return previews.combine_previews(*previews.build_cleaning_previews(raw_orders))


def kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, active customers, revenue and precipitation in long format for charts."""
    facts = views.ride_facts(spark, data_dir)
    weather_impact = marts.weather_impact(facts, views.ride_weather(spark, data_dir))
    return charts.kpi_series(marts.monthly_kpis(facts), weather_impact)


def zone_revenue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treemap totals by payment channel and pickup zone."""
    return charts.build_zone_treemap(
        marts.segment_performance(views.ride_facts(spark, data_dir))
    )


def customer_revenue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treemap totals by customer segment, country and product category."""
    facts = views.retail_facts(spark, data_dir)
    return charts.build_customer_treemap(marts.customer_segment_performance(facts))
