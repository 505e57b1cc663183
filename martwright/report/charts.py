"""Reshape the marts for line charts and treemaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.hierarchy import compute_hierarchy_totals


def kpi_series(monthly_kpis: DataFrame, weather_impact: DataFrame) -> DataFrame:
    """Unpivot monthly volume, revenue and precipitation to ``order_month``, ``metric``, ``value``."""
    business_metrics = _unpivot_metrics(
        monthly_kpis, "orders", "active_customers", "revenue"
    )
    return business_metrics.unionByName(
        _unpivot_metrics(weather_impact, "avg_precip_mm")
    )


def build_zone_treemap(segments: DataFrame) -> DataFrame:
    """Roll up revenue and revenue-weighted order value by payment channel and pickup zone."""
    levels = ["payment_channel", "pickup_zone"]
    return compute_hierarchy_totals(segments, levels, "revenue", "avg_order_value")


def build_customer_treemap(customer_segments: DataFrame) -> DataFrame:
    """Roll up revenue and revenue-weighted order value by customer segment, country and category."""
    levels = ["segment", "country", "product_category"]
    return compute_hierarchy_totals(
        customer_segments, levels, "revenue", "avg_order_value"
    )


def _unpivot_metrics(mart: DataFrame, *metrics: str) -> DataFrame:
    value_columns = [col(name).cast("double").alias(name) for name in metrics]
    return mart.unpivot("order_month", value_columns, "metric", "value")
