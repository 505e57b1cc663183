"""Analytics jobs, each answering one business question from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import estimates, retail, rides, weather
from martwright.models.staging import stage_orders
from martwright.models.views import (
    retail_facts,
    ride_weather,
    staged_retail,
    staged_rides,
)
from martwright.sources.tables import read_table
from martwright.storage.warehouse import Warehouse


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by pickup zone, weekday and actual pickup hour."""
    raw_orders = read_table(spark, data_dir, "ride_orders")
    return rides.hourly_demand(stage_orders(raw_orders, keep_time=True))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pickup zone's destinations by revenue."""
    return rides.route_performance(staged_rides(spark, data_dir))


def segment_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the overall revenue trend by payment channel and pickup zone."""
    return rides.segment_revenue_change(staged_rides(spark, data_dir))


def zone_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly revenue concentration across pickup zones."""
    return rides.zone_concentration(staged_rides(spark, data_dir))


def daily_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily rides, revenue and distance with temperature, precipitation and snowfall."""
    staged = staged_rides(spark, data_dir)
    return weather.daily_weather_demand(staged, ride_weather(spark, data_dir))


def zone_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup zone's rides on wet and dry days to show where rain affects demand."""
    staged = staged_rides(spark, data_dir)
    return weather.zone_weather_sensitivity(staged, ride_weather(spark, data_dir))


def channel_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retail channel's monthly revenue share and month-over-month revenue change."""
    return retail.channel_mix_trend(staged_retail(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all retail customers by revenue, to show the dependence on large accounts."""
    return retail.customer_concentration(staged_retail(spark, data_dir))


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail KPIs for every combination of month, customer segment and channel."""
    return retail.kpi_subtotals(retail_facts(spark, data_dir))


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail orders, active customers and revenue over the trailing 30 days."""
    return retail.rolling_kpis(staged_retail(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly retail activity by signup month to measure cohort retention."""
    raw_orders = read_table(spark, data_dir, "retail_orders")
    customers = read_table(spark, data_dir, "retail_customers")
    return retail.signup_cohort_activity(
        stage_orders(raw_orders), customers, key_profile=raw_orders
    )


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount cost by product category and discount rate."""
    return retail.discount_performance(staged_retail(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store ``daily_order_sketches`` and estimate distinct orders and customers from them."""
    sketches = estimates.build_daily_sketches(
        read_table(spark, data_dir, "retail_orders")
    )
    stored_sketches = Warehouse(spark, root).replace("daily_order_sketches", sketches)
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride value quantiles per month and channel, to complement the mart's mean."""
    return estimates.estimate_order_value_quantiles(staged_rides(spark, data_dir))


def sampled_kpi_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate rides and revenue per source month from a capped sample of trips."""
    return estimates.sampled_kpi_estimates(read_table(spark, data_dir, "taxi_trips"))
