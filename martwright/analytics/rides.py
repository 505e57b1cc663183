"""Ride revenue by location and time.

All inputs are staged orders, so there is no fan-out from the customer join. Rides are aggregated
before ranking, so each window partition holds one row per zone regardless of ride volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    row_number,
)

from martwright.functions.dates import hour_of_day, iso_weekday, month_start
from martwright.functions.measures import (
    exact_sum,
    first_to_last_change,
    ratio,
    round_to_double,
)
from martwright.models.marts import get_measures

TOP_ZONES = 10


def hourly_demand(staged_with_time: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by pickup zone, weekday and hour; requires order timestamps."""
    return staged_with_time.groupBy(
        "pu_location_id",
        iso_weekday("order_date").alias("weekday"),
        hour_of_day("order_date").alias("pickup_hour"),
    ).agg(*get_measures("orders", "revenue", "avg_order_value"))


def route_performance(staged: DataFrame) -> DataFrame:
    """Compute segment measures per route and rank routes by revenue within each pickup zone."""
    routes = staged.groupBy("pu_location_id", "do_location_id").agg(
        *get_measures("orders", "revenue", "avg_order_value", "avg_trip_distance")
    )
    rank_window = Window.partitionBy("pu_location_id").orderBy(
        desc_nulls_last("revenue"), "do_location_id"
    )
    return routes.withColumn("route_rank", row_number().over(rank_window))


def segment_revenue_change(staged: DataFrame) -> DataFrame:
    """Compute the revenue change from first to last month for each channel and pickup zone."""
    segment_cols = ["channel", "pu_location_id"]
    return (
        _monthly_revenue(staged, segment_cols)
        .groupBy(segment_cols)
        .agg(
            count("*").alias("month_count"),
            F.min("order_month").alias("first_month"),
            F.max("order_month").alias("last_month"),
            min_by("revenue", "order_month").alias("first_revenue"),
            max_by("revenue", "order_month").alias("last_revenue"),
            first_to_last_change("revenue", "order_month").alias("change_pct"),
        )
    )


def zone_concentration(staged: DataFrame) -> DataFrame:
    """Measure monthly revenue concentration across pickup zones.

    Only zones with positive revenue are included. ``concentration`` is the Herfindahl index (the
    sum of squared revenue shares), which is 1 if a single zone accounts for all revenue.
    """
    zone_revenue = _monthly_revenue(staged, ["pu_location_id"]).filter(
        col("revenue") > 0
    )
    rank_window = Window.partitionBy("order_month").orderBy(
        desc("revenue"), "pu_location_id"
    )
    # Filtering on the rank lets each task keep only its top zones before the shuffle.
    top_zone_totals = (
        zone_revenue.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= TOP_ZONES)
        .groupBy("order_month")
        .agg(
            min_by("pu_location_id", "rank").alias("top_zone"),
            exact_sum("revenue").alias("leaders"),
        )
    )
    monthly_totals = zone_revenue.groupBy("order_month").agg(
        count("*").alias("zones"),
        exact_sum("revenue").alias("total"),
        F.sum(F.pow("revenue", 2)).alias("squares"),
    )
    return monthly_totals.join(top_zone_totals, "order_month").select(
        "order_month",
        "zones",
        round_to_double("total").alias("revenue"),
        "top_zone",
        ratio("leaders", "total").alias("top10_share"),
        ratio("squares", "pow(total, 2)").alias("concentration"),
    )


def _monthly_revenue(staged: DataFrame, group_cols: list[str]) -> DataFrame:
    month = month_start("order_date").alias("order_month")
    return staged.groupBy(month, *group_cols).agg(*get_measures("revenue"))
