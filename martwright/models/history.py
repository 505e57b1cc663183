"""Order version history and month-close restatements across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from martwright.functions.dates import month_start
from martwright.functions.measures import exact_sum, round_to_double
from martwright.models.staging import get_compared_columns, repair_orders
from martwright.operators.dedup import ascending_nulls_last, keep_first_per_key
from martwright.storage.scratch import materialize


def build_order_versions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of cleaned orders, with validity ranges based on load time.

    Within a load, an order's first row in sort order is kept, and reloading an unchanged order
    creates no new version. Deduplication starts before the shuffle and leaves at most one row per
    order and load.
    """
    detail_cols = [name for name in get_compared_columns(raw) if name != "order_id"]
    repaired = repair_orders(raw).select("order_id", "loaded_at", *detail_cols)
    deduped = keep_first_per_key(
        repaired, ["order_id", "loaded_at"], ascending_nulls_last(detail_cols)
    )
    window = Window.partitionBy("order_id").orderBy("loaded_at")
    state = struct(*detail_cols)
    flagged = deduped.withColumn("is_new", ~state.eqNullSafe(lag(state).over(window)))
    return flagged.filter("is_new").select(
        "order_id",
        row_number().over(window).alias("version"),
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(window).alias("valid_to"),
        *detail_cols,
    )


def month_close_restatements(raw: DataFrame) -> DataFrame:
    """Restate monthly orders and revenue at each close, breaking out new orders and corrections.

    Each order is counted once, using its latest version as of the close. Totals are cumulative
    sums of per-close deltas, which avoids building a full snapshot for every close.
    """
    deltas = materialize(_compute_month_close_deltas(raw), "close-changes")
    load_months = raw.select(month_start("loaded_at").alias("close_month"))
    close_months = materialize(load_months.distinct(), "closes")
    close_range = expr(
        "explode(sequence(first_close, last_close, interval 1 month)) as close_month"
    )
    month_spine = (
        deltas.groupBy("order_month")
        .agg(F.min("close_month").alias("first_close"))
        .withColumn("last_close", close_months.agg(F.max("close_month")).scalar())
        .select(close_range, "order_month")
        .join(close_months, "close_month", "semi")
    )
    cumulative_window = "over (partition by order_month order by close_month)"
    return month_spine.join(deltas, ["close_month", "order_month"], "left").select(
        "close_month",
        "order_month",
        expr(f"sum(added_orders) {cumulative_window}").alias("orders"),
        round_to_double(f"sum(added_total) {cumulative_window}").alias("revenue"),
        coalesce("arrivals", lit(0)).alias("new_orders"),
        round_to_double("coalesce(arrived_total, 0)").alias("new_revenue"),
        round_to_double("coalesce(added_total - arrived_total, 0)").alias("correction"),
    )


def _compute_month_close_deltas(raw: DataFrame) -> DataFrame:
    """Compute per-close monthly deltas by adding each order version and reversing the prior one."""
    columns = get_compared_columns(raw)
    versions = repair_orders(raw).withColumn("close_month", month_start("loaded_at"))
    latest_first = [desc("loaded_at"), *ascending_nulls_last(columns)]
    latest = keep_first_per_key(versions, ["order_id", "close_month"], latest_first)
    entry = struct(
        month_start("order_date").alias("month"),
        coalesce("net_revenue", lit(0.0)).alias("amount"),
    )
    prev_entry = lag(entry).over(Window.partitionBy("order_id").orderBy("close_month"))
    entries = latest.select(
        "close_month", entry.alias("now"), prev_entry.alias("before")
    ).selectExpr(
        "close_month",
        """stack(2,
            now.month, 1, now.amount, before is null,
            before.month, -1, -before.amount, false
        ) as (order_month, orders, amount, is_new)""",
    )
    return (
        entries.filter(isnotnull("order_month"))
        .groupBy("close_month", "order_month")
        .agg(
            F.sum("orders").alias("added_orders"),
            coalesce(exact_sum("amount"), lit(0)).alias("added_total"),
            count_if("is_new").alias("arrivals"),
            exact_sum("if(is_new, amount, 0)").alias("arrived_total"),
        )
    )
