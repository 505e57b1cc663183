"""Jobs that build individual warehouse tables from the inputs in ``data_dir``.

Jobs that accept ``root`` overwrite their table in that warehouse and return the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.models import history, labels, marts, staging, star, views
from martwright.sources.tables import read_table
from martwright.storage.warehouse import Warehouse


def stage_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build ``stg_orders`` from raw ride orders: drop null dates, repair values and deduplicate."""
    return Warehouse(spark, root).replace(
        "stg_orders", views.staged_rides(spark, data_dir)
    )


def stage_orders_unique(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage ride orders deduplicated by ``order_id``, keeping the row with the fewest repairs."""
    staged = staging.stage_unique_orders(read_table(spark, data_dir, "ride_orders"))
    return Warehouse(spark, root).replace("stg_orders", staged)


def customer_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build each feed's customer dimension and mark every customer's primary row."""
    dimensions = {
        feed: star.build_customer_dimension(
            read_table(spark, data_dir, f"{feed}_customers")
        )
        for feed in ("ride", "retail")
    }
    with Warehouse(spark, root).change() as transaction:
        transaction.replace_all(
            {
                f"{feed}_dim_customers": star.mark_primary_customers(customers)
                for feed, customers in dimensions.items()
            }
        )
    ride, retail = (
        transaction.read(f"{feed}_dim_customers").select(lit(feed).alias("feed"), "*")
        for feed in dimensions
    )
    return ride.unionByName(retail)


def order_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build ``fct_orders``: staged rides enriched with order month and customer attributes."""
    return Warehouse(spark, root).replace(
        "fct_orders", views.ride_facts(spark, data_dir)
    )


def monthly_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build ``mart_kpis`` from raw ride orders and return it sorted by month."""
    mart = marts.monthly_kpis(views.ride_facts(spark, data_dir))
    return Warehouse(spark, root).replace("mart_kpis", mart).orderBy("order_month")


def corrected_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs with one row per order: no conflicting duplicates or join fan-out."""
    orders = staging.stage_unique_orders(read_table(spark, data_dir, "ride_orders"))
    return marts.corrected_monthly_kpis(orders)


def segment_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build ``mart_segment_performance`` by payment channel and zone; highest revenue first."""
    mart = marts.segment_performance(views.ride_facts(spark, data_dir))
    stored_mart = Warehouse(spark, root).replace("mart_segment_performance", mart)
    return stored_mart.orderBy(marts.segment_sort_order())


def weather_impact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build ``dim_weather_daily`` and ``mart_weather_impact``; no weather gives an empty mart."""
    weather = views.ride_weather(spark, data_dir)
    mart = marts.weather_impact(views.ride_facts(spark, data_dir), weather)
    if weather.isEmpty():
        mart = mart.limit(0)
    with Warehouse(spark, root).change() as transaction:
        transaction.replace_all(
            {"dim_weather_daily": weather, "mart_weather_impact": mart}
        )
    return transaction.read("mart_weather_impact").orderBy("order_month")


def customer_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retail revenue, orders and average order value by segment, country and category."""
    return marts.customer_segment_performance(views.retail_facts(spark, data_dir))


def order_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build ``order_history``: every version of each retail order with its validity range."""
    versions = history.build_order_versions(
        read_table(spark, data_dir, "retail_orders")
    )
    return Warehouse(spark, root).replace("order_history", versions)


def month_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly retail revenue at each close, breaking out new orders and corrections."""
    return history.month_close_restatements(
        read_table(spark, data_dir, "retail_orders")
    )


def conform_retail_labels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write retail orders and customers with canonical labels, and report before/after counts."""
    label_cols = {"orders": labels.ORDER_LABELS, "customers": labels.CUSTOMER_LABELS}
    inputs = {
        name: read_table(spark, data_dir, f"retail_{name}") for name in label_cols
    }

    def count_labels(tables: dict[str, DataFrame]) -> DataFrame:
        orders, customers = map(
            labels.count_spellings, tables.values(), label_cols.values()
        )
        return orders.union(customers)

    with Warehouse(spark, root).change() as transaction:
        transaction.replace(
            "label_mapping", labels.build_label_mapping(count_labels(inputs))
        )
        mapping = transaction.read("label_mapping")
        for name, df in inputs.items():
            conformed = labels.conform_labels(df, label_cols[name], mapping)
            transaction.replace(f"conformed_{name}", conformed)

    counts_after = count_labels(
        {name: transaction.read(f"conformed_{name}") for name in label_cols}
    )
    join_keys = ["column_name", "label"]
    counts_before = mapping.select(
        *join_keys, "standard_label", col("rows").alias("rows_before")
    )
    report = counts_before.join(
        counts_after.withColumnRenamed("rows", "rows_after"), join_keys, "left"
    )
    return report.fillna(0)
