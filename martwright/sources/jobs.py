"""Jobs that read, conform, sample or generate raw data from the inputs in ``data_dir``.

Jobs that take ``root`` overwrite their tables in that warehouse and return the data or a summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from martwright.operators.joins import join_dimension
from martwright.operators.sampling import nested_samples
from martwright.sources import conform, synthetic, trips, weather
from martwright.sources.tables import read_table, table_path
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current and legacy trip files into one DataFrame with a unified schema."""
    paths = [table_path(data_dir, "taxi_trips"), table_path(data_dir, "legacy_trips")]
    return trips.read_trip_files(spark, paths)


def ingest_trip_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load every trip into ``raw_orders``, with defaults, payment labels and a new order ID."""
    orders, _ = conform.ingest_trips(spark, [table_path(data_dir, "taxi_trips")])
    return Warehouse(spark, root).replace("raw_orders", orders)


def ingest_trip_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Derive ``raw_customers`` from the trips, with one row per vendor and payment label."""
    trips_df = conform.read_trips_for_orders(
        spark, [table_path(data_dir, "taxi_trips")]
    )
    return Warehouse(spark, root).replace(
        "raw_customers", conform.trips_to_customers(trips_df)
    )


def ingest_sampled_trips(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    row_cap: int = conform.DEMO_ROW_CAP,
) -> DataFrame:
    """Load a capped sample of trips with injected faults and summarize the written tables."""
    paths = [table_path(data_dir, "taxi_trips")]
    orders, customers = conform.ingest_trips(spark, paths, row_cap, faults=True)
    with Warehouse(spark, root).change() as transaction:
        transaction.replace_all({"raw_orders": orders, "raw_customers": customers})
    return _summarize_raw_layer(
        transaction.read("raw_orders"), transaction.read("raw_customers")
    )


def ingest_weather_daily(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten valid weather responses into ``site_weather_daily``.

    Rejected sites and their rejection reasons are written to ``rejected_weather_responses``.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    parsed = materialize(weather.parse_payloads(payloads), "parsed-weather")
    rejected = parsed.filter(col("status") != weather.STATUS_OK).select(
        "site", "status"
    )
    with Warehouse(spark, root).change() as transaction:
        transaction.replace_all(
            {
                "site_weather_daily": weather.explode_daily_weather(parsed),
                "rejected_weather_responses": rejected,
            }
        )
    return transaction.read("site_weather_daily")


def validate_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and date coverage of each weather response."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    return weather.summarize_payload_coverage(weather.parse_payloads(payloads))


def sample_trips(
    spark: SparkSession,
    data_dir: str,
    row_caps: Sequence[int] = (conform.DEMO_ROW_CAP, 1_000),
) -> DataFrame:
    """Draw deterministic uniform trip samples: by default, one for demos and one for inspection."""
    samples = nested_samples(read_table(spark, data_dir, "taxi_trips"), row_caps)
    labelled_samples = (
        sample.select(lit(cap).cast("long").alias("row_cap"), "*")
        for cap, sample in samples.items()
    )
    return reduce(DataFrame.unionByName, labelled_samples)


def number_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic order IDs in pickup order, as trips have no natural key."""
    return conform.number_in_pickup_order(read_table(spark, data_dir, "taxi_trips"))


def inject_order_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject and flag an exact number of faults in the retail orders to test the cleaning rules."""
    return synthetic.add_retail_faults(read_table(spark, data_dir, "retail_orders"))


def generate_retail_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic retail customers with the same row count as the source table."""
    num_customers = read_table(spark, data_dir, "retail_customers").count()
    return synthetic.generate_customers(spark, num_customers)


def generate_retail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic retail orders with the same row count as the source table."""
    num_orders = read_table(spark, data_dir, "retail_orders").count()
    num_customers = read_table(spark, data_dir, "retail_customers").count()
    return synthetic.generate_orders(spark, num_orders, num_customers)


def _summarize_raw_layer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    customer_lookup = customers.select(
        "customer_id", col("segment").alias("channel"), "signup_date"
    )
    totals = join_dimension(orders, customer_lookup, ["customer_id", "channel"]).agg(
        count("*").alias("raw_orders"),
        count_distinct("order_id").alias("distinct_orders"),
        F.max("order_id").alias("max_order_id"),
        count_if(isnull("net_revenue")).alias("null_net_revenue"),
        count_if(col("trip_distance") == -1).alias("sentinel_distances"),
        count_if(isnull("signup_date")).alias("unmatched_orders"),
    )
    first_column, *other_columns = totals.columns
    customer_count = customers.agg(count("*")).scalar().alias("raw_customers")
    return totals.select(first_column, customer_count, *other_columns)
