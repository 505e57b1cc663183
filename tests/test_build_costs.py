"""Tests for a build's memory, shuffle and write costs, which are not visible in its output rows."""

import re
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.models import marts
from martwright.plans import build, feeds
from martwright.plans.incremental import load_new_deliveries
from martwright.quality.checks import count_duplicate_rows
from martwright.schemas import CUSTOMERS, RETAIL_ORDERS, TRIPS
from martwright.storage.parts import MAX_CONCURRENT_WRITERS, CONCURRENT_WRITERS_SETTING
from martwright.storage.warehouse import Transaction, Warehouse
from tests.support import (
    collect_multiset,
    customer,
    get_executed_plan,
    make_dataframe,
    order,
    make_trip,
    write_parquet,
)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame that last overwrote each table so its plan can be re-executed."""
    dfs_by_table = {}
    original_replace = Transaction.replace

    def spy_replace(txn, name, rows, part=None):
        dfs_by_table[name] = rows
        original_replace(txn, name, rows, part)

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    return dfs_by_table


def count_shuffled_rows(df):
    """Execute the DataFrame and return the row count of each shuffle stage."""
    df.collect()
    explain_mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
    plan = df._jdf.queryExecution().explainString(explain_mode.fromString("formatted"))
    return [
        float(row_count)
        for row_count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]


def count_table_scans(df):
    """Count the scans of each warehouse table in the optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = (leaves.apply(n).relation().inputFiles()[0] for n in range(leaves.size()))
    return Counter(re.search(r"(\w+)/write=", file)[1] for file in files)


def test_task_writes_partitions_without_buffering_all_rows(spark, tmp_path):
    def generate_batches(_):
        for _ in range(4):
            yield pa.record_batch({"part": [0, 1] * 10_000, "open_files": [0] * 20_000})
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(tmp_path.rglob("*.parquet")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"part": [0], "open_files": [file_count]})

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "part long, open_files long"
    )
    with Warehouse(spark, str(tmp_path)).change() as txn:
        txn.replace_parts("t", df, "part")
    assert txn["t"].agg(count("*"), F.max("open_files")).first() == (80_001, 2)


@pytest.mark.parametrize("own_value", [None, "3"])
def test_writing_many_partitions_preserves_rows_and_session_config(
    spark, settings, own_value
):
    settings({CONCURRENT_WRITERS_SETTING: own_value} if own_value else {})
    df = spark.range(500, numPartitions=1).withColumn(
        "part", col("id") % (MAX_CONCURRENT_WRITERS + 3)
    )
    with Warehouse(spark).change() as txn:
        txn.replace_all({"a": df, "b": df}, {"a": "part", "b": "part"})
    assert (
        collect_multiset(txn["a"]) == collect_multiset(txn["b"]) == collect_multiset(df)
    )
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING, None) == own_value


def test_marts_and_checks_aggregate_trips_before_shuffling(spark, tmp_path, written):
    trips = [make_trip(pulocationid=i % 50, payment_type=i % 2) for i in range(3_000)]
    write_parquet(tmp_path / "1.parquet", trips, TRIPS)
    warehouse = Warehouse(spark)
    build.build_warehouse(warehouse, feeds.trip_feed(spark, [str(tmp_path)]))
    write_parquet(tmp_path / "2.parquet", trips, TRIPS)
    load_new_deliveries(warehouse, str(tmp_path))

    for name in ("mart_kpis", "mart_segment_performance", "quality_checks"):
        assert max(count_shuffled_rows(written[name])) <= 200, name
    segments = warehouse.read("mart_segment_performance").select("orders", "revenue")
    assert collect_multiset(segments) == Counter({(120, 120 * 2 * 12.0): 50})


@pytest.mark.parametrize("kind", ["long", "string"])
def test_mart_distinct_counts_are_exact_for_edge_case_ids(spark, kind):
    ids = [0, 1, 31, 32, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    arrow_table = pa.table(
        {"id": [*ids, *ids, None], "key": [None] * 2 * len(ids) + ["no ids"]}
    )
    facts = spark.createDataFrame(arrow_table).select(
        *(col("id").cast(kind).alias(name) for name in ("order_id", "customer_id")),
        *(
            col("key").alias(name)
            for name in ("order_month", "channel", "pu_location_id")
        ),
        *(lit(1.0).alias(name) for name in ("net_revenue", "trip_distance")),
    )
    kpis = marts.monthly_kpis(facts).select("order_month", "orders", "active_customers")
    assert collect_multiset(kpis) == collect_multiset(
        [(None, 11, 11), ("no ids", 0, 0)]
    )
    segments = marts.segment_performance(facts).select(
        "pickup_zone", "orders", "revenue"
    )
    assert collect_multiset(segments) == collect_multiset(
        [(None, 11, 24.0), ("no ids", 0, 1.0)]
    )


@pytest.mark.parametrize(
    "months, gathered", [(12, False), (MAX_CONCURRENT_WRITERS + 1, True)]
)
def test_orders_are_rebalanced_only_when_months_exceed_writer_limit(
    spark, as_on_a_cluster, written, months, gathered
):
    dates = [f"{2020 + month // 12}-{month % 12 + 1:02}-05" for month in range(months)]
    orders = [order(i, dates[i % months], customer_id=i % 5) for i in range(200)]
    customers = make_dataframe(spark, map(customer, range(5)), CUSTOMERS)
    feed = feeds.Feed(
        feeds.RETAIL_DATASET,
        make_dataframe(spark, orders * 2, RETAIL_ORDERS),
        customers,
    )
    tables = build.build_warehouse(Warehouse(spark), feed)

    facts = build.build_facts_by_month(tables["stg_orders"], tables["dim_customers"])
    for name, df in {"stg_orders": written["stg_orders"], "fct_orders": facts}.items():
        assert ("REBALANCE" in get_executed_plan(df)) == gathered
        assert (tables[name].count(), len(tables.folders(name))) == (200, months)


def test_trips_load_into_facts_with_zstd_and_no_shuffle(spark, tmp_path, written):
    trips = [make_trip(f"2023-{month:02}-05") for month in range(1, 13)]
    trips_path = write_parquet(tmp_path / "trips.parquet", trips, TRIPS)
    tables = build.build_warehouse(
        Warehouse(spark), feeds.trip_feed(spark, [trips_path])
    )
    for name in ("raw_orders", "stg_orders", "fct_orders"):
        assert count_shuffled_rows(written[name]) == [], name
        footers = [
            pq.read_metadata(file)
            for file in Path(tables.location(name)).rglob("*.parquet")
        ]
        assert sum(footer.num_rows for footer in footers) == 12
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def test_kpis_and_checks_avoid_redundant_table_scans(spark, tmp_path, written):
    trips_path = write_parquet(
        tmp_path / "trips.parquet", [make_trip(), make_trip(payment_type=2)], TRIPS
    )
    build.build_warehouse(Warehouse(spark), feeds.trip_feed(spark, [trips_path]))
    assert count_table_scans(written["mart_kpis"]) == {
        "stg_orders": 1,
        "segment_totals": 1,
    }
    assert count_table_scans(written["quality_checks"]) == {
        "raw_orders": 2,
        "stg_orders": 1,
    }


def test_materialized_staging_is_not_scanned_to_count_months(
    spark, as_on_a_cluster, monkeypatch
):
    month_counts = []
    original_rebalance = build._gather_many_months

    def spy_rebalance(df, orders, *args):
        month_counts.extend(args)
        return original_rebalance(df, orders, *args)

    monkeypatch.setattr(build, "_gather_many_months", spy_rebalance)
    orders = make_dataframe(
        spark, [order(1), order(2), order(3, "2023-02-05")], RETAIL_ORDERS
    )
    feed = feeds.Feed(
        feeds.RETAIL_DATASET, orders, make_dataframe(spark, [customer(1)], CUSTOMERS)
    )
    build.build_warehouse(Warehouse(spark), feed)
    assert month_counts == [2]


@pytest.mark.parametrize("kind", ["long", "string"])
@pytest.mark.parametrize(
    "ids, surplus", [([], 0), ([None, None], 2), ([1, 1, 1, 2, 64, -1, -1, None], 4)]
)
def test_repeated_and_null_ids_count_as_duplicates(spark, kind, ids, surplus):
    df = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))
    assert count_duplicate_rows(df.select(col("id").cast(kind)), "id").collect() == [
        (surplus,)
    ]
