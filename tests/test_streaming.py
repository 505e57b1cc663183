"""Test that streaming results match batch results on the same input, even after failures."""

import os
import shutil
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles
from pyspark.sql.types import StructType

from martwright.models import crosscheck_sql as sql
from martwright.schemas import CUSTOMERS, INPUT_TABLES, RIDE_ORDERS
from martwright.sources.tables import read_table, table_path
from martwright.storage.scratch import get_shared_folder
from martwright.storage.warehouse import Warehouse
from martwright.streaming import layers, totals
from martwright.streaming.batches import RETAINED_VERSIONS, STATE_SETTINGS, read_landing
from tests.support import (
    NAN,
    assert_matches_sql,
    collect_multiset,
    customer,
    make_dataframe,
    order,
    stopped_after_commit,
    stopped_before_commit,
    values,
    write_parquet,
)

BATCHES = 4
CENT = Decimal("0.01")


@pytest.fixture
def play(spark, data_sets, tmp_path):
    """Stream an edge-case table in four micro-batches, with post- and pre-commit crashes."""

    def stream_table(table_name, start_query):
        source_table = pq.read_table(table_path(data_sets["awkward"], table_name))
        warehouse = Warehouse(spark)

        def run_batches(*batch_ids):
            for batch_id in batch_ids:
                batch_table = source_table.take(
                    list(range(batch_id, len(source_table), BATCHES))
                )
                pq.write_table(batch_table, tmp_path / f"{batch_id}.parquet")
            stream_df = read_landing(
                spark, str(tmp_path), INPUT_TABLES[table_name], files_per_batch=1
            )
            start_query(stream_df, warehouse=warehouse).awaitTermination()

        run_batches(0)
        with stopped_after_commit():
            run_batches(1)
        with stopped_before_commit():
            run_batches(2)
        run_batches(3)
        return warehouse

    return stream_table


@pytest.fixture
def vendors(spark, data_sets):
    return read_table(spark, data_sets["awkward"], "ride_customers")


def test_staging_matches_batch(play, data_sets):
    staged_df = play("ride_orders", layers.start_staging).read("stg_orders")
    assert_matches_sql(staged_df, sql.STAGE_ORDERS, data_sets["awkward"])


def test_order_facts_match_batch_without_broadcast_join(
    play, vendors, data_sets, as_on_a_cluster
):
    warehouse = play(
        "ride_orders", partial(layers.start_order_facts, customers=vendors)
    )
    assert_matches_sql(
        warehouse.read("fct_orders"), sql.ORDER_FACTS, data_sets["awkward"]
    )


def test_monthly_kpis_match_batch(play, vendors, data_sets):
    warehouse = play(
        "ride_orders", partial(totals.start_monthly_kpis, customers=vendors)
    )
    mart_df = warehouse.read("mart_kpis").drop(*totals.KPI_ACCUMULATORS)
    assert_matches_sql(mart_df, sql.MONTHLY_KPIS, data_sets["awkward"])


def test_quality_checks_match_batch(spark, play, data_sets):
    rows = read_table(spark, data_sets["awkward"], "retail_orders").collect()
    totals_df = play("retail_orders", totals.start_quality_checks).read(
        "quality_totals"
    )
    results = totals.evaluate_quality_checks(totals_df).collect()
    assert {row.test: row.value for row in results} == {
        "raw_order_duplicates": len(rows) - len({row.order_id for row in rows}),
        "null_net_revenue": sum(
            str(row.net_revenue) in ("None", "nan") for row in rows
        ),
        "null_order_date": sum(row.order_date is None for row in rows),
        "low_quantity": sum(row.quantity in (-1, 0) for row in rows),
    }
    assert {(row.rows_seen, row.failed) for row in results} == {(len(rows), True)}


def test_zone_demand_matches_batch(spark, play, data_sets):
    amounts_by_hour_and_zone = defaultdict(list)
    for row in read_table(spark, data_sets["awkward"], "taxi_trips").collect():
        if row.tpep_pickup_datetime:
            hour = row.tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0)
            amount = Decimal(f"{row.total_amount or 0:.6f}".replace("nan", "0"))
            amounts_by_hour_and_zone[hour, row.pulocationid or -1].append(amount)
    demand_df = play("taxi_trips", totals.start_zone_demand).read("hourly_zone_demand")
    assert collect_multiset(demand_df) == collect_multiset(
        (
            *key,
            len(amounts),
            float(sum(amounts).quantize(CENT, ROUND_HALF_UP)),
            sum(amounts),
        )
        for key, amounts in amounts_by_hour_and_zone.items()
    )


def test_running_stream_commits_after_each_micro_batch(spark, tmp_path):
    warehouse = Warehouse(spark)
    stream_df = read_landing(spark, str(tmp_path), RIDE_ORDERS)
    query = layers.start_staging(stream_df, warehouse, interval="100 milliseconds")
    try:
        assert warehouse.read("stg_orders").isEmpty()
        for batch_id, (input_ids, expected_ids) in enumerate(
            [([1], [1]), ([], [1]), ([1, 2], [1, 2])]
        ):
            write_parquet(tmp_path / "_copying", map(order, input_ids), RIDE_ORDERS)
            (tmp_path / "_copying").rename(tmp_path / f"{batch_id}.parquet")
            query.processAllAvailable()
            assert (
                sorted(values(warehouse.read("stg_orders"), "order_id")) == expected_ids
            )
        assert "rocksdb" in str(query.recentProgress)
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_processes_file_with_old_modification_time(spark, tmp_path):
    warehouse = Warehouse(spark)
    for i, mtime in enumerate([2_000_000_000, 1_000_000_000]):
        path = write_parquet(tmp_path / f"{i}.parquet", [order(i)], RIDE_ORDERS)
        os.utime(path, (mtime, mtime))
        stream_df = read_landing(spark, str(tmp_path), RIDE_ORDERS)
        layers.start_staging(stream_df, warehouse).awaitTermination()
    assert sorted(values(warehouse.read("stg_orders"), "order_id")) == [0, 1]


def test_missing_checkpoint_fails_stream_instead_of_skipping_rows(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    write_parquet(landing_dir / "0.parquet", [order(1)], RIDE_ORDERS)

    def run_staging(warehouse_root):
        stream_df = read_landing(spark, str(landing_dir), RIDE_ORDERS)
        layers.start_staging(
            stream_df, Warehouse(spark, str(warehouse_root))
        ).awaitTermination()

    run_staging(warehouse_dir)
    ignore_checkpoints = shutil.ignore_patterns("_checkpoints")
    restored_dir = shutil.copytree(
        warehouse_dir, tmp_path / "restored", ignore=ignore_checkpoints
    )
    write_parquet(landing_dir / "1.parquet", [order(2)], RIDE_ORDERS)
    with pytest.raises(Exception, match="checkpoint"):
        run_staging(restored_dir)


def test_long_running_stream_keeps_file_counts_bounded(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    for batch_id in range(30):
        rows = [order(batch_id), order(batch_id + 1)]
        write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", rows, RIDE_ORDERS)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    scratch_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    stream_df = read_landing(
        spark, str(tmp_path / "landing"), RIDE_ORDERS, files_per_batch=1
    )
    customers_df = make_dataframe(spark, [customer(1), customer(2)], CUSTOMERS)
    layers.start_order_facts(stream_df, customers_df, warehouse).awaitTermination()

    facts_df = warehouse.read("fct_orders").select("order_id", "segment")
    assert collect_multiset(facts_df) == collect_multiset(
        (order_id, "card") for order_id in range(31)
    )
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == scratch_before
    assert len((warehouse.root / "_manifests").children()) == RETAINED_VERSIONS
    assert len(warehouse.snapshot().folders("fct_orders")) < 10
    assert len((warehouse.root / "fct_orders").children()) < 20


def test_file_missing_required_column_fails_stream(spark, tmp_path):
    schema_without_date = StructType(
        [field for field in RIDE_ORDERS if field.name != "order_date"]
    )
    write_parquet(tmp_path / "good.parquet", [order(1), order(2, None)], RIDE_ORDERS)
    write_parquet(tmp_path / "short.parquet", [order(3)], schema_without_date)
    warehouse = Warehouse(spark)
    with pytest.raises(
        Exception, match="short.parquet lacks the required column order_date"
    ):
        stream_df = read_landing(spark, str(tmp_path), RIDE_ORDERS)
        layers.start_staging(stream_df, warehouse).awaitTermination()
    assert warehouse.read("stg_orders").isEmpty()


def test_streaming_kpis_sum_large_amounts_exactly(spark, tmp_path):
    for batch_id, revenue_by_month in enumerate(
        [{1: 1e16, 2: 2e16, 3: 1e19, 4: 6e18}, {4: 6e18}]
    ):
        rows = [
            order(batch_id, f"2023-0{month}-01", net_revenue=revenue)
            for month, revenue in revenue_by_month.items()
        ]
        write_parquet(tmp_path / f"{batch_id}.parquet", rows, RIDE_ORDERS)
    warehouse = Warehouse(spark)
    customers_df = make_dataframe(spark, [customer(1)], CUSTOMERS)
    stream_df = read_landing(spark, str(tmp_path), RIDE_ORDERS, files_per_batch=1)
    totals.start_monthly_kpis(stream_df, customers_df, warehouse).awaitTermination()
    mart_df = (
        warehouse.read("mart_kpis")
        .orderBy("order_month")
        .select("revenue", "avg_order_value")
    )
    assert mart_df.collect() == [
        (1e16, 1e16),
        (2e16, 2e16),
        (1e19, 1e19),
        (1.2e19, 6e18),
    ]


def test_bounded_run_checkpoints_state_snapshot_instead_of_changelog(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "2"})
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir))
    customers_df = make_dataframe(spark, [customer(1), customer(1, "cash")], CUSTOMERS)
    edge_case_orders = [
        order(1),
        order(None, customer_id=None, channel=None),
        order(2, None),
    ]
    runs = [
        (edge_case_orders * 2, "100 milliseconds", ".changelog"),
        ([*edge_case_orders, order(1, net_revenue=NAN)], None, ".zip"),
        ([], None, ".zip"),
        (
            [*edge_case_orders, order(1, net_revenue=None), order(3)],
            "100 milliseconds",
            ".changelog",
        ),
    ]
    for version, (rows, interval, expected_suffix) in enumerate(runs, 1):
        write_parquet(landing_dir / f"{version}.parquet", rows, RIDE_ORDERS)
        stream_df = read_landing(spark, str(landing_dir), RIDE_ORDERS)
        query = totals.start_monthly_kpis(stream_df, customers_df, warehouse, interval)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        suffixes = {
            file.suffix
            for file in warehouse_dir.glob(f"_checkpoints/*/state/0/*/{version}.*")
        }
        assert suffixes - {".crc"} == {expected_suffix}

    mart_df = warehouse.read("mart_kpis").select(
        "orders", "active_customers", "revenue"
    )
    assert mart_df.collect() == [(2, 1, 2 * (12.0 + 10.0 + 12.0) + 12.0)]


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    paths_before = set(local_dir.iterdir())
    write_parquet(tmp_path / "0.parquet", [order(1)], RIDE_ORDERS)
    stream_df = read_landing(spark, str(tmp_path), RIDE_ORDERS)
    query = layers.start_staging(
        stream_df, Warehouse(spark), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        store_dirs = set(local_dir.iterdir()) - paths_before
        manifests = [
            file for store_dir in store_dirs for file in store_dir.rglob("MANIFEST-*")
        ]
        assert max(file.stat().st_blocks * 512 for file in manifests) < 2**20
    finally:
        query.stop()
