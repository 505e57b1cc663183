from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from martwright.models import star
from martwright.plans import build, crosscheck_sql, feeds, jobs
from martwright.report.bundle import load_report
from martwright.schemas import RIDE_ORDERS, TRIPS
from martwright.sources.layouts import MissingColumnError
from martwright.storage.catalog import register_tables
from martwright.storage.warehouse import Warehouse
from tests.awkward_data import (
    make_weather_payload,
    write_edge_case_tables,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_executed_plan,
    order,
    make_trip,
    write_parquet,
)


@pytest.fixture
def rides(spark, data_sets):
    return feeds.ride_feed(spark, data_sets["sf0.001"])


def contents(tables):
    return {name: collect_multiset(tables.read(name)) for name in tables}


def test_build_is_idempotent_and_tables_are_queryable_with_sql(spark, rides):
    warehouse = Warehouse(spark)
    first_run = contents(build.build_warehouse(warehouse, rides))
    assert contents(build.build_warehouse(warehouse, rides)) == first_run
    assert (
        collect_multiset(spark.sql("select * from mart_kpis")) == first_run["mart_kpis"]
    )


@pytest.mark.parametrize("empty", [False, True])
def test_rebuild_without_weather_drops_stale_weather_tables(spark, rides, empty):
    warehouse = Warehouse(spark)
    build.build_warehouse(warehouse, rides)
    no_weather_feed = replace(rides, weather=rides.weather.limit(0) if empty else None)
    assert not set(build.build_warehouse(warehouse, no_weather_feed)) & set(
        build.WEATHER_TABLES
    )
    assert load_report(spark, build.report_root(warehouse)).weather_impact.isEmpty()
    assert not spark.catalog.tableExists("mart_weather_impact")


def test_failed_build_resumes_without_rebuilding_completed_tables(
    spark, rides, monkeypatch
):
    original_order_facts = star.order_facts

    def failing_order_facts(*tables):
        return original_order_facts(*tables).filter(
            assert_true(col("order_id") < 900).isNull()
        )

    warehouse = Warehouse(spark)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(star, "order_facts", failing_order_facts)
        build.build_warehouse(warehouse, rides)
    partial_build = warehouse.draft()
    assert not warehouse.snapshot()
    assert "stg_orders" in partial_build and "fct_orders" not in partial_build

    resumed_build = build.resume_build(Warehouse(spark, warehouse.root.path))
    assert resumed_build.folders("stg_orders") == partial_build.folders("stg_orders")
    run_by_table = resumed_build.notes["built_in_run"]
    assert (
        run_by_table["stg_orders"],
        run_by_table["fct_orders"],
        run_by_table["mart_kpis"],
    ) == (1, 2, 2)
    assert contents(resumed_build) == contents(
        build.build_warehouse(Warehouse(spark), rides)
    )
    with pytest.raises(LookupError, match="no unfinished build"):
        build.resume_build(warehouse)


def test_corrupt_row_group_switches_all_inputs_to_fallback(spark, rides, tmp_path):
    trips = [make_trip(total_amount=i / 7) for i in range(4_000)]
    trips_path = Path(
        write_parquet(tmp_path / "trips.parquet", trips, TRIPS, row_group_size=500)
    )
    warehouse = Warehouse(spark)

    def load():
        return build.load_with_fallback(
            warehouse,
            lambda: feeds.trip_feed(spark, [str(trips_path)], rides.weather),
            lambda: feeds.generated_feed(spark, orders=50, customers=5),
        )

    primary_load = load()
    assert (
        primary_load.notes["dataset_key"],
        primary_load.notes["fallback_reason"],
    ) == (
        feeds.TRIP_DATASET,
        None,
    )
    assert (
        primary_load.read("raw_orders").count() == 4_000
        and "dim_weather_daily" in primary_load
    )

    # Simulate corruption in a later row group, leaving the footer and earlier row groups intact.
    metadata = pq.read_metadata(trips_path)
    start, end = (
        metadata.row_group(group).column(0).dictionary_page_offset for group in (5, 6)
    )
    content = bytearray(trips_path.read_bytes())
    content[start:end] = b"\xff" * (end - start)
    trips_path.write_bytes(content)

    fallback_load = load()
    assert fallback_load.notes["dataset_key"] == feeds.RETAIL_DATASET
    assert "trips.parquet" in fallback_load.notes["fallback_reason"]
    assert {name: fallback_load.read(name).count() for name in fallback_load} == {
        "raw_customers": 5,
        "raw_orders": 50,
    }


def test_trip_refresh_succeeds_with_invalid_weather_data(spark, tmp_path):
    write_tables(
        write_edge_case_tables(tmp_path),
        weather_payloads=[make_weather_payload("city", None)],
    )
    result = jobs.refresh_trip_warehouse(spark, str(tmp_path))
    assert_matches_sql(result, crosscheck_sql.REFRESH_TRIP_WAREHOUSE, tmp_path)


def test_demo_refresh_detects_and_repairs_injected_faults(spark, data_sets, tmp_path):
    jobs.refresh_trip_warehouse(
        spark, data_sets["sf0.01"], str(tmp_path), 6_000, faults=True
    )
    tables = Warehouse(spark, str(tmp_path)).snapshot()
    checks = {row.test: row[1:3] for row in tables.read("quality_checks").collect()}
    assert checks["raw_order_duplicates"] == (300, 300)
    assert checks["staging_null_net_revenue"] == (0, 120)
    assert (
        tables.read("stg_orders").count()
        == tables.read("stg_orders").distinct().count()
    )


def test_build_on_generated_data_reports_exactly_the_injected_faults(spark):
    feed = feeds.generated_feed(spark, orders=1_200, customers=200, faults=True)
    assert collect_multiset(
        build.build_warehouse(Warehouse(spark), feed)["quality_checks"]
    ) == collect_multiset(
        [
            ("raw_order_duplicates", 120, 120, True),
            ("staging_null_net_revenue", 0, 85, False),
            ("negative_distance_after_cleaning", 0, 0, False),
            ("null_order_date_after_cleaning", 0, 0, False),
        ]
    )


def test_demo_build_on_all_trips_reports_exactly_the_injected_faults(spark, data_sets):
    data_dir = data_sets["sf0.01"]
    trip_count = sum(
        pq.read_metadata(file).num_rows
        for file in Path(data_dir).glob("*_trips.parquet")
    )
    summary = jobs.refresh_demo_warehouse(spark, data_dir).first()
    assert (summary.raw_orders, summary.raw_null_revenue) == (trip_count + 300, 120)
    assert (
        summary.raw_sentinel_distances >= 80
        and 0 <= summary.stg_orders - summary.mart_orders <= 200
    )
    assert summary[-5:] == (300, 0, 0, 0, 1)


def test_missing_column_in_one_file_fails_build_and_preserves_previous_version(
    spark, tmp_path
):
    input_dir = write_edge_case_tables(tmp_path)
    warehouse_root = str(tmp_path / "warehouse")
    initial_summary = collect_multiset(
        jobs.build_warehouse(spark, str(input_dir), warehouse_root)
    )
    initial_version = Warehouse(spark, warehouse_root).version()

    orders_path = tmp_path / "ride_orders.parquet"
    orders_path.unlink()
    schema_without_date = StructType(
        [field for field in RIDE_ORDERS if field.name != "order_date"]
    )
    write_parquet(orders_path / "a.parquet", [order(1)], RIDE_ORDERS)
    write_parquet(orders_path / "b.parquet", [order(2)], schema_without_date)
    with pytest.raises(MissingColumnError, match="b.parquet.*order_date"):
        jobs.build_warehouse(spark, str(input_dir), warehouse_root)
    warehouse = Warehouse(spark, warehouse_root)
    assert warehouse.version() == initial_version
    assert all(
        warehouse.read(name).count() == row_count
        for name, row_count, _ in initial_summary
    )


def test_month_filter_prunes_staging_and_fact_partitions(spark, rides):
    tables = build.build_warehouse(Warehouse(spark), rides)
    for name in ("stg_orders", "fct_orders"):
        march_df = tables[name].filter("order_month = '2023-03-01'")
        assert "PartitionFilters: [isnotnull(order_month" in get_executed_plan(march_df)
        assert collect_multiset(march_df) == collect_multiset(
            tables.read(name, ["2023-03-01"])
        )
        assert len(tables.read(name, ["2023-03-01"]).inputFiles()) == 1


def test_catalog_tables_reflect_rebuild_and_can_be_restored_from_sql(
    spark, rides, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    build.build_warehouse(warehouse, rides)
    register_tables(warehouse, "shared")
    tables = build.build_warehouse(
        warehouse, feeds.generated_feed(spark, orders=50, customers=5)
    )
    assert build.expire_builds(warehouse)

    def read_catalog_tables(session):
        names = [
            row.tableName for row in session.sql("show tables in shared").collect()
        ]
        return {
            n: collect_multiset(session.table(f"shared.{n}").select(tables[n].columns))
            for n in names
        }

    assert read_catalog_tables(spark.newSession()) == contents(tables)
    other_session = spark.newSession()
    other_session.sql("drop database shared cascade")
    for statement in max(tmp_path.glob("_catalog/*.sql")).read_text().splitlines():
        other_session.sql(statement)
    assert read_catalog_tables(other_session) == contents(tables)


def test_register_tables_never_drops_managed_table(spark):
    spark.sql("create database taken")
    spark.range(3).write.saveAsTable("taken.t")
    warehouse = Warehouse(spark)
    warehouse.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="taken.t"):
        register_tables(warehouse, "taken")
    assert spark.table("taken.t").count() == 3
