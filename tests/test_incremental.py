from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.models.marts import monthly_kpis, segment_performance
from martwright.models.staging import stage_orders
from martwright.models.views import retail_facts
from martwright.plans import build, feeds
from martwright.plans.incremental import (
    summarize_deliveries,
    load_new_deliveries,
    refresh_months,
    upsert_orders,
)
from martwright.plans.jobs import refresh_changed_months
from martwright.quality.checks import build_quality_report, row_counts
from martwright.report.bundle import COUNTED_TABLES, load_report
from martwright.schemas import (
    CUSTOMERS,
    DAILY_WEATHER,
    RETAIL_ORDERS,
    RIDE_ORDERS,
    TRIPS,
)
from martwright.sources.tables import read_table
from martwright.storage.warehouse import Warehouse
from tests.support import (
    NAN,
    collect_multiset,
    customer,
    make_dataframe,
    order,
    stopped_before_commit,
    make_trip,
    values,
    make_weather_day,
    write_parquet,
)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


def write_landing_file(path, month, num_trips):
    write_parquet(
        path, [make_trip(source_month=date(2023, month, 1))] * num_trips, TRIPS
    )


def version(order_id, load_day, revenue, when="2023-01-05"):
    return order(
        order_id, when, loaded_at=datetime(2023, 3, load_day), net_revenue=revenue
    )


class TestDeliveries:
    def test_loads_each_delivery_once_with_sequential_ids(self, warehouse, tmp_path):
        write_landing_file(tmp_path / "2023-01.parquet", 1, 3)
        assert load_new_deliveries(warehouse, str(tmp_path)) == ["2023-01.parquet"]
        january_rows = collect_multiset(warehouse.read("raw_orders"))

        write_landing_file(tmp_path / "2023-02" / "a.parquet", 2, 1)
        write_landing_file(tmp_path / "2023-02" / "b.parquet", 2, 1)
        write_landing_file(tmp_path / "2023-03.parquet", 3, 4)
        write_landing_file(tmp_path / "_2023-04.parquet", 4, 9)
        assert load_new_deliveries(warehouse, str(tmp_path)) == [
            "2023-02",
            "2023-03.parquet",
        ]
        assert load_new_deliveries(warehouse, str(tmp_path)) == []

        assert january_rows <= collect_multiset(warehouse.read("raw_orders"))
        assert sorted(summarize_deliveries(warehouse.read("raw_orders")).collect()) == [
            (date(2023, 1, 1), 3, 1, 3, 36.0),
            (date(2023, 2, 1), 2, 4, 5, 24.0),
            (date(2023, 3, 1), 4, 6, 9, 48.0),
        ]

    def test_interrupted_load_does_not_lose_or_duplicate_rows(
        self, warehouse, tmp_path
    ):
        write_landing_file(tmp_path / "2023-01.parquet", 1, 2)
        load_new_deliveries(warehouse, str(tmp_path))
        write_landing_file(tmp_path / "2023-02.parquet", 2, 3)
        with stopped_before_commit():
            load_new_deliveries(warehouse, str(tmp_path))
        assert warehouse.read("raw_orders").count() == 2
        load_new_deliveries(warehouse, str(tmp_path))
        assert sorted(values(warehouse.read("raw_orders"), "order_id")) == [
            1,
            2,
            3,
            4,
            5,
        ]


class TestUpsert:
    DELIVERIES = (
        [version(1, 1, 10.0), version(2, 1, 20.0), version(3, 5, 31.0)],
        [version(1, 2, 11.0), version(2, 9, 99.0, when=None), version(3, 5, 30.0)],
        [version(1, 1, 9.0), version(-4, 3, None)],
    )

    @pytest.mark.parametrize("arrival", [(0, 1, 2), (2, 1, 0, 1)])
    def test_keeps_latest_version_regardless_of_arrival_order(
        self, spark, warehouse, arrival
    ):
        for index in arrival:
            batch_df = make_dataframe(spark, self.DELIVERIES[index], RETAIL_ORDERS)
            upsert_orders(warehouse, batch_df, ids_per_part=2)
        current_df = warehouse.read("current_orders").select("order_id", "net_revenue")
        assert sorted(current_df.collect()) == [
            (-4, 10.0),
            (1, 11.0),
            (2, 20.0),
            (3, 30.0),
        ]

    def test_rewrites_only_affected_partitions_using_original_layout(
        self, spark, warehouse
    ):
        initial_df = make_dataframe(
            spark, [version(n, 1, 1.0) for n in range(40)], RETAIL_ORDERS
        )
        upsert_orders(warehouse, initial_df, ids_per_part=10)
        assert upsert_orders(
            warehouse, make_dataframe(spark, [version(25, 2, 2.0)], RETAIL_ORDERS)
        ) == ["2"]
        assert sum(values(warehouse.read("current_orders"), "net_revenue")) == 41.0
        new_order_df = make_dataframe(spark, [version(99_025, 2, 2.0)], RETAIL_ORDERS)
        assert upsert_orders(warehouse, new_order_df) == ["9902"]

    def test_interrupted_upsert_leaves_table_unchanged(self, spark, warehouse):
        upsert_orders(
            warehouse, make_dataframe(spark, self.DELIVERIES[0], RETAIL_ORDERS)
        )
        before = collect_multiset(warehouse.read("current_orders"))
        with stopped_before_commit():
            upsert_orders(
                warehouse, make_dataframe(spark, self.DELIVERIES[1], RETAIL_ORDERS)
            )
        assert collect_multiset(warehouse.read("current_orders")) == before


class TestChangedMonths:
    def test_late_rows_restate_revenue_but_duplicates_do_not(self, spark, warehouse):
        initial_orders = [
            order(1, "2023-01-05"),
            order(2, "2023-02-05"),
            order(3, "2023-03-05"),
        ]
        late_orders = [
            order(2, "2023-02-05 09:00"),
            order(4, "2023-03-09"),
            order(5, "2023-04-01"),
        ]
        refresh_months(warehouse, make_dataframe(spark, initial_orders, RETAIL_ORDERS))
        before = warehouse.snapshot()
        restated_df = refresh_months(
            warehouse, make_dataframe(spark, late_orders, RETAIL_ORDERS)
        )

        monthly_df = restated_df.orderBy("order_month").select(
            "revenue_before", "revenue", "refreshed"
        )
        assert monthly_df.collect() == [
            (12.0, 12.0, False),
            (12.0, 12.0, True),
            (12.0, 24.0, True),
            (None, 12.0, True),
        ]
        for table in ("stg_orders", "mart_kpis"):
            unchanged_paths = set(before.folders(table)) & set(
                warehouse.snapshot().folders(table)
            )
            assert list(unchanged_paths) == before.folders(table, ["2023-01-01"])

    def test_refresh_changed_months_is_idempotent(self, spark, data_sets, tmp_path):
        first, second = (
            collect_multiset(
                refresh_changed_months(spark, data_sets["awkward"], str(tmp_path))
            )
            for _ in range(2)
        )
        assert first == second

    def test_refreshes_with_replayed_batch_match_full_build(
        self, spark, warehouse, data_sets
    ):
        raw = read_table(spark, data_sets["awkward"], "retail_orders")
        is_initial_load = F.month("loaded_at") < 6
        for batch_filter in (is_initial_load, ~is_initial_load, ~is_initial_load):
            refresh_months(warehouse, raw.filter(batch_filter))
        assert collect_multiset(
            warehouse.read("stg_orders").drop("order_month")
        ) == collect_multiset(stage_orders(raw))
        expected_kpis = monthly_kpis(retail_facts(spark, data_sets["awkward"]))
        assert collect_multiset(warehouse.read("mart_kpis")) == collect_multiset(
            expected_kpis
        )


class TestContinuingAFullBuild:
    @staticmethod
    def contents(warehouse):
        tables = warehouse.snapshot()
        report_tables = load_report(
            warehouse.spark, build.report_root(warehouse)
        ).members()
        excluded_tables = {"source_files", "raw_orders_sample", "stg_orders_sample"}
        all_tables = {**tables, **report_tables}
        return {
            name: collect_multiset(all_tables[name])
            for name in all_tables.keys() - excluded_tables
        }

    @staticmethod
    def assert_summaries_match_the_rows(warehouse):
        tables = warehouse.snapshot()
        report = load_report(warehouse.spark, build.report_root(warehouse))
        facts = tables["fct_orders"]
        assert collect_multiset(tables["mart_kpis"]) == collect_multiset(
            monthly_kpis(facts)
        )
        assert collect_multiset(tables["mart_segment_performance"]) == collect_multiset(
            segment_performance(facts)
        )
        checks = build_quality_report(tables["raw_orders"], tables["stg_orders"])
        assert report.tests.collect() == checks.collect()
        assert collect_multiset(report.row_counts) == collect_multiset(
            row_counts({n: tables[n] for n in COUNTED_TABLES})
        )

    def test_load_does_not_scan_unaffected_staging_or_fact_partitions(
        self, spark, warehouse, tmp_path
    ):
        write_parquet(
            tmp_path / "1.parquet",
            [make_trip("2023-01-05"), make_trip("2023-02-05")],
            TRIPS,
        )
        snapshot = build.build_warehouse(
            warehouse, feeds.trip_feed(spark, [str(tmp_path)])
        )
        for table in ("stg_orders", "fct_orders"):
            (january_dir,) = snapshot.folders(table, ["2023-01-01"])
            (file,) = Path(january_dir).glob("*.parquet")
            # Deliberately corrupt the file so that any scan of the January partition fails.
            file.write_bytes(b"?" * file.stat().st_size)

        write_parquet(tmp_path / "2.parquet", [make_trip("2023-02-06")], TRIPS)
        load_new_deliveries(warehouse, str(tmp_path))
        report = load_report(spark, build.report_root(warehouse))
        assert report.segment_performance.select("orders", "revenue").collect() == [
            (3, 36.0)
        ]
        assert dict(report.row_counts.collect())["fct_orders"] == 3

    def test_edge_case_and_empty_deliveries_aggregate_exactly(
        self, spark, warehouse, tmp_path
    ):
        null_fields = dict.fromkeys(
            ("vendorid", "payment_type", "pulocationid", "total_amount")
        )
        edge_cases = [
            make_trip(None),
            make_trip(**null_fields),
            make_trip(trip_distance=-1.0, total_amount=0.004),
        ]
        write_parquet(
            tmp_path / "0.parquet",
            [*edge_cases, make_trip("2023-02-05", total_amount=0.004)],
            TRIPS,
        )
        build.build_warehouse(warehouse, feeds.trip_feed(spark, [str(tmp_path)]))
        deliveries = [
            [],
            [make_trip(None)],
            edge_cases * 2,
            [make_trip("2023-03-05", payment_type=2)],
        ]
        for index, trips in enumerate(deliveries, 1):
            write_parquet(tmp_path / f"{index}.parquet", trips, TRIPS)
            load_new_deliveries(warehouse, str(tmp_path))
        self.assert_summaries_match_the_rows(warehouse)

    def test_missing_segment_totals_are_backfilled_for_all_months(
        self, spark, warehouse, tmp_path
    ):
        write_parquet(tmp_path / "1.parquet", [make_trip("2023-01-05")], TRIPS)
        build.build_warehouse(warehouse, feeds.trip_feed(spark, [str(tmp_path)]))
        with warehouse.change() as transaction:
            transaction.drop("segment_totals")
        write_parquet(tmp_path / "2.parquet", [make_trip("2023-02-05")], TRIPS)
        load_new_deliveries(warehouse, str(tmp_path))
        self.assert_summaries_match_the_rows(warehouse)

    def test_totals_keep_null_keys_and_are_dropped_when_ids_can_repeat(
        self, spark, warehouse
    ):
        orders = [
            order(
                1,
                customer_id=None,
                channel=None,
                pu_location_id=None,
                trip_distance=None,
            ),
            order(2, "2023-02-05", net_revenue=NAN, gross_revenue=None),
            order(None, "2023-03-05", channel="cash"),
        ]
        customers = make_dataframe(spark, [customer(1), customer(1, "cash")], CUSTOMERS)
        feed = feeds.Feed(
            "rides",
            make_dataframe(spark, orders, RIDE_ORDERS),
            customers,
            unique_ids=True,
        )
        snapshot = build.build_warehouse(warehouse, feed)
        self.assert_summaries_match_the_rows(warehouse)
        feed_report = build.build_report_from_feed(feed)
        assert collect_multiset(feed_report.monthly_kpis) == collect_multiset(
            snapshot["mart_kpis"]
        )
        assert dict(feed_report.row_counts.collect())["fct_orders"] == 5

        refresh_months(
            warehouse, make_dataframe(spark, [order(2, "2023-04-05")], RIDE_ORDERS)
        )
        assert "segment_totals" not in warehouse.snapshot()
        self.assert_summaries_match_the_rows(warehouse)

    def test_retail_build_drops_trip_segment_totals(self, spark, warehouse, tmp_path):
        write_landing_file(tmp_path / "2023-01.parquet", 1, 3)
        build.build_warehouse(warehouse, feeds.trip_feed(spark, [str(tmp_path)]))
        retail_feed = feeds.generated_feed(spark, orders=5, customers=2)
        assert "segment_totals" not in build.build_warehouse(warehouse, retail_feed)
        assert not spark.catalog.tableExists("segment_totals")

    def test_late_delivery_matches_rebuild_and_preserves_unaffected_partitions(
        self, spark, tmp_path
    ):
        landing_dir = tmp_path / "trips 100%"
        weather = make_dataframe(spark, [make_weather_day("2023-03-09")], DAILY_WEATHER)
        initial_trips = [
            make_trip("2023-01-05"),
            make_trip("2023-02-05", vendorid=2),
            make_trip("2023-03-05"),
            make_trip(None),
        ]
        write_parquet(landing_dir / "1.parquet", initial_trips, TRIPS)
        incremental = Warehouse(spark)
        rebuilt = Warehouse(spark)
        before = build.build_warehouse(
            incremental, feeds.trip_feed(spark, [str(landing_dir)], weather)
        )

        # Vendor 2's first cash payment fans out the join, doubling its February fact rows too.
        late_trips = [
            make_trip("2023-03-09", vendorid=2, payment_type=2),
            make_trip("2023-04-01"),
        ]
        write_parquet(
            landing_dir / "2.parquet", late_trips, StructType(TRIPS.fields[:-1])
        )
        assert load_new_deliveries(incremental, str(landing_dir)) == ["2.parquet"]
        version = incremental.version()
        assert (
            load_new_deliveries(incremental, str(landing_dir)) == []
            and incremental.version() == version
        )

        build.build_warehouse(
            rebuilt, feeds.trip_feed(spark, [str(landing_dir)], weather)
        )
        assert self.contents(incremental) == self.contents(rebuilt)
        unaffected_months = {
            "stg_orders": ["2023-01-01", "2023-02-01"],
            "fct_orders": ["2023-01-01"],
        }
        for table, months in unaffected_months.items():
            unchanged_paths = set(before.folders(table)) & set(
                incremental.snapshot().folders(table)
            )
            assert sorted(unchanged_paths) == before.folders(table, months)

    def test_late_orders_with_duplicates_match_rebuild(self, spark, data_sets):
        feed = feeds.ride_feed(spark, data_sets["awkward"])
        is_initial_load = F.month("loaded_at") < 6
        incremental = Warehouse(spark)
        rebuilt = Warehouse(spark)
        build.build_warehouse(
            incremental, replace(feed, orders=feed.orders.filter(is_initial_load))
        )
        refresh_months(incremental, feed.orders.filter(~is_initial_load))
        build.build_warehouse(rebuilt, feed)
        assert self.contents(incremental) == self.contents(rebuilt)

    def test_finish_build_creates_marts_from_appended_deliveries(
        self, warehouse, tmp_path
    ):
        write_landing_file(tmp_path / "2023-01.parquet", 1, 3)
        load_new_deliveries(warehouse, str(tmp_path))
        assert values(build.finish_build(warehouse)["mart_kpis"], "revenue") == [36.0]

    def test_rejects_loading_trips_into_retail_warehouse(
        self, spark, warehouse, tmp_path
    ):
        build.build_warehouse(
            warehouse, feeds.generated_feed(spark, orders=5, customers=2)
        )
        write_landing_file(tmp_path / "2023-01.parquet", 1, 3)
        with pytest.raises(ValueError, match="cannot be added"):
            load_new_deliveries(warehouse, str(tmp_path))
