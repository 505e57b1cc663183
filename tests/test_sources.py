import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, greatest, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.schemas import ORDERS, TRIP_HISTORY, TRIPS
from martwright.sources import conform, jobs, synthetic, weather
from martwright.sources.crosscheck_sql import TRIP_ORDERS_WITHOUT_IDS
from martwright.sources.layouts import MissingColumnError
from martwright.sources.tables import read_table, table_path
from martwright.sources.trips import read_trip_files
from martwright.storage.warehouse import Warehouse
from tests.awkward_data import WEATHER_BODIES
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_executed_plan,
    make_trip,
    values,
    write_parquet,
)

ARROW_TRIPS = to_arrow_schema(TRIPS)


def make_schema_without(column_name):
    return pa.schema([field for field in ARROW_TRIPS if field.name != column_name])


def assert_proportions(counts, shares):
    assert set(counts) == set(shares)
    for value, share in shares.items():
        expected = share * counts.total()
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected) + 3


class TestTripFiles:
    @pytest.mark.parametrize("files", [2, 70])
    def test_handles_schema_drift_between_files(self, spark, tmp_path, files):
        drifted_schema = make_schema_without("payment_type").append(
            pa.field("payment_type", pa.float32())
        )
        for i in range(files):
            schema = drifted_schema if i % 2 else ARROW_TRIPS
            write_parquet(
                tmp_path / f"month {i} [final].parquet", [make_trip()], schema
            )
        trips_df = read_trip_files(spark, [str(tmp_path)])
        assert trips_df.schema == TRIP_HISTORY
        assert collect_multiset(trips_df) == {(*make_trip().values(), None): files}
        assert get_executed_plan(trips_df).count("FileScan") == 2

    @pytest.mark.parametrize("files", [1, 70])
    def test_missing_column_error_names_file_and_column(self, spark, tmp_path, files):
        for i in range(files):
            write_parquet(tmp_path / f"a{i}.parquet", [make_trip()], ARROW_TRIPS)
        write_parquet(
            tmp_path / "short.parquet",
            [make_trip()],
            make_schema_without("fare_amount"),
        )
        with pytest.raises(MissingColumnError, match="short.parquet.*fare_amount"):
            read_trip_files(spark, [str(tmp_path)])

    @pytest.mark.parametrize("files", [0, 70])
    def test_corrupt_parquet_error_names_file(self, spark, tmp_path, settings, files):
        for i in range(files):
            write_parquet(tmp_path / f"a{i}.parquet", [make_trip()], ARROW_TRIPS)
        settings({"spark.sql.files.ignoreCorruptFiles": "true"})
        (tmp_path / "cut.parquet").write_text("PAR1 made up for the test, and cut off")
        with pytest.raises(OSError, match="cut.parquet"):
            read_trip_files(spark, [str(tmp_path)])

    def test_float_codes_are_truncated_or_null_on_overflow_and_nan(
        self, spark, tmp_path
    ):
        schema = make_schema_without("payment_type").append(
            pa.field("payment_type", pa.float64())
        )
        trips = [
            make_trip(payment_type=code)
            for code in (1.9, -1.9, -(2.0**63), 2.0**63, math.nan)
        ]
        path = write_parquet(tmp_path / "t.parquet", trips, schema)
        codes = values(read_trip_files(spark, [path]), "payment_type")
        assert codes == [1, -1, -(2**63), None, None]

    def test_empty_directory_raises_file_not_found(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_trip_files(spark, [str(tmp_path)])

    def test_loads_files_with_mixed_case_columns_and_no_source_month(
        self, spark, tmp_path
    ):
        column_renames = {"vendorid": "VendorID", "pulocationid": "PULocationID"}
        fields = [
            f.with_name(column_renames.get(f.name, f.name))
            for f in make_schema_without("source_month")
        ]
        path = write_parquet(
            tmp_path / "t.parquet", [make_trip(VendorID=6)], pa.schema(fields)
        )
        orders_df, customers_df = conform.ingest_trips(spark, [path])
        assert orders_df.select(
            "order_id", "customer_id", "pu_location_id"
        ).collect() == [(1, 6, -1)]
        assert customers_df.collect() == [(6, date(2020, 1, 1), "card", "US")]


class TestTripIngest:
    @pytest.mark.parametrize("data_set", ["sf0.01", "awkward"])
    def test_converts_each_trip_to_order_with_unique_id(
        self, spark, data_sets, data_set
    ):
        orders_df = jobs.ingest_trip_orders(spark, data_sets[data_set])
        assert_matches_sql(
            orders_df.drop("order_id"), TRIP_ORDERS_WITHOUT_IDS, data_sets[data_set]
        )
        assert sorted(values(orders_df, "order_id")) == list(
            range(1, orders_df.count() + 1)
        )

    def test_ids_follow_file_order_regardless_of_input_splits(
        self, spark, tmp_path, settings
    ):
        for file_index in range(3):
            trips = [
                make_trip(fare_amount=float(file_index * 400 + i + 1))
                for i in range(400)
            ]
            write_parquet(
                tmp_path / f"{file_index}.parquet", trips, TRIPS, row_group_size=50
            )
        settings({"spark.sql.files.maxPartitionBytes": "4k"})
        orders_df, _ = conform.ingest_trips(spark, [str(tmp_path)])
        assert collect_multiset(
            orders_df.select(col("order_id") - col("unit_price"))
        ) == {(0,): 1200}
        assert "ShuffleQueryStage" not in get_executed_plan(orders_df)

    def test_large_file_is_partitioned_across_cores(self, spark, data_sets):
        orders_df, _ = conform.ingest_trips(
            spark, [table_path(data_sets["sf0.1"], "taxi_trips")]
        )
        num_partitions = orders_df.groupBy(spark_partition_id()).count().count()
        assert num_partitions == min(spark.sparkContext.defaultParallelism, 8)

    @pytest.mark.parametrize(
        "cap, copies, blanked",
        [(19, 0, 0), (191, 9, 0), (192, 9, 120), (7_000, 300, 120)],
    )
    def test_sampled_ingest_scales_faults_with_row_cap(
        self, spark, data_sets, cap, copies, blanked
    ):
        summary = jobs.ingest_sampled_trips(
            spark, data_sets["sf0.01"], row_cap=cap
        ).first()
        assert summary.raw_orders == cap + copies
        assert summary.distinct_orders == summary.max_order_id == cap
        assert summary.null_net_revenue == blanked
        assert (summary.sentinel_distances >= 80) == (blanked > 0)
        assert summary.unmatched_orders == 0

    def test_sampled_ingest_is_independent_of_partitioning(
        self, spark, data_sets, settings
    ):
        paths = [table_path(data_sets["awkward"], "taxi_trips")]
        baseline = collect_multiset(
            conform.ingest_trips(spark, paths, 400, faults=True)[0]
        )
        settings(
            {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
        )
        assert (
            collect_multiset(conform.ingest_trips(spark, paths, 400, faults=True)[0])
            == baseline
        )

    def test_samples_preserve_source_month_distribution(self, spark, data_sets):
        trips_df = read_table(spark, data_sets["sf0.1"], "taxi_trips")
        shares = {
            m: n / trips_df.count()
            for m, n in trips_df.groupBy("source_month").count().collect()
        }
        samples_df = jobs.sample_trips(spark, data_sets["sf0.1"])
        monthly_counts = samples_df.groupBy("row_cap", "source_month").count().collect()
        for cap in (300_000, 1_000):
            counts = Counter(
                {month: n for row_cap, month, n in monthly_counts if row_cap == cap}
            )
            assert counts.total() == cap
            assert_proportions(counts, shares)


class TestWeather:
    def test_validation_assigns_expected_status_to_each_payload(self, spark, data_sets):
        validated_df = jobs.validate_weather_payloads(spark, data_sets["awkward"])
        expected = {site: status for site, (_, status) in WEATHER_BODIES.items()}
        assert dict(validated_df.select("site", "status").collect()) == expected

    def test_rejected_sites_are_recorded_and_excluded_from_daily_output(
        self, spark, data_sets, tmp_path
    ):
        daily_df = jobs.ingest_weather_daily(spark, data_sets["awkward"], str(tmp_path))
        rejected_df = Warehouse(spark, str(tmp_path)).read("rejected_weather_responses")
        expected_rejects = {
            site: status
            for site, (_, status) in WEATHER_BODIES.items()
            if status != "ok"
        }
        assert dict(rejected_df.collect()) == expected_rejects
        assert not set(values(daily_df, "site")) & set(expected_rejects)

    def test_reads_multiline_file_as_single_payload(self, spark, tmp_path):
        Path(tmp_path / "harbour.json").write_text(WEATHER_BODIES["wrapped"][0])
        payloads_df = weather.read_weather_files(spark, [str(tmp_path)])
        assert weather.get_site_weather(
            payloads_df, "harbour", required=True
        ).collect() == [
            (date(2023, 1, 31), -1.5, 0.0, None),
            (date(2023, 1, 1), None, 12.25, 0.001),
        ]

    @pytest.mark.parametrize(
        "site, problem",
        [("nowhere", "absent"), ("html", "unreadable"), ("city", "repeated")],
    )
    def test_raises_when_required_payload_is_unusable(
        self, spark, data_sets, site, problem
    ):
        payloads_df = read_table(spark, data_sets["awkward"], "weather_payloads")
        payloads_df = payloads_df.union(payloads_df.where("site = 'city'"))
        with pytest.raises(weather.UnusableWeatherError, match=problem):
            weather.get_site_weather(payloads_df, site, required=True)


class TestGeneratedRetail:
    def test_customer_attributes_are_independent_and_match_distributions(
        self, spark, data_sets
    ):
        customers = jobs.generate_retail_customers(spark, data_sets["sf0.1"]).collect()
        num_customers = read_table(
            spark, data_sets["sf0.1"], "retail_customers"
        ).count()
        assert [row.customer_id for row in customers] == list(
            range(1, num_customers + 1)
        )
        joint_shares = {
            (segment, country): segment_share * country_share
            for segment, segment_share in synthetic.SEGMENT_SHARES.items()
            for country, country_share in synthetic.COUNTRY_SHARES.items()
        }
        assert_proportions(
            Counter((row.segment, row.country) for row in customers), joint_shares
        )
        offset_counts = Counter(
            (row.signup_date - date(2022, 1, 1)).days for row in customers
        )
        assert_proportions(offset_counts, dict.fromkeys(range(730), 1 / 730))

    def test_orders_match_distributions_and_have_consistent_amounts(self, spark):
        orders_df = synthetic.generate_orders(spark, 20_000, 50)
        assert orders_df.schema.simpleString() == ORDERS.simpleString()
        orders = orders_df.collect()
        for column, shares in {
            "customer_id": dict.fromkeys(range(1, 51), 1 / 50),
            "product_category": synthetic.CATEGORY_SHARES,
            "channel": synthetic.CHANNEL_SHARES,
            "quantity": dict.fromkeys(range(1, 6), 1 / 5),
            "discount_rate": synthetic.DISCOUNT_SHARES,
        }.items():
            assert_proportions(Counter(row[column] for row in orders), shares)
        offset_counts = Counter(
            (row.order_date - datetime(2023, 1, 1)).total_seconds() for row in orders
        )
        assert_proportions(
            offset_counts, dict.fromkeys(range(0, 365 * 86_400, 86_400), 1 / 365)
        )
        for row in orders:
            assert 12 <= row.unit_price == round(row.unit_price, 2) <= 850
            assert row.gross_revenue == round(row.quantity * row.unit_price * 100) / 100
            assert (
                row.net_revenue
                == round(row.gross_revenue * (1 - row.discount_rate) * 100) / 100
            )

    def test_generated_row_depends_only_on_id_and_seed(self, spark):
        baseline = synthetic.generate_orders(spark, 50, 9).collect()
        assert synthetic.generate_orders(spark, 5_000, 9).take(50) == baseline
        assert synthetic.generate_orders(spark, 50, 9, seed=1).collect() != baseline

    def test_generate_orders_rejects_zero_customers(self, spark):
        with pytest.raises(ValueError):
            synthetic.generate_orders(spark, 1, 0)

    @pytest.mark.parametrize("data_set", ["sf0.01", "awkward"])
    def test_injected_faults_match_configured_counts(self, spark, data_sets, data_set):
        faulty_df = jobs.inject_order_faults(spark, data_sets[data_set])
        flags = ["is_copy", "revenue_blanked", "quantity_broken"]
        assert faulty_df.agg(*map(count_if, flags)).first() == (120, 85, 40)
        assert set(values(faulty_df.where("revenue_blanked"), "net_revenue")) == {None}
        assert set(values(faulty_df.where("quantity_broken"), "quantity")) == {-1}
        source_df = read_table(spark, data_sets[data_set], "retail_orders")
        assert faulty_df.count() == source_df.count() + 120
        assert collect_multiset(
            faulty_df.where(~greatest(*flags)).drop(*flags)
        ) <= collect_multiset(source_df)
