import pytest
from pyspark.sql.functions import col

from martwright.models.staging import stage_orders
from martwright.plans import build, feeds
from martwright.report import jobs
from martwright.report.bundle import load_report, publish_report, top_segments
from martwright.report.previews import build_cleaning_previews
from martwright.schemas import RIDE_ORDERS
from martwright.sources.tables import read_table
from martwright.storage.warehouse import Warehouse
from tests.support import collect_multiset, make_dataframe, order, values


@pytest.fixture(scope="module")
def warehouse(spark, data_sets):
    ride_warehouse = Warehouse(spark)
    build.build_warehouse(ride_warehouse, feeds.ride_feed(spark, data_sets["sf0.001"]))
    return ride_warehouse


@pytest.fixture
def report(spark, warehouse):
    return load_report(spark, build.report_root(warehouse))


def test_bundle_stores_marts_under_report_root(warehouse, report):
    assert collect_multiset(report.monthly_kpis) == collect_multiset(
        warehouse.read("mart_kpis")
    )
    segments_df = top_segments(warehouse.read("mart_segment_performance"))
    assert collect_multiset(report.segment_performance) == collect_multiset(segments_df)
    for df in report.members().values():
        assert all(build.report_root(warehouse) in file for file in df.inputFiles())


def test_report_from_feed_matches_warehouse_report(spark, data_sets, report):
    tables_from_feed = build.build_report_from_feed(
        feeds.ride_feed(spark, data_sets["sf0.001"])
    ).members()
    for name, df in report.members().items():
        if not name.endswith("_sample"):
            assert collect_multiset(tables_from_feed[name]) == collect_multiset(df)


def test_publish_overwrites_bundle_and_preserves_rows_and_types(
    spark, report, tmp_path
):
    target = Warehouse(spark, str(tmp_path))
    target.replace("retired_member", spark.range(1))
    publish_report(spark, report, str(tmp_path))
    assert list(target.snapshot()) == sorted(report.members())
    for name, loaded_df in load_report(spark, str(tmp_path)).members().items():
        original_df = report.members()[name]
        assert (loaded_df.dtypes, collect_multiset(loaded_df)) == (
            original_df.dtypes,
            collect_multiset(original_df),
        )


def test_only_dataset_key_and_weather_impact_are_optional(spark, report, tmp_path):
    publish_report(spark, report, str(tmp_path))
    bundle = Warehouse(spark, str(tmp_path))
    with bundle.change() as txn:
        txn.drop("dataset_key")
        txn.drop("weather_impact")
    loaded_report = load_report(spark, str(tmp_path))
    assert loaded_report.dataset_key.collect() == [("unknown",)]
    assert loaded_report.weather_impact.isEmpty()
    assert loaded_report.weather_impact.dtypes == report.weather_impact.dtypes

    with bundle.change() as txn:
        txn.drop("tests")
    with pytest.raises(LookupError, match="tests"):
        load_report(spark, str(tmp_path))


@pytest.mark.parametrize("data_set", ["sf0.01", "awkward"])
def test_preview_rows_exist_in_source_layer(spark, data_sets, data_set):
    preview_df = jobs.raw_vs_staged_preview(spark, data_sets[data_set])
    raw_df = read_table(spark, data_sets[data_set], "ride_orders")
    staged_df = stage_orders(raw_df).withColumn(
        "order_date", col("order_date").cast("timestamp_ntz")
    )
    for name, layer_df in {"raw": raw_df, "staged": staged_df}.items():
        layer_preview_df = preview_df.filter(col("layer") == name).drop("layer")
        assert layer_preview_df.count() == 20
        assert collect_multiset(layer_preview_df) <= collect_multiset(
            layer_df.select(layer_preview_df.columns)
        )


def test_previews_show_row_before_and_after_cleaning(spark):
    raw_df = make_dataframe(
        spark, [*map(order, range(50)), order(99, quantity=-1)], RIDE_ORDERS
    )
    before_df, after_df = build_cleaning_previews(raw_df, rows=3)
    assert (before_df.count(), after_df.count()) == (3, 3)
    assert values(before_df.filter("order_id = 99"), "quantity") == [-1]
    assert values(after_df.filter("order_id = 99"), "quantity") == [1]


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_previews_include_all_rows_of_small_layer(spark, time_type):
    raw_df = make_dataframe(spark, [order(1), order(1), order(2, None)], RIDE_ORDERS)
    raw_df = raw_df.withColumn("order_date", col("order_date").cast(time_type))
    before_df, after_df = build_cleaning_previews(raw_df)
    assert (collect_multiset(before_df), collect_multiset(after_df)) == (
        collect_multiset(raw_df),
        collect_multiset(stage_orders(raw_df)),
    )


def test_staged_preview_reaches_row_limit_despite_many_duplicates(spark):
    rows = [order(1, channel=None)] * 500 + [order(2)] * 500 + [order(3), order(4)]
    _, after_df = build_cleaning_previews(
        make_dataframe(spark, rows, RIDE_ORDERS), rows=3
    )
    assert sorted(values(after_df, "order_id")) == [1, 2, 3]
