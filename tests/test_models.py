"""Test the models against hand-calculated results for eight orders, and check staging invariants."""

from datetime import date

import pytest

from martwright.models import jobs, marts, star, views
from martwright.models.staging import stage_orders, stage_unique_orders
from martwright.quality.checks import build_quality_report, row_counts
from martwright.report.charts import build_zone_treemap
from martwright.report.headlines import build_takeaways
from martwright.schemas import CUSTOMERS, DAILY_WEATHER, ORDERS, RIDE_ORDERS
from tests.support import (
    NAN,
    collect_multiset,
    customer,
    get_executed_plan,
    make_dataframe,
    order,
    values,
    make_weather_day,
)

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def raw(spark):
    order_2_fields = dict(
        customer_id=2, channel="cash", gross_revenue=20.0, trip_distance=4.0
    )
    invalid_fields = dict(
        quantity=-1, gross_revenue=40.0, discount_rate=0.25, trip_distance=-1.0
    )
    zone_48_fields = dict(customer_id=2, pu_location_id=48)
    orders = [
        order(1),
        order(1),
        order(2, "2023-01-06 23:10", **order_2_fields, net_revenue=25.0),
        order(2, "2023-01-06 23:10", **order_2_fields, net_revenue=None),
        order(
            3, "2023-02-01 12:00", **zone_48_fields, **invalid_fields, net_revenue=NAN
        ),
        order(
            4, "2023-02-02 06:00", customer_id=9, net_revenue=60.0, trip_distance=6.0
        ),
        order(5, None, customer_id=2),
        order(
            6,
            "2023-01-06",
            **zone_48_fields,
            quantity=None,
            net_revenue=11.0,
            trip_distance=None
        ),
    ]
    return make_dataframe(spark, orders, RIDE_ORDERS)


@pytest.fixture
def customers(spark):
    return make_dataframe(
        spark, [customer(1, "cash"), customer(1), customer(2)], CUSTOMERS
    )


@pytest.fixture
def facts(raw, customers):
    return star.order_facts(stage_orders(raw), customers)


def test_monthly_kpis(facts):
    assert sorted(marts.monthly_kpis(facts).collect()) == [
        (JANUARY, 3, 2, 80.0, 16.0, 3.0),
        (FEBRUARY, 2, 2, 90.0, 45.0, 6.0),
    ]


def test_segment_performance(facts):
    assert marts.segment_performance(facts).orderBy(
        marts.segment_sort_order()
    ).collect() == [
        ("card", "132", 84.0, 2, 28.0, 3.333),
        ("cash", "132", 45.0, 1, 22.5, 4.0),
        ("card", "48", 41.0, 2, 20.5, None),
    ]


def test_weather_averages_are_weighted_by_ride_count(spark, facts):
    days = [
        make_weather_day("2023-01-05", 10.0, 0.0),
        make_weather_day("2023-01-06", 4.0, 6.0),
        make_weather_day("2023-02-01", -2.0, 1.0),
    ]
    assert sorted(
        marts.weather_impact(
            facts, make_dataframe(spark, days, DAILY_WEATHER)
        ).collect()
    ) == [
        (JANUARY, 6.4, 3.6, 5, 80.0, 3.0),
        (FEBRUARY, -2.0, 1.0, 2, 90.0, 6.0),
    ]


def test_treemap_weights_order_value_by_revenue(facts):
    channels = build_zone_treemap(marts.segment_performance(facts)).filter("depth = 1")
    assert sorted(
        channels.select("payment_channel", "revenue", "avg_order_value").collect()
    ) == [
        ("card", 125.0, 25.54),
        ("cash", 45.0, 22.5),
    ]


def test_quality_report_and_takeaways(raw, facts):
    checks = build_quality_report(raw, stage_orders(raw))
    assert checks.select("value", "before_cleaning").collect() == [
        (2, 2),
        (0, 2),
        (0, 1),
        (0, 1),
    ]
    takeaways = build_takeaways(
        row_counts({"fct_orders": facts}), checks, marts.monthly_kpis(facts)
    )
    assert takeaways.drop("summary").first() == (7, 1, 12.5, "7", "12.5%")


def test_unique_customer_key_prevents_join_fan_out(raw, customers):
    facts = star.order_facts(
        stage_orders(raw), star.build_customer_dimension(customers, unique_key=True)
    )
    assert values(facts.filter("order_id = 1"), "segment") == ["card"]
    assert min(marts.monthly_kpis(facts).collect()).revenue == 68.0


def test_pickup_hour_requires_staging_with_keep_time(raw, customers, facts):
    facts_with_time = star.order_facts(stage_orders(raw, keep_time=True), customers)
    assert set(values(facts, "pickup_hour")) == {0}
    assert set(values(facts_with_time, "pickup_hour")) == {0, 6, 8, 12, 23}


def test_deduplication_keeps_record_with_fewest_repairs(raw):
    deduplicated_df = stage_unique_orders(raw).select(
        "order_id", "net_revenue", "repairs"
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        [(1, 12.0, 0), (2, 25.0, 0), (3, 30.0, 3), (4, 60.0, 0), (6, 11.0, 0)]
    )


def test_marts_include_orders_without_distance_or_zone_columns(spark, customers):
    facts = star.order_facts(
        stage_orders(make_dataframe(spark, [order(1)], ORDERS)), customers.limit(0)
    )
    assert marts.segment_performance(facts).collect() == [
        ("card", None, 12.0, 1, 12.0, None)
    ]


def test_null_order_id_counts_as_duplicate(spark):
    raw = make_dataframe(spark, [order(None)], ORDERS)
    assert build_quality_report(raw, stage_orders(raw)).first() == (
        "raw_order_duplicates",
        1,
        1,
        True,
    )


def test_quality_checks_fail_on_uncleaned_staging_data(raw):
    assert values(build_quality_report(raw, raw), "failed") == [True] * 4


def test_staging_is_idempotent(spark, data_sets):
    staged_df = views.staged_rides(spark, data_sets["awkward"])
    assert collect_multiset(stage_orders(staged_df)) == collect_multiset(staged_df)


def test_marts_are_sorted_by_month_or_descending_revenue(spark, data_sets):
    for job in (jobs.monthly_kpis, jobs.weather_impact):
        months = values(job(spark, data_sets["awkward"]), "order_month")
        assert months == sorted(months)
    revenues = values(jobs.segment_performance(spark, data_sets["awkward"]), "revenue")
    assert revenues == sorted(
        revenues, key=lambda revenue: (revenue is None, -(revenue or 0))
    )


def test_facts_plan_uses_one_shuffle_predicate_pushdown_and_column_pruning(
    spark, data_sets, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(views.ride_facts(spark, data_sets["sf0.001"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(order_date)]" in plan
    assert "loaded_at" not in plan and "Python" not in plan
