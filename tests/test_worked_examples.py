"""Test jobs on small inputs against hand-calculated results, independent of any reference SQL."""

from datetime import date, datetime

import pytest

from martwright.cli import find_jobs
from tests.awkward_data import write_empty_tables, write_tables
from tests.support import (
    NAN,
    assert_rows_close,
    collect_multiset,
    customer,
    order,
    make_weather_day,
)

JOBS = find_jobs()
JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in range(1, 5))


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(job_name, expected, **tables):
        data_dir = write_tables(write_empty_tables(tmp_path), **tables)
        assert_rows_close(JOBS[job_name](spark, str(data_dir)).collect(), expected)

    return run_and_compare


def make_load_timestamp(month, day=1):
    return datetime(2023, month, day)


def test_channel_mix_computes_shares_and_has_null_change_after_missing_month(check):
    orders = [
        *[order(1, channel="web", net_revenue=30.0)] * 2,
        order(2, channel=None, net_revenue=10.0),
        order(3, "2023-02-01", channel="web", net_revenue=45.0),
        order(4, "2023-04-01", channel="web", net_revenue=0.0),
    ]
    expected = [
        (JANUARY, "web", 30.0, 0.75, None, None),
        (JANUARY, None, 10.0, 0.25, None, None),
        (FEBRUARY, "web", 45.0, 1.0, 30.0, 50.0),
        (APRIL, "web", 0.0, None, None, None),
    ]
    check("channel_mix_trend", expected, retail_orders=orders)


def test_cohort_size_includes_customers_without_orders(check):
    signup_dates = {
        1: date(2023, 2, 3),
        2: date(2023, 2, 28),
        3: date(2023, 2, 9),
        4: FEBRUARY,
        5: None,
    }
    purchases = [
        (1, "2023-01-31"),
        *((customer_id, "2023-03-01") for customer_id in (1, 1, 2, 5)),
    ]
    check(
        "signup_cohort_activity",
        [
            (FEBRUARY, JANUARY, -1, 4, 1, 1, 0.25, 12.0),
            (FEBRUARY, MARCH, 1, 4, 2, 3, 0.5, 36.0),
        ],
        retail_orders=[
            order(order_id, day, customer_id=customer_id)
            for order_id, (customer_id, day) in enumerate(purchases)
        ],
        retail_customers=[
            customer(customer_id, signup_date=day)
            for customer_id, day in signup_dates.items()
        ],
    )


def test_reconciliation_reports_row_counts_and_revenue_per_layer(check):
    expected = [
        (1, "raw", 4, 3, 1, 36.0, None),
        (2, "dated", 3, 2, 1, 24.0, -1),
        (3, "repaired", 3, 2, 0, 34.0, 0),
        (4, "staged", 2, 2, 0, 22.0, -1),
        (5, "facts", 3, 2, 0, 34.0, 1),
    ]
    orders = [
        order(1),
        order(1),
        order(2, None),
        order(3, customer_id=9, net_revenue=NAN),
    ]
    vendors = [customer(1), customer(1, "cash")]
    check("layer_reconciliation", expected, ride_orders=orders, ride_customers=vendors)


def test_duplicate_orders_are_compared_before_repair(check):
    orders = [
        order(1, net_revenue=None),
        order(1, net_revenue=NAN, loaded_at=make_load_timestamp(4)),
        order(2),
        order(2, "2023-01-05 09:00", quantity=0),
        order(3, None),
        order(3, None, trip_distance=None),
        order(4),
    ]
    expected = [
        (1, 2, 1, make_load_timestamp(3), make_load_timestamp(4), ""),
        (
            2,
            2,
            1,
            make_load_timestamp(3),
            make_load_timestamp(3),
            "order_date,quantity",
        ),
        (3, 2, 0, make_load_timestamp(3), make_load_timestamp(3), "trip_distance"),
    ]
    check("duplicate_order_audit", expected, ride_orders=orders)


def test_arrival_delay_uses_earliest_load_per_order(check):
    orders = [
        order(1, "2023-01-01", loaded_at=make_load_timestamp(1, 31)),
        order(1, "2023-02-01", loaded_at=make_load_timestamp(2, 2)),
        order(2, "2023-01-09", loaded_at=make_load_timestamp(1, 2)),
    ]
    check("order_arrival_delays", [(0, 1, 0.5), (30, 1, 1.0)], ride_orders=orders)


def test_weather_audit_counts_fact_rows_missing_each_measure(check):
    order_dates = ["2023-01-01", "2023-01-02", "2023-01-02", "2023-01-03", "2023-01-04"]
    check(
        "weather_coverage_audit",
        [(JANUARY, 4, 10, 2, 6, 2, 4)],
        ride_orders=[order(order_id, day) for order_id, day in enumerate(order_dates)],
        ride_customers=[customer(1), customer(1, "cash")],
        ride_weather=[
            make_weather_day("2023-01-01"),
            make_weather_day("2023-01-02", temp_c_mean=None),
            make_weather_day("2023-01-03", precip_mm=NAN),
        ],
    )


def test_weather_audit_ride_counts_match_weather_mart(spark, data_sets):
    audit_df, mart_df = (
        JOBS[job_name](spark, data_sets["awkward"]).select("order_month", "rides")
        for job_name in ("weather_coverage_audit", "weather_impact")
    )
    assert collect_multiset(audit_df) == collect_multiset(mart_df)


def test_version_history_ignores_unchanged_resends_but_tracks_reverted_values(check):
    revenue_updates = [(1, 10.0), (1, 99.0), (2, None), (3, 11.0), (4, 10.0)]
    unchanged_fields = (1, date(2023, 1, 5), "Taxi Ride", "card", 1, 10.0, 10.0, 0.0)
    expected = [
        (7, 1, make_load_timestamp(1), make_load_timestamp(3), *unchanged_fields, 10.0),
        (7, 2, make_load_timestamp(3), make_load_timestamp(4), *unchanged_fields, 11.0),
        (7, 3, make_load_timestamp(4), None, *unchanged_fields, 10.0),
    ]
    orders = [
        order(7, loaded_at=make_load_timestamp(month), net_revenue=revenue)
        for month, revenue in revenue_updates
    ]
    check("order_version_history", expected, retail_orders=orders)


def test_order_date_change_restates_both_months(check):
    orders = [
        order(1, "2023-01-05", loaded_at=make_load_timestamp(1, 6)),
        order(1, "2023-02-01", loaded_at=make_load_timestamp(2, 2), net_revenue=15.0),
        order(2, "2023-02-09", loaded_at=make_load_timestamp(2, 9)),
        order(3, None, loaded_at=make_load_timestamp(4)),
    ]
    expected = [
        (JANUARY, JANUARY, 1, 12.0, 1, 12.0, 0.0),
        (FEBRUARY, JANUARY, 0, 0.0, 0, 0.0, -12.0),
        (FEBRUARY, FEBRUARY, 2, 27.0, 1, 12.0, 15.0),
        (APRIL, JANUARY, 0, 0.0, 0, 0.0, 0.0),
        (APRIL, FEBRUARY, 2, 27.0, 0, 0.0, 0.0),
    ]
    check("month_close_restatements", expected, retail_orders=orders)


def test_label_variants_map_to_most_frequent_spelling(check):
    spellings = ["café bar", "café bar", " CAFÉ__Bar", "cafe bar", "_ ", None]
    expected = [
        ("product_category", "café bar", "café bar", 2, 3),
        ("product_category", " CAFÉ__Bar", "café bar", 1, 0),
        ("product_category", "cafe bar", "cafe bar", 1, 1),
        ("product_category", "_ ", None, 1, 0),
        ("country", "US", "US", 1, 2),
        ("country", "us", "US", 1, 0),
    ]
    check(
        "conform_retail_labels",
        expected,
        retail_orders=[
            order(1, product_category=label, channel=None) for label in spellings
        ],
        retail_customers=[customer(1, None, country="us"), customer(2, None)],
    )
