from datetime import date

from martwright.quality import raw_orders, trip_files
from martwright.quality.jobs import quarantine_orders
from martwright.schemas import RETAIL_ORDERS, TRIPS
from martwright.sources.tables import read_table
from martwright.storage.warehouse import Warehouse
from tests.support import collect_multiset, make_dataframe, order, make_trip, values


def test_quarantine_preserves_original_rows(spark, data_sets, tmp_path):
    violations = quarantine_orders(spark, data_sets["awkward"], str(tmp_path))
    quarantined_df = Warehouse(spark, str(tmp_path)).read("quarantined_orders")
    raw_df = read_table(spark, data_sets["awkward"], "ride_orders")
    assert collect_multiset(quarantined_df.drop("broken_rules")) <= collect_multiset(
        raw_df
    )
    assert sum(map(len, values(quarantined_df, "broken_rules"))) == violations.count()


def test_audits_orders_without_distance_column(spark):
    raw_df = make_dataframe(spark, [order(1), order(2, quantity=0)], RETAIL_ORDERS)
    invalid_df = raw_orders.find_invalid_rows(raw_df)
    assert invalid_df.columns == [*raw_df.columns, "broken_rules"]
    assert values(invalid_df, "broken_rules") == [["low_quantity"]]
    assert values(raw_orders.daily_load_quality(raw_df), "negative_distances") == [0]


def test_detects_duplicate_trips_across_many_years_of_files(spark):
    months = [date(2010 + i // 12, i % 12 + 1, 1) for i in range(130)]
    in_every_file = [make_trip(source_month=month) for month in months]
    in_three_files = [
        make_trip(vendorid=2, source_month=months[i]) for i in (63, 64, 64, 129)
    ]
    audit = sorted(
        trip_files.audit_trip_files(
            make_dataframe(spark, in_every_file + in_three_files, TRIPS)
        ).collect()
    )
    assert [row.resent for row in audit] == [
        (n > 0) + (n in (64, 129)) for n in range(130)
    ]
    assert [row.repeated_in_file for row in audit] == [n == 64 for n in range(130)]


def test_charge_matches_at_most_one_refund(spark):
    refund = make_trip(total_amount=-12.0, source_month=date(2023, 2, 1))
    trips = make_dataframe(
        spark, [make_trip(), refund, refund, make_trip(total_amount=-5.0)], TRIPS
    )
    assert trip_files.audit_refunds(trips).collect() == [
        (date(2023, 1, 1), 3, 29.0, 2, 17.0)
    ]


def test_profile_counts_distinct_large_ids_without_precision_loss(spark):
    trips = make_dataframe(
        spark, [make_trip(vendorid=2**60), make_trip(vendorid=2**60 + 1)], TRIPS
    )
    assert values(
        trip_files.profile_columns(trips, ["vendorid"]), "distinct_values"
    ) == [2]
