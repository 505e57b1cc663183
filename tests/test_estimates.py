import math
from collections import defaultdict

import pytest

from martwright.analytics import jobs
from martwright.analytics.crosscheck_sql import EXACT_ACTIVE_CUSTOMERS
from martwright.analytics.estimates import QUANTILES
from martwright.models.views import staged_rides
from martwright.sources.tables import read_table
from tests.support import connect_duckdb


@pytest.mark.parametrize("data_set", ["sf0.1", "awkward"])
def test_sketches_estimate_distinct_counts_within_five_percent(
    spark, data_sets, data_set
):
    exact = connect_duckdb(data_sets[data_set]).sql(EXACT_ACTIVE_CUSTOMERS).fetchall()
    estimated = jobs.approx_active_customers(spark, data_sets[data_set]).collect()
    assert {row[:2]: row[2:] for row in estimated} == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


@pytest.mark.parametrize("data_set", ["sf0.1", "awkward"])
def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_sets, as_on_a_cluster, data_set
):
    staged_df = staged_rides(spark, data_sets[data_set]).select(
        "order_date", "channel", "net_revenue"
    )
    groups = defaultdict(list)
    for day, channel, revenue in staged_df.dropna().collect():
        groups[day.replace(day=1), channel].append(revenue)

    result = jobs.approx_order_value_quantiles(spark, data_sets[data_set]).collect()
    assert {row[:2]: row.value_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        amounts = groups[row[:2]]
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(a < row[name] for a in amounts)
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                sum(a <= row[name] for a in amounts)
                >= (quantile - 0.002) * len(amounts) - 1
            )


@pytest.mark.parametrize("data_set", ["sf0.01", "awkward"])
def test_sampled_estimates_are_within_sampling_error(spark, data_sets, data_set):
    trips = read_table(spark, data_sets[data_set], "taxi_trips").fillna(
        0, ["total_amount"]
    )
    amounts_by_month = defaultdict(list)
    for month, amount in trips.select("source_month", "total_amount").collect():
        amounts_by_month[month].append(amount)
    sample_size = math.ceil(trips.count() / 10)
    scale_factor = trips.count() / sample_size

    def compute_error_bound(amounts):
        standard_error = math.sqrt(scale_factor * sum(amount**2 for amount in amounts))
        return 5 * standard_error + 3 * scale_factor * max(map(abs, amounts))

    result = jobs.sampled_kpi_estimates(spark, data_sets[data_set]).collect()
    assert {row.source_month: row.sample_size for row in result} == dict.fromkeys(
        amounts_by_month, sample_size
    )
    assert sum(row.sampled_rides for row in result) == sample_size
    for row in result:
        amounts = amounts_by_month[row.source_month]
        assert abs(row.estimated_revenue - sum(amounts)) <= compute_error_bound(amounts)
        assert abs(row.estimated_rides - len(amounts)) <= compute_error_bound(
            [1] * len(amounts)
        )
