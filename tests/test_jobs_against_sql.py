"""Check every job with an exact result against the reference SQL query of the same name."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from martwright.cli import find_jobs
from tests.awkward_data import write_edge_case_tables, write_tables
from tests.support import assert_matches_sql

JOBS = find_jobs()


def get_reference_sql(job_name):
    module = JOBS[job_name].__module__.replace(".jobs", ".crosscheck_sql")
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]

# Jobs whose plan changes when a dimension is too large to broadcast or a sort spans many partitions.
SIZE_DEPENDENT_JOBS = [
    "conform_retail_labels",
    "customer_concentration",
    "duplicate_order_audit",
    "kpi_subtotals",
    "number_trips",
    "order_facts",
    "orphan_orders",
    "profile_trip_columns",
    "signup_cohort_activity",
    "weather_impact",
]

WEATHER_JOBS = [
    "build_warehouse",
    "daily_weather_demand",
    "kpi_series",
    "publish_report",
    "weather_impact",
    "zone_weather_sensitivity",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_sets):
    """Run all selected comparisons concurrently; running serially would leave most cores idle."""

    def compare(name, data_set):
        data_dir = data_sets[data_set]
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(compare, *case) for case in cases}


@pytest.mark.parametrize("data_set", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name, data_set):
    comparisons[name, data_set].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_reference_sql_with_cluster_config(
    spark, data_sets, as_on_a_cluster, name
):
    data_dir = data_sets["awkward"]
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", WEATHER_JOBS)
def test_job_matches_reference_sql_with_empty_weather_table(spark, tmp_path, name):
    data_dir = str(write_tables(write_edge_case_tables(tmp_path), ride_weather=[]))
    assert_matches_sql(JOBS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(EXACT_JOBS)))
def test_job_without_reference_sql_handles_empty_tables(spark, data_sets, name):
    expected_row_counts = {"ingest_sampled_trips": 1, "refresh_demo_warehouse": 1}
    assert len(
        JOBS[name](spark, data_sets["empty"]).collect()
    ) == expected_row_counts.get(name, 0)
