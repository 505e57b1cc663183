"""Test physical plan properties that query results on small inputs cannot reveal."""

import re

import pytest

from martwright.cli import find_jobs
from martwright.models.marts import monthly_kpis
from martwright.models.views import ride_facts
from martwright.operators.sampling import row_keys
from martwright.sources.tables import read_table
from tests.support import get_executed_plan

JOBS = find_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "channel_mix_trend",
        "kpi_series",
        "kpi_subtotals",
        "rolling_kpis",
        "zone_concentration",
    ],
)
def test_job_reusing_staged_rows_scans_orders_once(spark, data_sets, name):
    plan = get_executed_plan(JOBS[name](spark, data_sets["sf0.001"]))
    assert len(re.findall(r"FileScan parquet \[order_id", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_zone_concentration_uses_partial_window_group_limit(spark, data_sets):
    plan = get_executed_plan(JOBS["zone_concentration"](spark, data_sets["sf0.001"]))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_top_segments_avoids_global_sort(spark, data_sets):
    plan = get_executed_plan(JOBS["top_segments"](spark, data_sets["sf0.001"]))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_weather_payload_is_parsed_once_without_shuffle(spark, data_sets):
    plan = get_executed_plan(
        JOBS["validate_weather_payloads"](spark, data_sets["sf0.001"])
    )
    # The two extra calls are coalesce fallbacks, used only if the first parse finds no daily field.
    assert plan.count("from_json") == 3 and "Exchange" not in plan
    assert re.search(r"coalesce\(.*from_json.*from_json", plan)


def test_monthly_kpis_do_not_expand_fact_rows(spark, data_sets):
    assert "Expand" not in get_executed_plan(
        monthly_kpis(ride_facts(spark, data_sets["sf0.001"]))
    )


def test_row_keys_shuffles_only_hashes(spark, data_sets):
    plan = get_executed_plan(
        row_keys(read_table(spark, data_sets["sf0.001"], "taxi_trips"))
    )
    exchanges = re.findall(r"Exchange hashpartitioning.*\n.*", plan)
    assert exchanges and not any("fare_amount" in exchange for exchange in exchanges)


@pytest.mark.parametrize("name", ["sample_trips", "inject_order_faults"])
def test_only_sampled_rows_are_shuffled(spark, data_sets, name):
    result_df = JOBS[name](spark, data_sets["sf0.01"])
    result_df.collect()
    plan = result_df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    assert row_counts and max(map(float, row_counts)) <= 1_000
