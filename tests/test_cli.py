import pytest

from martwright.cli import find_jobs, main
from martwright.schemas import CUSTOMERS, RETAIL_ORDERS, TRIPS
from martwright.storage.warehouse import Warehouse
from tests.awkward_data import make_weather_response
from tests.support import customer, order, make_trip, values, write_parquet


@pytest.fixture
def martwright(spark, tmp_path, capsys):
    """Run a CLI command against the test warehouse and return its stdout."""

    def run(*args):
        main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    return run


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_refresh_report_and_sql_end_to_end(spark, martwright, tmp_path):
    trips = [make_trip("2023-01-31"), make_trip("2023-02-01", total_amount=15.0)]
    trips_path = write_parquet(tmp_path / "trips.parquet", trips, TRIPS)
    (tmp_path / "weather.json").write_text(make_weather_response())
    martwright("refresh", "--trips", trips_path, "--weather", tmp_path / "weather.json")

    output = martwright("report")
    assert "25.0%" in output and "nyc_taxi_weather" in output
    martwright(
        "sql",
        "select avg_temp_c from mart_weather_impact",
        "--output",
        tmp_path / "out",
    )
    assert set(values(spark.read.parquet(str(tmp_path / "out")), "avg_temp_c")) == {
        -1.5,
        None,
    }


def test_failed_load_falls_back_only_with_fallback_option(
    martwright, warehouse, tmp_path
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        martwright("refresh", "--trips", tmp_path / "missing")
    martwright(
        "refresh",
        "--trips",
        tmp_path / "missing",
        "--fallback",
        "generated",
        "--faults",
    )
    assert warehouse.read("raw_orders").count() == 30_120
    assert warehouse.read("raw_customers").count() == 5_000


def test_incremental_commands(martwright, warehouse, tmp_path):
    orders_path = write_parquet(
        tmp_path / "orders.parquet", [order(1), order(1)], RETAIL_ORDERS
    )
    write_parquet(tmp_path / "landing" / "2023-01.parquet", [make_trip()], TRIPS)
    assert "2023-01.parquet" in martwright(
        "load-trips", "--landing", tmp_path / "landing"
    )
    martwright("upsert", "--orders", orders_path)
    martwright("refresh-months", "--orders", orders_path)
    tables = warehouse.snapshot()
    assert {name: tables.read(name).count() for name in tables} == dict.fromkeys(
        ["raw_orders", "raw_customers", "current_orders", "stg_orders", "mart_kpis"], 1
    )


def test_superseded_command_lists_replaced_table_paths(spark, martwright, warehouse):
    warehouse.replace("t", spark.range(1))
    old_paths = warehouse.snapshot().folders("t")
    warehouse.replace("t", spark.range(2))
    assert martwright("superseded").splitlines()[1:] == old_paths


def test_stream_command(martwright, warehouse, tmp_path):
    write_parquet(
        tmp_path / "landing" / "0.parquet", [order(1), order(2)], RETAIL_ORDERS
    )
    customers_path = write_parquet(
        tmp_path / "customers.parquet", [customer(1)], CUSTOMERS
    )
    with pytest.raises(SystemExit, match="--customers"):
        martwright("stream", "mart_kpis", "--landing", tmp_path / "landing")
    martwright(
        "stream",
        "mart_kpis",
        "--landing",
        tmp_path / "landing",
        "--customers",
        customers_path,
    )
    assert values(warehouse.read("mart_kpis"), "revenue") == [24.0]


def test_job_writes_table_to_specified_warehouse(martwright, warehouse, data_sets):
    assert "2023-06-01" in martwright(
        "run", "monthly_kpis", "--data", data_sets["sf0.001"]
    )
    assert list(warehouse.snapshot()) == ["mart_kpis"]
    with pytest.raises(SystemExit, match="--output"):
        martwright("run", "rolling_kpis", "--data", data_sets["sf0.001"])


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_jobs())
    assert all(len(line.split()) > 5 for line in lines)
