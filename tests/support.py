"""Helpers to build small tables and to compare results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.storage.files import Location

NAN = float("nan")

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}


def order(order_id, when="2023-01-05 08:30", **changes):
    """Build a valid raw order. The table helpers ignore fields that are not in the schema."""
    timestamp = datetime.fromisoformat(when) if when else None
    return {
        "order_id": order_id,
        "customer_id": 1,
        "order_date": timestamp,
        "product_category": "Taxi Ride",
        "channel": "card",
        "quantity": 1,
        "unit_price": 10.0,
        "gross_revenue": 10.0,
        "discount_rate": 0.0,
        "net_revenue": 12.0,
        "trip_distance": 2.0,
        "pu_location_id": 132,
        "do_location_id": 1,
        "pickup_date": timestamp and timestamp.date(),
        "loaded_at": datetime(2023, 3, 1),
        **changes,
    }


def make_trip(when="2023-01-05 08:30", **changes):
    """Build a valid trip record."""
    timestamp = datetime.fromisoformat(when) if when else None
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": timestamp,
        "tpep_dropoff_datetime": timestamp,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "pulocationid": 132,
        "dolocationid": 48,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "source_month": date(2023, 1, 1),
        **changes,
    }


def customer(customer_id, segment="card", **changes):
    return {
        "customer_id": customer_id,
        "signup_date": date(2020, 1, 1),
        "segment": segment,
        "country": "US",
        **changes,
    }


def make_weather_day(day, temp_c_mean=10.0, precip_mm=0.0, snow_mm=0.0):
    return {
        "pickup_date": date.fromisoformat(str(day)),
        "temp_c_mean": temp_c_mean,
        "precip_mm": precip_mm,
        "snow_mm": snow_mm,
    }


def make_arrow_table(rows, schema):
    arrow_schema = schema if isinstance(schema, pa.Schema) else to_arrow_schema(schema)
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from dictionaries, using Arrow to avoid Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema, **options):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path, **options)
    return str(path)


def collect_multiset(df_or_rows):
    """Return the rows as a multiset in which NaN values compare equal."""
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_before_commit():
    """Inject and expect a failure at the first commit, with rows written but not yet published."""
    with _fail_at_commit(publish=False):
        yield


@contextmanager
def stopped_after_commit():
    """Inject and expect a failure immediately after the first commit is published."""
    with _fail_at_commit(publish=True):
        yield


@contextmanager
def _fail_at_commit(publish):
    original_rename = Location.rename

    def failing_rename(source, target):
        if publish:
            original_rename(source, target)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Location, "rename", failing_rename)
        yield


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"create view {path.stem} as select * from read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result, sql, data_dir):
    """Assert that the schema and rows match the query, ignoring row order and float rounding."""
    connection = connect_duckdb(data_dir)
    expected_schema = [row[:2] for row in connection.sql(f"describe {sql}").fetchall()]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
    ] == expected_schema
    assert_rows_close(result.collect(), connection.sql(sql).fetchall())


def assert_rows_close(actual, expected, tolerance=1e-12):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        matches = [
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{tuple(actual_row)} is not {tuple(expected_row)}"


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def _sort_key(row):
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]
