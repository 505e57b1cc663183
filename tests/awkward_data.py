"""Small synthetic input tables that are far dirtier than any real feed.

Every column is sampled from a short list of edge-case values, so ties, nulls, NaN, zero sums and
conflicting duplicates are common. In each large table, one repeated row makes up about a third.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from martwright.schemas import INPUT_TABLES
from tests.support import (
    NAN,
    customer,
    order,
    make_trip,
    make_weather_day,
    write_parquet,
)

LEGACY_TRIPS = pa.schema(
    {
        "vendorid": pa.int64(),
        "dolocationid": pa.int64(),
        "pulocationid": pa.int64(),
        "tpep_pickup_datetime": pa.string(),
        "tpep_dropoff_datetime": pa.string(),
        "store_and_fwd_flag": pa.string(),
        "passenger_count": pa.int64(),
        "payment_type": pa.float64(),
        "trip_distance": pa.float64(),
        "total_amount": pa.float64(),
        "fare_amount": pa.float64(),
        "source_month": pa.date32(),
    }
)

SCHEMAS = {**INPUT_TABLES, "legacy_trips": LEGACY_TRIPS}

# Month boundaries, a leap day, the daylight saving gap and overlap, and outlier years.
_TIMESTAMPS = [None] + [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2023-01-01 00:00",
        "2023-01-30 08:00",
        "2023-01-31 09:00",
        "2023-01-31 23:59:59.999999",
        "2023-02-01 00:00",
        "2023-03-12 02:30",
        "2023-11-01 00:00",
        "2023-11-05 01:30",
        "2024-02-29 12:00",
        "2098-06-15 18:45",
    )
]
_LOAD_TIMESTAMPS = [datetime(2023, month, 1) for month in (1, 2, 6, 11, 12)] + [
    datetime(2024, 1, 9, 23)
]
_AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    0.005,
    -0.005,
    1.005,
    2.675,
    12.5,
    -12.5,
    0.3333333,
    987654.32,
]
_DISTANCES = [None, NAN, -1.0, 0.0, 0.0005, 0.7, 1.1, 2.5, 3.0, 41297.51]
_LABELS = ["card", "Card", " card", "cash", "", "é", "é", "Ａ", "\U0001f695"]
_ZONES = [-1, 1, 2, 9, 10, 48, 132, 200, 201, 202, 203, 204, 265, 2**40]

_ORDER_VALUES = {
    "customer_id": [0, 1, 2, 3, 9, -7],
    "order_date": _TIMESTAMPS,
    "product_category": _LABELS[3:],
    "channel": _LABELS,
    "quantity": [None, -1, 0, 1, 1, 2, 5],
    "unit_price": _AMOUNTS,
    "gross_revenue": _AMOUNTS,
    "discount_rate": [None, NAN, 0.0, -0.0, 0.05, 0.25, 1.0],
    "net_revenue": _AMOUNTS,
    "trip_distance": _DISTANCES,
    "pu_location_id": _ZONES,
    "do_location_id": _ZONES[:4],
    "pickup_date": [None, date(2023, 1, 2)],
    "loaded_at": _LOAD_TIMESTAMPS,
}
_RETAIL_VALUES = {
    **_ORDER_VALUES,
    "customer_id": [None, -(2**62), -1, *range(1, 24), 64, 65, 2**62],
    "product_category": [None, "x" * 3000, *_LABELS[3:7]],
    "channel": [None, *_LABELS[:4]],
}
_TRIP_VALUES = {
    "vendorid": [None, 0, 1, 2, 7],
    "tpep_pickup_datetime": _TIMESTAMPS,
    "tpep_dropoff_datetime": _TIMESTAMPS[:3],
    "passenger_count": [None, NAN, 0.0, 1.0, 6.0],
    "trip_distance": _DISTANCES,
    "pulocationid": [None, *_ZONES[:7]],
    "dolocationid": [None, *_ZONES[2:]],
    "payment_type": [None, 0, 1, 2, 5],
    "fare_amount": _AMOUNTS,
    "tip_amount": _AMOUNTS,
    "total_amount": _AMOUNTS,
    "source_month": [date(2023, month, 1) for month in (1, 2, 6, 11, 12)],
}
_TIMESTAMP_STRINGS = [
    None,
    "",
    "N/A",
    "2022-11-31 08:15:00",
    "2022-12-04 24:00:00",
    "2022-12-04",
    "2022-12-04T08:15:00",
    "2022-12-4 8:15:00",
    " 2022-12-04 08:15:00",
    "2022-12-04 08:15:00\n",
    "2022-12-04 08:15:00.5",
    *["2022-12-04 08:15:00", "2022-03-13 02:30:00", "2023-01-31 10:00:00"] * 3,
]
_LEGACY_VALUES = {
    **_TRIP_VALUES,
    "tpep_pickup_datetime": _TIMESTAMP_STRINGS,
    "tpep_dropoff_datetime": _TIMESTAMP_STRINGS,
    "store_and_fwd_flag": [None, "Y", "N"],
    "passenger_count": [None, 0, 3],
    "payment_type": [None, NAN, float("inf"), 1e30, -1.9, 1.0, 1.9, 2.0, 2.5],
    "source_month": [date(2022, 11, 1), date(2022, 12, 1)],
}


def make_daily_field(**overrides):
    """Build the ``daily`` field of a valid two-day response, with optional overrides."""
    return {
        "time": ["2023-01-31", "2023-01-01"],
        "temperature_2m_mean": [-1.5, None],
        "precipitation_sum": [0, 12.25],
        "snowfall_sum": [None, 1e-3],
        **overrides,
    }


def make_weather_response(**overrides):
    return json.dumps({"latitude": 1.5, "daily": make_daily_field(**overrides)})


# Synthetic responses, most of them deliberately malformed, each with its expected status.
WEATHER_BODIES = {
    "city": (make_weather_response(), "ok"),
    "wrapped": (json.dumps({"daily": [make_daily_field()]}, indent=2) + "\n", "ok"),
    "extra members": (make_weather_response(wind=["calm"], Time=7), "ok"),
    "a member twice": (make_weather_response(x=1, y=2).replace('"y"', '"x"'), "ok"),
    "wrapped, twice": (
        json.dumps({"daily": [make_daily_field(x=1, y=2)]}).replace('"y"', '"x"'),
        "ok",
    ),
    "all null": (make_weather_response(snowfall_sum=[None, None]), "ok"),
    "no days": (json.dumps({"daily": dict.fromkeys(make_daily_field(), [])}), "ok"),
    "null": (None, "unreadable"),
    "blank": ("", "unreadable"),
    "json null": ("null", "unreadable"),
    "html": ("<html>busy</html>", "unreadable"),
    "cut off": (make_weather_response()[:-1], "unreadable"),
    "trailing text": (make_weather_response() + " ok", "unreadable"),
    "two documents": (
        make_weather_response() + "," + make_weather_response(),
        "unreadable",
    ),
    "closing bracket": (make_weather_response() + ',{"daily":1}]', "unreadable"),
    "single quotes": (make_weather_response().replace('"', "'"), "unreadable"),
    "top-level array": (f"[{make_weather_response()}]", "unreadable"),
    "error reply": ('{"error": true}', "no_daily"),
    "upper case": (make_weather_response().replace("daily", "Daily"), "no_daily"),
    "daily is null": ('{"daily": null}', "no_daily"),
    "daily is text": (
        json.dumps({"daily": json.dumps(make_daily_field())}),
        "no_daily",
    ),
    "two dailies": (json.dumps({"daily": [make_daily_field()] * 2}), "no_daily"),
    "nested twice": (json.dumps({"daily": [[make_daily_field()]]}), "no_daily"),
    "empty wrapper": ('{"daily": []}', "no_daily"),
    "empty daily": ('{"daily": {}}', "bad_array"),
    "renamed array": (
        make_weather_response().replace("snowfall_sum", "Snowfall_sum"),
        "bad_array",
    ),
    "scalar measure": (make_weather_response(snowfall_sum=0), "bad_array"),
    "null array": (make_weather_response(time=None), "bad_array"),
    "time is text": (
        make_weather_response(time='["2023-01-01", "2023-01-02"]'),
        "bad_array",
    ),
    "quoted number": (make_weather_response(snowfall_sum=[1, "2"]), "bad_array"),
    "boolean": (make_weather_response(snowfall_sum=[True, False]), "bad_array"),
    "nested number": (make_weather_response(snowfall_sum=[[1], [2]]), "bad_array"),
    "short array": (make_weather_response(precipitation_sum=[1]), "unequal_lengths"),
    "short and bad": (make_weather_response(time=["soon"]), "unequal_lengths"),
    "repeated day": (make_weather_response(time=["2023-01-01"] * 2), "bad_date"),
    "null day": (make_weather_response(time=["2023-01-01", None]), "bad_date"),
    "impossible day": (
        make_weather_response(time=["2023-01-01", "2023-02-29"]),
        "bad_date",
    ),
    "short day": (make_weather_response(time=["2023-01-01", "2023-1-2"]), "bad_date"),
    "day with time": (
        make_weather_response(time=["2023-01-01", "2023-01-02T00:00"]),
        "bad_date",
    ),
    "numeric day": (make_weather_response(time=["2023-01-01", 20230102]), "bad_date"),
}


def make_weather_payload(site, body):
    return {"site": site, "fetched_at": datetime(2024, 1, 1), "body": body}


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return data_dir


def write_empty_tables(data_dir):
    return write_tables(data_dir, **dict.fromkeys(SCHEMAS, []))


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    order_ids = [-(2**63), -65, -1, *range(250), 2**63 - 1]
    days = {timestamp.date() for timestamp in _TIMESTAMPS[2:-2]}
    days |= {date(2023, 10, 15) + timedelta(offset) for offset in range(25)}
    readings = [None, NAN, 0.0, 0.0, 0.99, 1.0, 2.5, 7.125, 19.0]
    return write_tables(
        data_dir,
        taxi_trips=_rows(rng, _TRIP_VALUES, 300) + [make_trip()] * 300,
        legacy_trips=_rows(rng, _LEGACY_VALUES, 100),
        weather_payloads=[
            make_weather_payload(site, body)
            for site, (body, _) in WEATHER_BODIES.items()
        ],
        ride_orders=_rows(rng, {"order_id": order_ids, **_ORDER_VALUES}, 300)
        + [order(7)] * 300,
        ride_customers=[
            customer(vendor_id, segment)
            for vendor_id, num_segments in {0: 3, 1: 2, 2: 1, -7: 5, 50: 2}.items()
            for segment in rng.sample(_LABELS, num_segments)
        ],
        ride_weather=[
            make_weather_day(day, *rng.choices(readings, k=3)) for day in sorted(days)
        ],
        retail_orders=(
            _rows(rng, {"order_id": order_ids, **_RETAIL_VALUES}, 300)
            + [order(7)] * 300
        ),
        retail_customers=[
            customer(
                customer_id,
                rng.choice([None, *_LABELS[:3]]),
                country=rng.choice([None, "US", "Österreich"]),
                signup_date=rng.choice([None, date(2022, 5, 9), date(2023, 1, 31)]),
            )
            for customer_id in [-1, *range(3, 30), 2**62]
        ],
    )


def _rows(rng, column_values, count):
    """Generate ``count`` random rows plus as many duplicates that differ in at most one column."""
    rows = [
        {name: rng.choice(pool) for name, pool in column_values.items()}
        for _ in range(count)
    ]
    for _ in range(count):
        changed_column = rng.choice([*column_values, *list(column_values)[-1:] * 5])
        rows.append(
            {
                **rng.choice(rows),
                changed_column: rng.choice(column_values[changed_column]),
            }
        )
    rng.shuffle(rows)
    return rows
