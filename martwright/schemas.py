"""Explicit schemas for the input tables, so that no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


TRIPS = _build_schema(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    tip_amount=DoubleType(),
    total_amount=DoubleType(),
    source_month=DateType(),
)

# Superset of the columns in current and legacy trip files.
TRIP_HISTORY = _build_schema(*TRIPS, store_and_fwd_flag=StringType())

WEATHER_PAYLOADS = _build_schema(
    site=StringType(), fetched_at=TimestampNTZType(), body=StringType()
)

DAILY_WEATHER = _build_schema(
    pickup_date=DateType(),
    temp_c_mean=DoubleType(),
    precip_mm=DoubleType(),
    snow_mm=DoubleType(),
)

CUSTOMERS = _build_schema(
    customer_id=LongType(),
    signup_date=DateType(),
    segment=StringType(),
    country=StringType(),
)

# Columns common to all order sources.
ORDERS = _build_schema(
    order_id=LongType(),
    customer_id=LongType(),
    order_date=TimestampNTZType(),
    product_category=StringType(),
    channel=StringType(),
    quantity=LongType(),
    unit_price=DoubleType(),
    gross_revenue=DoubleType(),
    discount_rate=DoubleType(),
    net_revenue=DoubleType(),
)

# Columns specific to ride orders.
RIDE_DETAILS = _build_schema(
    trip_distance=DoubleType(), pu_location_id=LongType(), do_location_id=LongType()
)

RIDE_ORDERS = _build_schema(
    *ORDERS, *RIDE_DETAILS, pickup_date=DateType(), loaded_at=TimestampNTZType()
)

# Columns that are optional when a load accepts both ride and retail orders.
OPTIONAL_ORDER_COLUMNS = (*RIDE_DETAILS.names, "pickup_date")

DELIVERED_ORDERS = _build_schema(
    *ORDERS, *RIDE_DETAILS, pickup_date=DateType(), source_month=DateType()
)

RETAIL_ORDERS = _build_schema(*ORDERS, loaded_at=TimestampNTZType())

INPUT_TABLES = {
    "taxi_trips": TRIPS,
    "weather_payloads": WEATHER_PAYLOADS,
    "ride_orders": RIDE_ORDERS,
    "ride_customers": CUSTOMERS,
    "ride_weather": DAILY_WEATHER,
    "retail_orders": RETAIL_ORDERS,
    "retail_customers": CUSTOMERS,
}
