"""Independent DuckDB SQL reference implementations used to test this package's jobs."""

from martwright.models.crosscheck_sql import nan_to_null_sql


def _parse_timestamp_sql(column_name: str) -> str:
    parsed = f"try_strptime({column_name}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column_name}, {parsed}, null) as {column_name}"


def fill_zero_sql(column_name: str) -> str:
    """Return SQL that replaces null and NaN with 0 in a double column."""
    return f"if(not isnan({column_name}), {column_name}, 0)"


PAYMENT_LABEL = (
    "case payment_type when 1 then 'card' when 2 then 'cash' else 'other' end"
)

READ_TRIP_FILES = f"""
select * replace (
    {nan_to_null_sql("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")}
)
from (
    select * from taxi_trips
    union all by name
    select * replace (
        {_parse_timestamp_sql("tpep_pickup_datetime")}, {_parse_timestamp_sql("tpep_dropoff_datetime")},
        try_cast(trunc(payment_type) as bigint) as payment_type
    )
    from legacy_trips
)
"""

TRIP_ORDERS_WITHOUT_IDS = f"""
select coalesce(vendorid, 0) as customer_id, tpep_pickup_datetime as order_date,
    'Taxi Ride' as product_category, {PAYMENT_LABEL} as channel, 1::bigint as quantity,
    {fill_zero_sql("fare_amount")} as unit_price, {fill_zero_sql("fare_amount")} as gross_revenue,
    0::double as discount_rate, {fill_zero_sql("total_amount")} as net_revenue,
    {fill_zero_sql("trip_distance")} as trip_distance, coalesce(pulocationid, -1) as pu_location_id,
    coalesce(dolocationid, -1) as do_location_id, tpep_pickup_datetime::date as pickup_date
from taxi_trips
"""

INGEST_TRIP_CUSTOMERS = f"""
select distinct coalesce(vendorid, 0) as customer_id, date '2020-01-01' as signup_date,
    {PAYMENT_LABEL} as segment, 'US' as country
from taxi_trips
"""

NUMBER_TRIPS = """
select row_number() over (
    order by tpep_pickup_datetime, vendorid, tpep_dropoff_datetime, passenger_count, trip_distance,
        pulocationid, dolocationid, payment_type, fare_amount, tip_amount, total_amount,
        source_month
) as order_id, *
from taxi_trips
"""

VALIDATED_PAYLOADS = """
documents as (select site, if(json_valid(body), body, 'null')::json as doc from weather_payloads),
members as (
    select site, json_type(doc) = 'OBJECT' as readable,
        if(json_array_length(doc, '$.daily') = 1,
            json_extract(doc, '$.daily[0]'), json_extract(doc, '$.daily')) as daily
    from documents
),
arrays as (
    select *,
        json_extract_string(daily, '$.time[*]') as days,
        json_extract(daily, '$.temperature_2m_mean[*]') as temperature,
        json_extract(daily, '$.precipitation_sum[*]') as precipitation,
        json_extract(daily, '$.snowfall_sum[*]') as snowfall,
        list_transform(
            temperature || precipitation || snowfall, lambda v: coalesce(json_type(v), 'NULL')
        ) as kinds
    from members
),
judged as (
    select *, case
        when not readable then 'unreadable'
        when json_type(daily) is distinct from 'OBJECT' then 'no_daily'
        when list_count(list_filter(
                json_type(daily, ['$.time', '$.temperature_2m_mean', '$.precipitation_sum',
                    '$.snowfall_sum']), lambda kind: kind = 'ARRAY')) < 4
            or not list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], kinds) then 'bad_array'
        when len(temperature) <> len(days) or len(precipitation) <> len(days)
            or len(snowfall) <> len(days) then 'unequal_lengths'
        when list_unique(list_filter(
                days, lambda d: strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d
            )) <> len(days) then 'bad_date'
        else 'ok' end as status
    from arrays
),
usable as materialized (select * from judged where status = 'ok')
"""

VALIDATE_WEATHER_PAYLOADS = f"""
with {VALIDATED_PAYLOADS}
select site, judged.status, len(usable.days) as day_count,
    list_min(usable.days)::date as first_day, list_max(usable.days)::date as last_day,
    len(list_filter(usable.kinds, lambda kind: kind = 'NULL')) as missing_values
from judged left join usable using (site)
"""

INGEST_WEATHER_DAILY = f"""
with {VALIDATED_PAYLOADS}
select site, unnest(days)::date as pickup_date, unnest(temperature)::double as temp_c_mean,
    unnest(precipitation)::double as precip_mm, unnest(snowfall)::double as snow_mm
from usable
"""
