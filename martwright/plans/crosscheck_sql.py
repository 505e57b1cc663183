"""Independently written DuckDB reference queries for cross-checking this package's jobs."""

from martwright.models.crosscheck_sql import (
    ACTIVE_CUSTOMERS,
    AVG_ORDER_VALUE,
    AVG_TRIP_DISTANCE,
    ORDER_MONTH,
    ORDERS,
    REVENUE,
    RIDE_FACTS,
    STAGED_RETAIL,
    sum_sql,
    unrounded_mean_sql,
)
from martwright.sources.crosscheck_sql import (
    INGEST_WEATHER_DAILY,
    PAYMENT_LABEL,
    READ_TRIP_FILES,
    fill_zero_sql,
)

REFRESH_TRIP_WAREHOUSE = f"""
with trip_orders as materialized (
    select row_number() over () as order_id, coalesce(vendorid, 0) as customer_id,
        tpep_pickup_datetime::date as order_date, {PAYMENT_LABEL} as channel,
        {fill_zero_sql("total_amount")} as net_revenue,
        if(trip_distance < 0, null, {fill_zero_sql("trip_distance")}) as trip_distance
    from ({READ_TRIP_FILES})
),
vendors as (select distinct customer_id, channel as segment from trip_orders),
city as (select * from ({INGEST_WEATHER_DAILY}) where site = 'city')
select {ORDER_MONTH}, {ORDERS}, {ACTIVE_CUSTOMERS}, count(*) as rides,
    {REVENUE}, {AVG_ORDER_VALUE}, {AVG_TRIP_DISTANCE},
    {unrounded_mean_sql("temp_c_mean")} as avg_temp_c,
    {unrounded_mean_sql("precip_mm")} as avg_precip_mm
from trip_orders join vendors using (customer_id) left join city on order_date = pickup_date
where order_date is not null group by 1
"""

REFRESH_RETAIL_WAREHOUSE = f"""
with {STAGED_RETAIL}
select {ORDER_MONTH}, {ORDERS}, {ACTIVE_CUSTOMERS}, {REVENUE}, {AVG_ORDER_VALUE},
    null::double as avg_trip_distance, 'synthetic_fallback' as dataset_key
from staged group by 1
"""

_ROW_COUNT_CTES = f"""{RIDE_FACTS},
sizes as (
    select (select count(*) from ride_customers) as customers,
        (select count(*) from raw) as raw_rows, (select count(*) from staged) as staged_rows,
        (select count(*) from ride_weather) as weather_days, count(*) as fact_rows,
        count(distinct order_month) as months, count(distinct (channel, pu_location_id)) as segments
    from facts
)
"""

BUILD_WAREHOUSE = f"""
with {_ROW_COUNT_CTES}
select table_name, row_count, format('{{:,}}', row_count) as row_count_text
from (
    select weather_days,
        unnest(['raw_customers', 'dim_customers', 'raw_orders', 'stg_orders', 'fct_orders',
            'dim_weather_daily', 'mart_kpis', 'mart_weather_impact', 'mart_segment_performance'])
            as table_name,
        unnest([customers, customers, raw_rows, staged_rows, fact_rows,
            weather_days, months, months, segments]) as row_count
    from sizes
)
where weather_days > 0 or table_name not like '%weather%'
"""

PUBLISH_REPORT = f"""
with {_ROW_COUNT_CTES}
select unnest(['dataset_key', 'monthly_kpis', 'weather_impact', 'segment_performance',
        'raw_orders_sample', 'stg_orders_sample', 'tests', 'row_counts']) as member,
    unnest([1, months, if(weather_days > 0, months, 0), least(segments, 100),
        least(raw_rows, 20), least(staged_rows, 20), 4, 4]) as row_count,
    'nyc_taxi_weather' as dataset_key
from sizes
"""

REPORT_TAKEAWAYS = f"""
with {RIDE_FACTS},
months as (select order_month, {REVENUE} from facts group by order_month),
figures as (
    select (select count(*) from facts) as fact_rows,
        (select count(*) > count(distinct order_id) from raw)::bigint
            + (select count(*) > count(net_revenue) from staged)::bigint as failed_checks,
        if(count(*) < 2, 0,
            (last(revenue order by order_month) - first(revenue order by order_month))
                / greatest(first(revenue order by order_month), 1e-9) * 100) as revenue_change_pct
    from months
)
select *, format('{{:,}}', fact_rows) as fact_rows_text,
    format('{{:.1f}}%', revenue_change_pct) as revenue_change_text,
    'Fact rows in the warehouse: ' || fact_rows_text
        || '. Quality checks with findings: ' || failed_checks
        || '. Revenue in the latest month against the earliest: '
        || coalesce(revenue_change_text, 'not known') || '.' as summary
from figures
"""

REFRESH_CHANGED_MONTHS = f"""
with {STAGED_RETAIL},
arrivals as (
    select * exclude (loaded_at), min(loaded_at) < timestamp '2023-12-01' as in_first_load,
        max(loaded_at) >= timestamp '2023-12-01' as in_second_load
    from repaired group by all
)
select {ORDER_MONTH}, {ORDERS}, {ACTIVE_CUSTOMERS}, {REVENUE}, {AVG_ORDER_VALUE},
    {sum_sql("if(in_first_load, net_revenue, null)")} as revenue_before,
    bool_or(in_second_load) as refreshed
from arrivals group by 1
"""
