"""Independent DuckDB SQL reference queries used to cross-check this package's jobs.

Input tables must be registered as views with the same names. The first constants define common
table expressions that the other packages' queries reuse.
"""


def sum_sql(value: str) -> str:
    """Return SQL that sums ``value`` as decimal(28, 6) and rounds to cents."""
    return f"round(sum(({value})::decimal(28, 6)), 2)::double"


def mean_sql(value: str, scale: int) -> str:
    """Return SQL for a decimal(28, 6) mean, rounded half away from zero in integer arithmetic."""
    scaled_sum = f"(sum({value}::decimal(28, 6)) * 1000000)::hugeint"
    divisor = f"(nullif(count({value}), 0) * {10 ** (6 - scale)})"
    return f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) / 1e{scale}"


def unrounded_mean_sql(value: str) -> str:
    """Return SQL for the unrounded mean of decimal(28, 6) values, as a double."""
    return f"sum({value}::decimal(28, 6))::double / nullif(count({value}), 0)"


def nan_to_null_sql(*columns: str) -> str:
    """Return select-list expressions that replace NaN with null."""
    return ", ".join(f"if(isnan({name}), null, {name}) as {name}" for name in columns)


REVENUE = f"{sum_sql('net_revenue')} as revenue"
AVG_ORDER_VALUE = f"{mean_sql('net_revenue', 2)} as avg_order_value"
AVG_TRIP_DISTANCE = f"{mean_sql('trip_distance', 3)} as avg_trip_distance"
ORDERS = "count(distinct order_id) as orders"
ACTIVE_CUSTOMERS = "count(distinct customer_id) as active_customers"
ORDER_MONTH = "date_trunc('month', order_date)::date as order_month"

_AMOUNTS = nan_to_null_sql(
    "unit_price", "gross_revenue", "discount_rate", "net_revenue"
)
_REPAIRED_QUANTITY = "if(quantity < 1, 1, quantity) as quantity"
_REPAIRED_REVENUE = (
    "coalesce(net_revenue, gross_revenue * (1 - discount_rate)) as net_revenue"
)

STAGED_RIDES = f"""
raw as (select * replace ({_AMOUNTS}, {nan_to_null_sql("trip_distance")}) from ride_orders),
repaired as (
    select order_id, customer_id, order_date, order_date::date as pickup_date, product_category,
        channel, {_REPAIRED_QUANTITY}, if(trip_distance < 0, null, trip_distance) as trip_distance,
        unit_price, gross_revenue, discount_rate, {_REPAIRED_REVENUE},
        pu_location_id, do_location_id,
        if(raw.quantity < 1, 1, 0) + if(raw.trip_distance < 0, 1, 0)
            + if(raw.net_revenue is null, 1, 0) as repairs
    from raw where order_date is not null
),
staged as (select distinct * exclude (repairs) replace (pickup_date as order_date) from repaired)
"""

UNIQUE_RIDES = f"""{STAGED_RIDES},
unique_orders as (
    select * replace (pickup_date as order_date) from repaired
    qualify row_number() over (
        partition by order_id
        order by repairs, customer_id, pickup_date, product_category, channel, quantity,
            trip_distance, unit_price, gross_revenue, discount_rate, net_revenue,
            pu_location_id, do_location_id
    ) = 1
)
"""

RIDE_FACTS = f"""{STAGED_RIDES},
facts as (select *, {ORDER_MONTH} from staged left join ride_customers using (customer_id))
"""

STAGED_RETAIL = f"""
raw as (select * replace ({_AMOUNTS}) from retail_orders),
repaired as (
    select * replace (order_date::date as order_date, {_REPAIRED_QUANTITY}, {_REPAIRED_REVENUE})
    from raw where order_date is not null
),
staged as (select distinct * exclude (loaded_at) from repaired)
"""

RETAIL_FACTS = f"""{STAGED_RETAIL},
facts as (select *, {ORDER_MONTH} from staged left join retail_customers using (customer_id))
"""

WEATHER = f"""
weather as (
    select pickup_date, {nan_to_null_sql("temp_c_mean", "precip_mm", "snow_mm")} from ride_weather
)
"""

STAGE_ORDERS = f"with {STAGED_RIDES} select * from staged"

STAGE_ORDERS_UNIQUE = f"with {UNIQUE_RIDES} select * from unique_orders"

CUSTOMER_DIMENSION = """
select *,
    row_number() over (partition by feed, customer_id order by signup_date, segment, country) = 1
        as is_primary
from (select 'ride' as feed, * from ride_customers
      union all select 'retail', * from retail_customers)
"""

ORDER_FACTS = f"""
with {RIDE_FACTS}
select order_id, customer_id, order_date, order_month, 0::bigint as pickup_hour, product_category,
    channel, quantity, trip_distance, unit_price, discount_rate, net_revenue,
    pu_location_id, do_location_id, segment, country
from facts
"""

MONTHLY_KPIS = f"""
with {RIDE_FACTS}
select order_month, {ORDERS}, {ACTIVE_CUSTOMERS}, {REVENUE}, {AVG_ORDER_VALUE}, {AVG_TRIP_DISTANCE}
from facts group by order_month order by order_month
"""

CORRECTED_MONTHLY_KPIS = f"""
with {UNIQUE_RIDES}
select {ORDER_MONTH}, count(*) as orders, {ACTIVE_CUSTOMERS},
    {REVENUE}, {AVG_ORDER_VALUE}, {AVG_TRIP_DISTANCE}
from unique_orders group by 1
"""

SEGMENT_PERFORMANCE = f"""
with {RIDE_FACTS}
select channel as payment_channel, pu_location_id::varchar as pickup_zone,
    {REVENUE}, {ORDERS}, {AVG_ORDER_VALUE}, {AVG_TRIP_DISTANCE}
from facts group by 1, 2 order by revenue desc nulls last, payment_channel, pickup_zone
"""

WEATHER_IMPACT = f"""
with {RIDE_FACTS}, {WEATHER}
select order_month, {unrounded_mean_sql("temp_c_mean")} as avg_temp_c,
    {unrounded_mean_sql("precip_mm")} as avg_precip_mm, count(*) as rides,
    {REVENUE}, {AVG_TRIP_DISTANCE}
from facts left join weather using (pickup_date)
where exists (select * from weather)
group by order_month order by order_month
"""

CUSTOMER_SEGMENT_PERFORMANCE = f"""
with {RETAIL_FACTS}
select segment, country, product_category, {REVENUE}, {ORDERS}, {AVG_ORDER_VALUE}
from facts group by 1, 2, 3
"""

_ORDER_DETAIL_COLUMNS = """customer_id, order_date, product_category, channel, quantity,
    unit_price, gross_revenue, discount_rate, net_revenue"""

ORDER_VERSION_HISTORY = f"""
with {STAGED_RETAIL},
per_load as (
    select * from repaired
    qualify row_number() over (partition by order_id, loaded_at order by {_ORDER_DETAIL_COLUMNS}) = 1
),
opened as (
    select * from per_load
    qualify row({_ORDER_DETAIL_COLUMNS}) is distinct from
        lag(row({_ORDER_DETAIL_COLUMNS})) over (partition by order_id order by loaded_at)
)
select order_id, (row_number() over loads)::int as version, loaded_at as valid_from,
    lead(loaded_at) over loads as valid_to, {_ORDER_DETAIL_COLUMNS}
from opened window loads as (partition by order_id order by loaded_at)
"""

MONTH_CLOSE_RESTATEMENTS = f"""
with {STAGED_RETAIL},
closes as (select distinct date_trunc('month', loaded_at)::date as close_month from retail_orders),
latest as (
    select close_month, order_id, {ORDER_MONTH}, coalesce(net_revenue, 0)::decimal(28, 6) as amount
    from closes join repaired on date_trunc('month', loaded_at) <= close_month
    qualify row_number() over (
        partition by close_month, order_id order by loaded_at desc, {_ORDER_DETAIL_COLUMNS}
    ) = 1
),
states as (
    select *, close_month = min(close_month) over (partition by order_id) as fresh from latest
),
months as (
    select distinct closes.close_month, order_month
    from closes join states on states.close_month <= closes.close_month
),
totals as (
    select close_month, order_month, count(order_id) as orders, coalesce(sum(amount), 0) as total,
        count(*) filter (fresh) as new_orders, coalesce(sum(amount) filter (fresh), 0) as new_total
    from months left join states using (close_month, order_month) group by all
)
select close_month, order_month, orders, round(total, 2)::double as revenue, new_orders,
    round(new_total, 2)::double as new_revenue,
    round(total - new_total - lag(total, 1, 0) over (partition by order_month order by close_month),
        2)::double as correction
from totals
"""

CONFORM_RETAIL_LABELS = r"""
with cells as (
    select 'product_category' as column_name, product_category as label from retail_orders
    union all select 'channel', channel from retail_orders
    union all select 'segment', segment from retail_customers
    union all select 'country', country from retail_customers
),
spellings as (
    select column_name, label, count(*) as rows_before,
        regexp_replace(regexp_replace(lower(nfc_normalize(label)), '[ \t\r\n_]+', ' ', 'g'),
            '^ | $', '', 'g') as plain
    from cells where label is not null group by all
),
mapped as (
    select *, if(plain = '', null, first(label) over alike) as standard_label,
        sum(rows_before) over (partition by column_name, plain) as rows_alike
    from spellings
    window alike as (partition by column_name, plain order by rows_before desc, label)
)
select column_name, label, standard_label, rows_before,
    if(label = standard_label, rows_alike, 0)::bigint as rows_after
from mapped
"""
