"""Independently written DuckDB reference queries for cross-checking this package's jobs."""

from martwright.models.crosscheck_sql import (
    ORDERS,
    REVENUE,
    RIDE_FACTS,
    STAGED_RETAIL,
    STAGED_RIDES,
    WEATHER,
    sum_sql,
)

QUALITY_REPORT = f"""
with {STAGED_RIDES},
surplus as (select count(*) - count(distinct order_id) as n from raw),
checks (test, value, before_cleaning) as (
    select 'raw_order_duplicates', n, n from surplus
    union all select 'staging_null_net_revenue',
        (select count(*) from staged where net_revenue is null),
        (select count(*) from raw where net_revenue is null)
    union all select 'negative_distance_after_cleaning',
        (select count(*) from staged where trip_distance < 0),
        (select count(*) from raw where trip_distance < 0)
    union all select 'null_order_date_after_cleaning',
        (select count(*) from staged where order_date is null),
        (select count(*) from raw where order_date is null)
)
select *, value > 0 as failed from checks
"""

QUARANTINE_ORDERS = f"""
with {STAGED_RIDES},
breaches as (
    select *, 'null_order_date' as broken_rule from raw where order_date is null
    union all select *, 'null_net_revenue' from raw where net_revenue is null
    union all select *, 'negative_distance' from raw where trip_distance < 0
    union all select *, 'low_quantity' from raw where quantity < 1
)
select order_id, loaded_at, broken_rule, case
    when order_date is null then 'dropped'
    when broken_rule = 'null_net_revenue' and gross_revenue + discount_rate is null
        then 'unrepaired'
    else 'repaired' end as outcome
from breaches
"""

AUDIT_ORDER_REVENUE = f"""
with {STAGED_RETAIL},
recomputed as (
    select order_id, quantity, unit_price, discount_rate, gross_revenue,
        round_even(quantity * unit_price * 100, 0) / 100 as expected_gross, net_revenue,
        round_even(expected_gross * (1 - discount_rate) * 100, 0) / 100 as expected_net
    from raw
)
select * from recomputed
where coalesce(
        abs(gross_revenue - expected_gross) > 0.005, gross_revenue is distinct from expected_gross)
    or coalesce(abs(net_revenue - expected_net) > 0.005, net_revenue is distinct from expected_net)
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(distinct [{name}]) > 1, '{name}', null)"
    for name in (
        "channel customer_id discount_rate do_location_id gross_revenue net_revenue order_date"
        " product_category pu_location_id quantity trip_distance unit_price"
    ).split()
)

DUPLICATE_ORDER_AUDIT = f"""
with {STAGED_RIDES}
select order_id, count(*) as raw_rows,
    (select count(*) from staged where staged.order_id = raw.order_id) as staged_rows,
    min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at,
    concat_ws(',', {_DIFFERING_COLUMNS}) as differing_columns
from raw group by order_id having count(*) > 1
"""

DAILY_LOAD_QUALITY = f"""
with {STAGED_RIDES},
loads as (
    select *, loaded_at::date - order_date::date as delay,
        row_number() over (partition by order_id order by loaded_at) = 1 as is_first
    from raw
)
select loaded_at::date as load_date, count(*) as raw_rows,
    count(*) filter (is_first) as new_orders, count(*) filter (not is_first) as duplicate_rows,
    count(*) - count(order_date) as null_dates, count(*) - count(net_revenue) as null_revenue,
    count(*) filter (trip_distance < 0) as negative_distances,
    count(*) filter (delay > 1) as late_rows, max(delay)::int as max_delay_days
from loads group by 1
"""

_STAGE_MEASURES = f"""
count(*) as row_count, {ORDERS}, count(*) - count(net_revenue) as null_revenue_rows, {REVENUE}
"""

LAYER_RECONCILIATION = f"""
with {RIDE_FACTS}
select *, row_count - lag(row_count) over (order by step) as row_change
from (
    select 1 as step, 'raw' as stage, {_STAGE_MEASURES} from raw
    union all select 2, 'dated', {_STAGE_MEASURES} from raw where order_date is not null
    union all select 3, 'repaired', {_STAGE_MEASURES} from repaired
    union all select 4, 'staged', {_STAGE_MEASURES} from staged
    union all select 5, 'facts', {_STAGE_MEASURES} from facts
)
"""

JOIN_FANOUT_AUDIT = f"""
with {RIDE_FACTS},
tagged as (
    select customer_id, 'staged' as layer, net_revenue from staged
    union all select customer_id, 'fact', net_revenue from facts
    union all select customer_id, 'dimension', null from ride_customers
)
select customer_id, count(*) filter (layer = 'dimension') as dimension_rows,
    count(*) filter (layer = 'staged') as staged_rows,
    count(*) filter (layer = 'fact') as fact_rows,
    {sum_sql("if(layer = 'staged', net_revenue, null)")} as staged_revenue,
    {sum_sql("if(layer = 'fact', net_revenue, null)")} as fact_revenue,
    case when dimension_rows = 0 then 'orphan' when staged_rows = 0 then 'unused'
        when dimension_rows > 1 then 'fans_out' else 'ok' end as status
from tagged group by customer_id
"""

ORPHAN_ORDERS = f"""
with {STAGED_RETAIL}
select order_id, staged.customer_id, order_date, signup_date, net_revenue, case
    when staged.customer_id is null then 'no_customer_id'
    when listed.customer_id is null then 'unknown_customer'
    when order_date < signup_date then 'before_signup' end as problem
from staged left join retail_customers listed on staged.customer_id = listed.customer_id
where problem is not null
"""

TRIP_FILE_AUDIT = """
with trips as (
    select *, date_trunc('month', tpep_pickup_datetime) as pickup_month,
        min(source_month) over (
            partition by vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                trip_distance, pulocationid, dolocationid, payment_type, fare_amount, tip_amount,
                total_amount
        ) as first_file
    from (select *, count(*) as copies from taxi_trips group by all)
)
select source_month, sum(copies)::bigint as trips,
    sum(if(pickup_month is null, copies, 0))::bigint as undated,
    sum(if(pickup_month < date_trunc('month', source_month), copies, 0))::bigint as before_month,
    sum(if(pickup_month > source_month, copies, 0))::bigint as after_month,
    sum(copies - 1)::bigint as repeated_in_file,
    count(*) filter (first_file < source_month) as resent,
    sum(if(total_amount < 0, copies, 0))::bigint as negative_totals,
    sum(if(trip_distance < 0, copies, 0))::bigint as negative_distances
from trips group by source_month
"""

_UNPIVOTED_TRIPS = " union all ".join(
    f"select source_month, '{name}' as column_name,"
    f" if(isnan({name}), null, {name}::double) as value from taxi_trips"
    for name in (
        "vendorid passenger_count trip_distance pulocationid dolocationid payment_type"
        " fare_amount total_amount"
    ).split()
)

PROFILE_TRIP_COLUMNS = f"""
select source_month, column_name, count(*) - count(value) as missing, count(value) as present,
    count(distinct value) as distinct_values, count(*) filter (value = 0) as zeros,
    count(*) filter (value < 0) as negatives, min(value) as min_value, max(value) as max_value,
    median(value) as median_value
from ({_UNPIVOTED_TRIPS}) group by 1, 2
"""

ORDER_ARRIVAL_DELAYS = """
with orders as (
    select greatest(loaded_at::date - order_date::date, 0)::int as delay_days
    from ride_orders where order_date is not null
    qualify row_number() over (partition by order_id order by loaded_at, order_date desc) = 1
)
select delay_days, count(*) as orders, max(share) as arrived_share
from (select *, cume_dist() over (order by delay_days) as share from orders) group by 1
"""

WEATHER_COVERAGE_AUDIT = f"""
with {RIDE_FACTS}, {WEATHER}
select order_month, count(distinct order_date) as ride_days, count(*) as rides,
    count(distinct order_date) filter (temp_c_mean is null) as days_without_temp,
    count(*) - count(temp_c_mean) as rides_without_temp,
    count(distinct order_date) filter (precip_mm is null) as days_without_precip,
    count(*) - count(precip_mm) as rides_without_precip
from facts left join weather using (pickup_date) group by 1
"""

REFUND_AUDIT = f"""
with numbered as (
    select tpep_pickup_datetime, total_amount,
        [vendorid, epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime),
            pulocationid, dolocationid]::varchar as ride,
        row_number() over (partition by ride, total_amount) as copy
    from taxi_trips where isfinite(total_amount)
),
paired as (
    select refund.tpep_pickup_datetime, -refund.total_amount as amount, charge.copy is null as alone
    from numbered refund left join numbered charge
        on charge.ride = refund.ride and charge.copy = refund.copy
        and charge.total_amount = -refund.total_amount
    where refund.total_amount < 0
)
select date_trunc('month', tpep_pickup_datetime)::date as pickup_month, count(*) as refunds,
    {sum_sql("amount")} as refunded, count(*) filter (alone) as unmatched_refunds,
    {sum_sql("if(alone, amount, 0)")} as unmatched_amount
from paired group by 1
"""
