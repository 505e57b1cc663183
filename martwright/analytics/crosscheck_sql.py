"""Independently written DuckDB SQL reference queries for validating the analytics jobs."""

from martwright.models.crosscheck_sql import (
    ACTIVE_CUSTOMERS,
    AVG_ORDER_VALUE,
    AVG_TRIP_DISTANCE,
    ORDER_MONTH,
    ORDERS,
    RETAIL_FACTS,
    REVENUE,
    STAGED_RETAIL,
    STAGED_RIDES,
    WEATHER,
    sum_sql,
)

HOURLY_DEMAND = f"""
with {STAGED_RIDES}
select pu_location_id, isodow(order_date)::int as weekday, hour(order_date) as pickup_hour,
    {ORDERS}, {REVENUE}, {AVG_ORDER_VALUE}
from (select distinct * exclude (repairs) from repaired) group by 1, 2, 3
"""

ROUTE_PERFORMANCE = f"""
with {STAGED_RIDES},
routes as (
    select pu_location_id, do_location_id, {ORDERS}, {REVENUE}, {AVG_ORDER_VALUE},
        {AVG_TRIP_DISTANCE}
    from staged group by 1, 2
)
select *, (row_number() over (
    partition by pu_location_id order by revenue desc nulls last, do_location_id
))::int as route_rank
from routes
"""

SEGMENT_REVENUE_CHANGE = f"""
with {STAGED_RIDES},
months as (select channel, pu_location_id, {ORDER_MONTH}, {REVENUE} from staged group by 1, 2, 3)
select channel, pu_location_id, count(*) as month_count,
    min(order_month) as first_month, max(order_month) as last_month,
    first(revenue order by order_month) as first_revenue,
    last(revenue order by order_month) as last_revenue,
    if(month_count = 1, 0, (last_revenue - first_revenue) / greatest(first_revenue, 1e-9) * 100)
        as change_pct
from months group by 1, 2
"""

ZONE_CONCENTRATION = f"""
with {STAGED_RIDES},
sums as (select {ORDER_MONTH}, pu_location_id, {REVENUE} from staged group by 1, 2),
shares as (
    select *, revenue / sum(revenue) over (partition by order_month) as share,
        row_number() over (partition by order_month order by revenue desc, pu_location_id) as place
    from sums where revenue > 0
)
select order_month, count(*) as zones, {sum_sql("revenue")} as revenue,
    max(pu_location_id) filter (place = 1) as top_zone,
    sum(share) filter (place <= 10) as top10_share, sum(share * share) as concentration
from shares group by order_month
"""

DAILY_WEATHER_DEMAND = f"""
with {STAGED_RIDES}, {WEATHER}
select pickup_date, temp_c_mean, precip_mm, snow_mm, count(order_id) as rides,
    {REVENUE}, {AVG_TRIP_DISTANCE}
from staged full join weather using (pickup_date) group by 1, 2, 3, 4
"""

ZONE_WEATHER_SENSITIVITY = f"""
with {STAGED_RIDES}, {WEATHER},
zones as (
    select pu_location_id, count(*) filter (precip_mm >= 1) as wet_rides,
        count(*) filter (precip_mm < 1) as dry_rides
    from staged left join weather using (pickup_date) group by 1
),
rates as (
    select *,
        wet_rides / (select nullif(count(*), 0) from weather where precip_mm >= 1)
            as rides_per_wet_day,
        dry_rides / (select nullif(count(*), 0) from weather where precip_mm < 1)
            as rides_per_dry_day
    from zones
)
select *, rides_per_wet_day / nullif(rides_per_dry_day, 0) as wet_lift from rates
"""

CHANNEL_MIX_TREND = f"""
with {STAGED_RETAIL},
mix as (select {ORDER_MONTH}, channel, {REVENUE} from staged group by 1, 2),
totals as (select order_month, {sum_sql("revenue")} as total from mix group by 1)
select mix.*, mix.revenue / nullif(total, 0) as revenue_share, earlier.revenue as previous_revenue,
    (mix.revenue - earlier.revenue) / greatest(earlier.revenue, 1e-9) * 100 as change_pct
from mix join totals using (order_month)
left join mix earlier on earlier.channel is not distinct from mix.channel
    and earlier.order_month + interval 1 month = mix.order_month
"""

CUSTOMER_CONCENTRATION = f"""
with {STAGED_RETAIL},
accounts as (select customer_id, {ORDERS}, {REVENUE} from staged group by 1)
select *, row_number() over ranking as revenue_rank,
    (sum(revenue::decimal(28, 2)) over ranking)::double
        / (sum(revenue::decimal(28, 2)) over ())::double as cumulative_share
from accounts where customer_id is not null and revenue > 0
window ranking as (order by revenue desc, customer_id)
"""

KPI_SUBTOTALS = f"""
with {RETAIL_FACTS}
select grouping(order_month, segment, channel)::int as totalled, order_month, segment, channel,
    {ORDERS}, {ACTIVE_CUSTOMERS}, {REVENUE}, {AVG_ORDER_VALUE}
from facts group by cube (order_month, segment, channel) having count(*) > 0
"""

ROLLING_KPIS = f"""
with {STAGED_RETAIL}
select last_day as order_date, {ORDERS}, {ACTIVE_CUSTOMERS}, {REVENUE}
from (select distinct order_date as last_day from staged)
join staged on staged.order_date between last_day - 29 and last_day
group by last_day
"""

SIGNUP_COHORT_ACTIVITY = f"""
with {STAGED_RETAIL},
cohorts as (
    select customer_id, date_trunc('month', signup_date)::date as signup_month,
        count(*) over (partition by date_trunc('month', signup_date)) as cohort_size
    from retail_customers where signup_date is not null
)
select signup_month, order_month,
    datediff('month', signup_month, order_month)::int as months_since_signup, cohort_size,
    {ACTIVE_CUSTOMERS}, {ORDERS}, active_customers / cohort_size as active_share, {REVENUE}
from (select *, {ORDER_MONTH} from staged) join cohorts using (customer_id) group by 1, 2, 3, 4
"""

_DISCOUNT = "gross_revenue::decimal(28, 6) - net_revenue::decimal(28, 6)"

DISCOUNT_PERFORMANCE = f"""
with {STAGED_RETAIL}
select product_category, discount_rate, {ORDERS}, sum(quantity)::bigint as units,
    {sum_sql("gross_revenue")} as gross_revenue, {sum_sql("net_revenue")} as net_revenue,
    {sum_sql(f"if(net_revenue < 0, null, {_DISCOUNT})")} as discount_cost
from staged group by 1, 2
"""

EXACT_ACTIVE_CUSTOMERS = f"""
select grain, date_trunc(grain, order_date)::date as period_start, {ORDERS}, {ACTIVE_CUSTOMERS}
from (select *, unnest(['day', 'month', 'year']) as grain from retail_orders)
where order_date is not null group by 1, 2
"""
