"""Independent DuckDB SQL reference implementations used to test this package's jobs."""

from martwright.models.crosscheck_sql import (
    CUSTOMER_SEGMENT_PERFORMANCE,
    RIDE_FACTS,
    SEGMENT_PERFORMANCE,
    WEATHER,
    sum_sql,
    unrounded_mean_sql,
)

TOP_SEGMENTS = f"""
select (row_number() over (order by revenue desc nulls last, payment_channel, pickup_zone))::int
    as revenue_rank, *
from ({SEGMENT_PERFORMANCE}) order by revenue_rank limit 100
"""

KPI_SERIES = f"""
with {RIDE_FACTS}, {WEATHER},
months as (
    select order_month,
        [count(distinct order_id), count(distinct customer_id), {sum_sql("net_revenue")},
            {unrounded_mean_sql("precip_mm")}] as figures
    from facts left join weather using (pickup_date) group by order_month
)
select order_month, unnest(['orders', 'active_customers', 'revenue', 'avg_precip_mm']) as metric,
    unnest(figures) as value
from months
"""

_INNER_NODE_AGGREGATES = f"""
{sum_sql("revenue")}, sum(revenue * avg_order_value) / nullif({sum_sql("revenue")}, 0)
"""

ZONE_REVENUE_HIERARCHY = f"""
with leaves as ({SEGMENT_PERFORMANCE})
select 2 as depth, payment_channel, pickup_zone, revenue, avg_order_value from leaves
union all select 1, payment_channel, null, {_INNER_NODE_AGGREGATES} from leaves group by payment_channel
"""

CUSTOMER_REVENUE_HIERARCHY = f"""
with leaves as ({CUSTOMER_SEGMENT_PERFORMANCE})
select 3 as depth, segment, country, product_category, revenue, avg_order_value from leaves
union all select 2, segment, country, null, {_INNER_NODE_AGGREGATES} from leaves group by segment, country
union all select 1, segment, null, null, {_INNER_NODE_AGGREGATES} from leaves group by segment
"""
