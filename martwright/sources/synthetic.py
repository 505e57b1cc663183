"""Generate synthetic retail data at any scale, for use when no real source is available."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.draws import (
    uniform_day,
    uniform_integer,
    uniform_real,
    unit_draw,
    weighted_choice,
)
from martwright.functions.pricing import gross_amount, net_amount, round_to_cents
from martwright.operators.faults import Duplicates, Overwrite, inject_faults
from martwright.operators.numbering import NumberedRows, generate_id_range
from martwright.operators.sampling import DEFAULT_SEED
from martwright.schemas import ORDERS

# Default row counts for the synthetic tables.
DEFAULT_CUSTOMERS = 5_000
DEFAULT_ORDERS = 30_000

# Value ranges and distributions for customer attributes.
SIGNUP_DATE_RANGE = (date(2022, 1, 1), date(2023, 12, 31))
SEGMENT_SHARES = {"consumer": 0.72, "small_business": 0.22, "enterprise": 0.06}
COUNTRY_SHARES = {
    "US": 0.58,
    "Canada": 0.14,
    "UK": 0.12,
    "Germany": 0.08,
    "France": 0.08,
}

# Value ranges and distributions for order attributes.
ORDER_DATE_RANGE = (date(2023, 1, 1), date(2023, 12, 31))
CATEGORY_SHARES = {
    "Accessories": 0.28,
    "Software": 0.21,
    "Hardware": 0.33,
    "Services": 0.18,
}
CHANNEL_SHARES = {"web": 0.62, "mobile": 0.25, "sales_rep": 0.13}
QUANTITY_RANGE = (1, 5)
UNIT_PRICE_RANGE = (12, 850)
DISCOUNT_SHARES = {0.0: 0.62, 0.05: 0.18, 0.10: 0.14, 0.15: 0.06}

# Row counts and seeds for the injected faults that exercise retail order cleaning.
RETAIL_DUPLICATES = Duplicates(rows=120, seed=42)
RETAIL_OVERWRITES = (
    Overwrite("net_revenue", None, rows=85, seed=7, flag="revenue_blanked"),
    Overwrite("quantity", -1, rows=40, seed=9, flag="quantity_broken"),
)


def generate_customers(
    spark: SparkSession, customers: int = DEFAULT_CUSTOMERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with IDs starting at 1 and independently sampled attributes."""
    draw = partial(unit_draw, "id", seed)
    return generate_id_range(spark, customers).select(
        col("id").alias("customer_id"),
        uniform_day(draw("signup_date"), *SIGNUP_DATE_RANGE).alias("signup_date"),
        weighted_choice(draw("segment"), SEGMENT_SHARES).alias("segment"),
        weighted_choice(draw("country"), COUNTRY_SHARES).alias("country"),
    )


def generate_orders(
    spark: SparkSession,
    orders: int = DEFAULT_ORDERS,
    customers: int = DEFAULT_CUSTOMERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate orders with IDs from 1, customer IDs in ``[1, customers]`` and consistent amounts."""
    if orders > 0 and customers < 1:
        raise ValueError("orders need at least one customer")
    draw = partial(unit_draw, "id", seed)
    base_orders = generate_id_range(spark, orders).select(
        col("id").alias("order_id"),
        uniform_integer(draw("customer_id"), 1, customers).alias("customer_id"),
        uniform_day(draw("order_date"), *ORDER_DATE_RANGE)
        .cast("timestamp_ntz")
        .alias("order_date"),
        weighted_choice(draw("product_category"), CATEGORY_SHARES).alias(
            "product_category"
        ),
        weighted_choice(draw("channel"), CHANNEL_SHARES).alias("channel"),
        uniform_integer(draw("quantity"), *QUANTITY_RANGE).alias("quantity"),
        round_to_cents(uniform_real(draw("unit_price"), *UNIT_PRICE_RANGE)).alias(
            "unit_price"
        ),
        weighted_choice(draw("discount_rate"), DISCOUNT_SHARES).alias("discount_rate"),
    )
    return (
        base_orders.withColumn("gross_revenue", gross_amount("quantity", "unit_price"))
        .withColumn("net_revenue", net_amount("gross_revenue", "discount_rate"))
        .select(ORDERS.names)
    )


def add_retail_faults(orders: DataFrame | NumberedRows) -> DataFrame:
    """Inject duplicate orders, null revenues and negative quantities, and flag each fault."""
    return inject_faults(orders, RETAIL_DUPLICATES, RETAIL_OVERWRITES)
