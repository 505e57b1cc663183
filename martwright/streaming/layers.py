"""Streams that append to the staging and fact tables. See ``start_updates`` for ``interval``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.models.staging import (
    to_staging_schema,
    get_compared_columns,
    repair_orders,
)
from martwright.models.star import order_facts
from martwright.storage.scratch import temporary_tables
from martwright.storage.warehouse import Transaction, Warehouse, create_empty_table
from martwright.streaming.batches import customers_of, deduplicate_stream, start_updates


def stage_order_stream(raw_orders: DataFrame) -> DataFrame:
    """Clean and deduplicate the order stream, dropping duplicates however late they arrive."""
    repaired = repair_orders(raw_orders).select(get_compared_columns(raw_orders))
    return to_staging_schema(deduplicate_stream(repaired))


def start_staging(
    raw_orders: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming orders and append them to ``stg_orders``."""
    staged = stage_order_stream(raw_orders)
    warehouse.create("stg_orders", staged.schema)

    def append_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append("stg_orders", batch)
        txn.compact("stg_orders")

    return start_updates(staged, warehouse, "stg_orders", append_batch, interval)


def start_order_facts(
    raw_orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming orders, enrich them with customer attributes and append to ``fct_orders``.

    The join runs per micro-batch, so large dimensions and skewed customer keys are handled the
    same way as in a batch job.
    """
    staged = stage_order_stream(raw_orders)
    with temporary_tables():
        empty_facts = order_facts(
            create_empty_table(warehouse.spark, staged.schema), customers.limit(0)
        )
    warehouse.create("fct_orders", empty_facts.schema)

    def append_batch(txn: Transaction, batch: DataFrame) -> None:
        with customers_of(batch, "customer_id", customers) as batch_customers:
            txn.append("fct_orders", order_facts(batch, batch_customers))
        txn.compact("fct_orders")

    return start_updates(staged, warehouse, "fct_orders", append_batch, interval)
