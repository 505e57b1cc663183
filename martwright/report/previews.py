"""Previews of orders before and after cleaning."""

from __future__ import annotations

from datetime import UTC

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit, struct

from martwright.models.staging import (
    to_staging_schema,
    violates_cleaning_rules,
    repair_orders,
    with_ride_details,
)
from martwright.schemas import ORDERS, RIDE_DETAILS

PREVIEW_ROWS = 20


def build_cleaning_previews(
    raw_orders: DataFrame, rows: int = PREVIEW_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return raw and staged previews of up to ``rows`` rows, reading only until enough are found.

    The raw preview prioritizes invalid rows, and the staged preview starts with their cleaned
    versions so that the repairs are visible. Every repaired row appears in the staging layer, so
    the full layer does not need to be built.
    """
    orders = with_ride_details(raw_orders)
    raw_rows = orders.filter(violates_cleaning_rules()).take(rows)
    if len(raw_rows) < rows:
        raw_rows += orders.filter(~violates_cleaning_rules()).take(rows - len(raw_rows))
    raw_preview = _rows_to_dataframe(raw_orders, raw_rows)

    repaired_df = unseen_df = to_staging_schema(repair_orders(raw_orders))
    staged_rows = dict.fromkeys(to_staging_schema(repair_orders(raw_preview)).collect())
    while len(staged_rows) < rows:
        batch = unseen_df.take(rows)
        staged_rows |= dict.fromkeys(batch)
        if len(batch) < rows or len(staged_rows) >= rows:
            break
        seen_df = _rows_to_dataframe(repaired_df, list(staged_rows)).select(
            struct("*").alias("seen")
        )
        unseen_df = repaired_df.join(
            broadcast(seen_df), struct(*repaired_df.columns) == seen_df.seen, "anti"
        )
    return raw_preview, _rows_to_dataframe(repaired_df, list(staged_rows)[:rows])


def combine_previews(raw_preview: DataFrame, staged_preview: DataFrame) -> DataFrame:
    """Union both previews with a ``layer`` column; staged order dates become midnight timestamps."""
    raw_df = raw_preview.withColumn("layer", lit("raw"))
    staged_df = staged_preview.withColumns(
        {"layer": lit("staged"), "order_date": col("order_date").cast("timestamp_ntz")}
    )
    combined_df = raw_df.unionByName(staged_df, allowMissingColumns=True)
    return combined_df.select(
        "layer", *ORDERS.names, *RIDE_DETAILS.names, "pickup_date"
    )


def _rows_to_dataframe(template_df: DataFrame, rows: list[Row]) -> DataFrame:
    """Convert collected rows to a DataFrame, using Arrow to avoid starting Python workers."""
    columns = {name: [row[name] for row in rows] for name in template_df.columns}
    for name, dtype in template_df.dtypes:
        if dtype == "timestamp":
            # Collected timestamps use the driver's time zone, which may differ from the session's.
            columns[name] = [
                timestamp and timestamp.astimezone(UTC) for timestamp in columns[name]
            ]
    return template_df.sparkSession.createDataFrame(
        pa.table(columns), template_df.schema
    ).coalesce(1)
