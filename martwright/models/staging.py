"""Staging layer: repair known data quality issues in raw orders and remove duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, lit, when

from martwright.functions.cleaning import clamp_min, nan_to_null, null_below
from martwright.functions.dates import calendar_date
from martwright.functions.pricing import apply_discount
from martwright.operators.dedup import ascending_nulls_last, keep_first_per_key
from martwright.schemas import RIDE_DETAILS

STAGED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "pickup_date",
    "product_category",
    "channel",
    "quantity",
    "trip_distance",
    "unit_price",
    "gross_revenue",
    "discount_rate",
    "net_revenue",
    "pu_location_id",
    "do_location_id",
)

# Repaired rows are duplicates if they match on these columns. The pickup date is derived from the
# order date, so it is added after the shuffle instead of being carried through it.
COMPARED_COLUMNS = tuple(name for name in STAGED_COLUMNS if name != "pickup_date")

MIN_QUANTITY = 1
MIN_DISTANCE = 0


def cleaning_rules() -> dict[str, Column]:
    """Return violation predicates by rule name. A null quantity or distance is not a violation."""
    return {
        "null_order_date": isnull("order_date"),
        "null_net_revenue": nan_to_null("net_revenue").isNull(),
        "negative_distance": col("trip_distance") < MIN_DISTANCE,
        "low_quantity": col("quantity") < MIN_QUANTITY,
    }


def violates_cleaning_rules() -> Column:
    """Return a non-null boolean column that is true when a row violates any cleaning rule."""
    return greatest(*cleaning_rules().values())


def repairs() -> dict[str, Column]:
    """Return the repair expressions for normalized orders, keyed by column name.

    Missing net revenue is imputed from gross revenue and discount rate. Revenue is not recomputed
    when quantity is repaired, and refunds keep their negative amounts.
    """
    return {
        "quantity": clamp_min("quantity", MIN_QUANTITY),
        "trip_distance": null_below("trip_distance", MIN_DISTANCE),
        "net_revenue": coalesce(
            "net_revenue", apply_discount("gross_revenue", "discount_rate")
        ),
    }


def with_ride_details(raw: DataFrame) -> DataFrame:
    """Add any missing distance and zone columns as typed nulls."""
    missing = [field for field in RIDE_DETAILS if field.name not in raw.columns]
    return raw.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def normalize_orders(raw: DataFrame) -> DataFrame:
    """Normalize orders from any source by adding missing ride columns and replacing NaN with null."""
    double_cols = [name for name, dtype in raw.dtypes if dtype == "double"]
    return with_ride_details(
        raw.withColumns({name: nan_to_null(name) for name in double_cols})
    )


def repair_orders(raw: DataFrame, keep_time: bool = False) -> DataFrame:
    """Drop rows with a null ``order_date`` and repair the rest. Stateless, so safe for streaming.

    ``order_date`` is truncated to a date unless ``keep_time`` is set. Extra columns pass through.
    """
    order_date = col("order_date") if keep_time else calendar_date("order_date")
    filtered = normalize_orders(raw).filter(isnotnull("order_date"))
    return filtered.withColumns({**repairs(), "order_date": order_date})


def get_compared_columns(raw: DataFrame) -> list[str]:
    """Return the ``COMPARED_COLUMNS`` present in ``raw``, to avoid shuffling all-null columns."""
    return [name for name in COMPARED_COLUMNS if name in raw.columns]


def to_staging_schema(repaired: DataFrame, *extra_columns: str) -> DataFrame:
    """Project repaired rows onto the staging schema, recomputing ``pickup_date``."""
    enriched = with_ride_details(repaired).withColumn(
        "pickup_date", calendar_date("order_date")
    )
    return enriched.select(*STAGED_COLUMNS, *extra_columns)


def stage_orders(
    raw: DataFrame, keep_time: bool = False, unique_ids: bool = False
) -> DataFrame:
    """Repair orders and drop exact duplicates. Conflicting rows for the same order are all kept.

    Set ``unique_ids`` if order ids are guaranteed unique, to skip deduplication and its shuffle.
    """
    repaired = repair_orders(raw, keep_time).select(get_compared_columns(raw))
    return to_staging_schema(repaired if unique_ids else repaired.distinct())


def stage_unique_orders(raw: DataFrame) -> DataFrame:
    """Repair orders and deduplicate by ``order_id``, keeping the row with the fewest ``repairs``.

    Ties are broken by sorting the repaired values, so the result is independent of row order.
    """
    violation_count = sum(
        when(violated, 1).otherwise(0) for violated in cleaning_rules().values()
    )
    repaired = repair_orders(
        with_ride_details(raw).withColumn("repairs", violation_count)
    )
    detail_cols = [name for name in COMPARED_COLUMNS if name != "order_id"]
    deduped = keep_first_per_key(
        repaired, "order_id", ascending_nulls_last(["repairs", *detail_cols])
    )
    return to_staging_schema(deduped, "repairs")
