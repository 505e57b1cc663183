"""Data quality audits of the monthly trip files. Run before ingestion defaults mask bad values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    shiftright,
    struct,
)

from martwright.functions.cleaning import finite_or_null, nan_to_null
from martwright.functions.dates import month_start
from martwright.functions.measures import rounded_sum, sum_or_zero
from martwright.operators.medians import exact_medians
from martwright.storage.scratch import materialize

PROFILED_COLUMNS = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "total_amount",
)

# Key columns that match a refund to the trip it reverses.
_RIDE_KEY_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def audit_trip_files(trips: DataFrame) -> DataFrame:
    """Count undated, out-of-month, duplicate, resent and negative records per file.

    Rows are duplicates if they match on every column except ``source_month``. A trip counts as
    resent in every file after the first one that contains it.
    """
    pickup_month = month_start("tpep_pickup_datetime")
    file_month = month_start("source_month")
    file_counts = trips.groupBy("source_month").agg(
        count("*").alias("trips"),
        count_if(pickup_month.isNull()).alias("undated"),
        count_if(pickup_month < file_month).alias("before_month"),
        count_if(pickup_month > file_month).alias("after_month"),
        count_if(col("total_amount") < 0).alias("negative_totals"),
        count_if(col("trip_distance") < 0).alias("negative_distances"),
    )
    return file_counts.join(_count_distinct_trips(trips), "source_month").select(
        "source_month",
        "trips",
        "undated",
        "before_month",
        "after_month",
        (col("trips") - col("distinct")).alias("repeated_in_file"),
        "resent",
        "negative_totals",
        "negative_distances",
    )


def audit_refunds(trips: DataFrame) -> DataFrame:
    """Return the count and amount of all refunds and of unmatched refunds per pickup month.

    A refund repeats its trip with a negative total, possibly in a later file, and a charge can be
    reversed only once. Matching compares charge and refund counts per trip; rows are not paired.
    """
    total = finite_or_null("total_amount")
    refund_counts = (
        trips.filter(total != 0)
        .groupBy(*_RIDE_KEY_COLUMNS, F.abs(total).alias("amount"))
        .agg(count_if(total > 0).alias("charges"), count_if(total < 0).alias("refunds"))
        .filter(col("refunds") > 0)
        .withColumn("unmatched", greatest(col("refunds") - col("charges"), lit(0)))
    )
    return refund_counts.groupBy(
        month_start("tpep_pickup_datetime").alias("pickup_month")
    ).agg(
        F.sum("refunds").alias("refunds"),
        rounded_sum("refunds * amount").alias("refunded"),
        F.sum("unmatched").alias("unmatched_refunds"),
        rounded_sum("unmatched * amount").alias("unmatched_amount"),
    )


def profile_columns(
    trips: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per file: missing, distinct, zero and negative counts, range, median.

    All statistics are exact and are derived from value counts computed in a single scan.
    """
    dtypes = dict(trips.dtypes)
    keys = ["source_month", "column_name"]
    # Keep bigint IDs alongside the double cast, where precision loss could merge distinct values.
    value_structs = [
        struct(
            nan_to_null(col(name).cast("double")).alias("value"),
            (col(name) if dtypes[name] == "bigint" else lit(0).cast("long")).alias(
                "whole"
            ),
        ).alias(name)
        for name in columns
    ]
    unpivoted = trips.select("source_month", *value_structs).unpivot(
        keys[0], columns, keys[1], "cell"
    )
    value_counts = (
        unpivoted.groupBy(*keys, "cell.value", "cell.whole").count().drop("whole")
    )
    histogram = materialize(value_counts, "value-counts")

    summary = histogram.groupBy(keys).agg(
        _count_rows_where("value is null").alias("missing"),
        _count_rows_where("value is not null").alias("present"),
        count("value").alias("distinct_values"),
        _count_rows_where("value = 0").alias("zeros"),
        _count_rows_where("value < 0").alias("negatives"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = exact_medians(histogram, keys, "value", "count")
    return summary.join(
        medians.withColumnRenamed("median", "median_value"), keys, "left"
    )


def _count_distinct_trips(trips: DataFrame) -> DataFrame:
    """Count ``distinct`` and ``resent`` trips per file, shuffling the trips only once.

    The files containing a trip are tracked in a bitmask, one bit per monthly file, which Spark
    merges much faster than sets. Trips are counted per bitmask before the bitmasks are decoded.
    """
    months = sorted(row[0] for row in trips.select("source_month").distinct().collect())
    file_months = lit(months).cast("array<date>")
    bitmask_words = [
        bit_or(expr(f"if(file div 64 = {word_index}, 1L << int(file % 64), 0)"))
        for word_index in range(len(months) // 64 + 1)
    ]
    bitmask_counts = (
        trips.withColumn("file", array_position(file_months, col("source_month")) - 1)
        .groupBy([name for name in trips.columns if name != "source_month"])
        .agg(array(*bitmask_words).alias("words"))
        .groupBy("words")
        .count()
    )
    decoded_months = F.filter(
        file_months, lambda _, i: bit_get(get("words", shiftright(i, 6)), i % 64) == 1
    )
    return (
        bitmask_counts.select(
            "count", posexplode(decoded_months).alias("earlier_files", "source_month")
        )
        .groupBy("source_month")
        .agg(
            F.sum("count").alias("distinct"),
            _count_rows_where("earlier_files > 0").alias("resent"),
        )
    )


def _count_rows_where(condition: str) -> Column:
    return sum_or_zero(f"if({condition}, count, 0)")
