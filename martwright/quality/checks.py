"""Data quality checks and row counts recorded by every build. Failures never block a build."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, inline, lit, struct

from martwright.models.staging import cleaning_rules, with_ride_details
from martwright.operators.distinct_counts import distinct_count

DUPLICATES_CHECK = "raw_order_duplicates"

# Maps each staging check to the cleaning rule whose remaining violations it counts.
STAGING_CHECKS = {
    "staging_null_net_revenue": "null_net_revenue",
    "negative_distance_after_cleaning": "negative_distance",
    "null_order_date_after_cleaning": "null_order_date",
}


def count_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Count rows beyond the first per key as ``surplus``. All rows with a null key are counted."""
    counts = distinct_count(df, [], key, "keys", with_row_count=True)
    return counts.select((col("row_count") - col("keys")).alias("surplus"))


def build_quality_report(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per check with its ``value``, ``before_cleaning`` count and ``failed`` flag.

    Each column is scanned once for all checks. Checks that always pass when staging is correct
    still run, since their purpose is to catch staging bugs.
    """
    rules = cleaning_rules()
    violation_counts = {name: count_if(rules[name]) for name in STAGING_CHECKS.values()}

    def count_violations(layer: str) -> list[Column]:
        return [
            count.alias(f"{layer}_{name}") for name, count in violation_counts.items()
        ]

    def build_check_result(
        check_name: str, value_column: str, before_column: str
    ) -> Column:
        counts = F.max(value_column).alias("value"), F.max(before_column).alias(
            "before_cleaning"
        )
        return struct(lit(check_name).alias("test"), *counts)

    raw_violations = with_ride_details(raw).agg(*count_violations("raw"))
    # Each aggregation yields one row with its own columns; max() collapses them into a single row.
    raw_counts = raw_violations.unionByName(
        count_duplicate_rows(raw, "order_id"), allowMissingColumns=True
    )
    all_counts = raw_counts.unionByName(
        staged.agg(*count_violations("staged")), allowMissingColumns=True
    )
    checks = array(
        build_check_result(DUPLICATES_CHECK, "surplus", "surplus"),
        *(
            build_check_result(check_name, f"staged_{rule}", f"raw_{rule}")
            for check_name, rule in STAGING_CHECKS.items()
        ),
    )
    report = all_counts.agg(checks.alias("checks")).select(inline("checks"))
    return report.withColumn("failed", col("value") > 0)


def merge_quality_reports(
    existing_report: DataFrame, new_report: DataFrame
) -> DataFrame:
    """Sum two ``build_quality_report`` results, which must cover disjoint sets of order ids."""
    count_columns = ("value", "before_cleaning")
    joined = new_report.join(broadcast(existing_report), "test")
    report = joined.select(
        "test",
        *(
            (existing_report[name] + new_report[name]).alias(name)
            for name in count_columns
        ),
    )
    return report.withColumn("failed", col("value") > 0)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    counts = (
        table.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
