"""Headline metrics and summary text for the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, format_string, lit

from martwright.functions.measures import first_to_last_change, sum_or_zero
from martwright.functions.text import format_count, format_percent

_SUMMARY_TEMPLATE = (
    "Fact rows in the warehouse: %s. Quality checks with findings: %s."
    " Revenue in the latest month against the earliest: %s."
)


def build_takeaways(
    row_counts: DataFrame, checks: DataFrame, monthly_kpis: DataFrame
) -> DataFrame:
    """Return one row with the fact row count, failed check count and change in monthly revenue.

    The change compares the earliest and latest months present, so one order with a bad timestamp
    can set the baseline. Filter ``monthly_kpis`` to the period of interest to avoid that.
    """
    fact_count = row_counts.filter(col("table_name") == "fct_orders").agg(
        sum_or_zero("row_count")
    )
    failure_count = checks.agg(count_if(col("value") > 0))
    revenue_change = first_to_last_change("revenue", "order_month")
    metrics = monthly_kpis.agg(revenue_change.alias("revenue_change_pct")).select(
        fact_count.scalar().alias("fact_rows"),
        failure_count.scalar().alias("failed_checks"),
        "*",
    )
    formatted = metrics.withColumns(
        {
            "fact_rows_text": format_count("fact_rows"),
            "revenue_change_text": format_percent("revenue_change_pct"),
        }
    )
    change_text = coalesce("revenue_change_text", lit("not known"))
    summary = format_string(
        _SUMMARY_TEMPLATE, "fact_rows_text", "failed_checks", change_text
    )
    return formatted.withColumn("summary", summary)
