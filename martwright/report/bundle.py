"""The report bundle: small dashboard tables, stored separately from the warehouse."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.types import StructType

from martwright.functions.measures import sum_or_zero
from martwright.models.marts import segment_sort_order
from martwright.quality.checks import row_counts
from martwright.report.previews import build_cleaning_previews
from martwright.storage.warehouse import Warehouse, create_empty_table

TOP_SEGMENTS_LIMIT = 100
COUNTED_TABLES = ("raw_customers", "raw_orders", "stg_orders", "fct_orders")
UNKNOWN_DATASET = "unknown"

_WEATHER_IMPACT_DDL = (
    "order_month date, avg_temp_c double, avg_precip_mm double,"
    " rides bigint, revenue double, avg_trip_distance double"
)


@dataclass(frozen=True)
class Report:
    """The tables in a bundle. ``dataset_key`` is a single row identifying the loaded source."""

    dataset_key: DataFrame
    monthly_kpis: DataFrame
    segment_performance: DataFrame
    weather_impact: DataFrame
    raw_orders_sample: DataFrame
    stg_orders_sample: DataFrame
    tests: DataFrame
    row_counts: DataFrame

    def members(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


def top_segments(segments: DataFrame, limit: int = TOP_SEGMENTS_LIMIT) -> DataFrame:
    """Return the top segments by revenue, with a 1-based ``revenue_rank``."""
    # The unpartitioned window runs after the limit, so it sees at most ``limit`` rows.
    rank = row_number().over(Window.orderBy(segment_sort_order()))
    return (
        segments.orderBy(segment_sort_order())
        .limit(limit)
        .select(rank.alias("revenue_rank"), "*")
    )


def assemble_report(tables: Mapping[str, DataFrame], dataset_key: str) -> Report:
    """Build the report from the warehouse tables."""
    raw_preview, staged_preview = build_cleaning_previews(tables["raw_orders"])
    return Report(
        dataset_key=_dataset_tag(raw_preview.sparkSession, dataset_key),
        monthly_kpis=tables["mart_kpis"],
        segment_performance=top_segments(tables["mart_segment_performance"]),
        weather_impact=tables.get(
            "mart_weather_impact", _empty_weather_impact(raw_preview.sparkSession)
        ),
        raw_orders_sample=raw_preview,
        stg_orders_sample=staged_preview,
        tests=tables["quality_checks"],
        row_counts=_count_table_rows(tables),
    )


def publish_report(spark: SparkSession, report: Report, root: str) -> None:
    """Atomically replace the bundle at ``root``; readers never see a mix of old and new tables."""
    with Warehouse(spark, root).change() as transaction:
        transaction.clear()
        transaction.replace_all(report.members())


def load_report(spark: SparkSession, root: str) -> Report:
    """Load the bundle at ``root``. Only ``dataset_key`` and ``weather_impact`` are optional."""
    defaults = {
        "dataset_key": _dataset_tag(spark, UNKNOWN_DATASET),
        "weather_impact": _empty_weather_impact(spark),
    }
    tables = ChainMap(Warehouse(spark, root).snapshot(), defaults)
    missing = [field.name for field in fields(Report) if field.name not in tables]
    if missing:
        raise LookupError(
            f"{root} holds no complete report; it lacks {', '.join(missing)}"
        )
    return Report(*(tables[field.name] for field in fields(Report)))


def _count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows in ``COUNTED_TABLES``, reusing ``segment_totals`` if present to avoid rescans."""
    if "segment_totals" not in tables:
        return row_counts({name: tables[name] for name in COUNTED_TABLES})
    precomputed = tables["segment_totals"].agg(
        sum_or_zero("staged_rows").alias("stg_orders"),
        sum_or_zero("fact_rows").alias("fct_orders"),
    )
    uncounted = {
        name: tables[name] for name in COUNTED_TABLES if name not in precomputed.columns
    }
    return row_counts(uncounted).union(
        precomputed.unpivot([], precomputed.columns, "table_name", "row_count")
    )


def _dataset_tag(spark: SparkSession, dataset_key: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(dataset_key).alias("dataset_key"))


def _empty_weather_impact(spark: SparkSession) -> DataFrame:
    return create_empty_table(spark, StructType.fromDDL(_WEATHER_IMPACT_DDL))
