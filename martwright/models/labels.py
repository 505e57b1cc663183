"""Standardize labels that differ only in case, spacing or Unicode normalization form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, isnull, struct, when

from martwright.operators.joins import join_dimension
from martwright.storage.scratch import materialize

ORDER_LABELS = ("product_category", "channel")
CUSTOMER_LABELS = ("segment", "country")


def count_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``rows``) for each ``column_name`` and raw, non-null ``label``."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "label").filter(
        isnotnull("label")
    )
    return unpivoted.groupBy("column_name", "label").agg(count("*").alias("rows"))


def build_label_mapping(label_counts: DataFrame) -> DataFrame:
    """Add ``standard_label``, the most frequent variant of each normalized label.

    Ties are broken by sort order. Labels containing only whitespace and underscores map to null.
    """
    normalized = materialize(
        label_counts.withColumn("plain", _normalize_label("label")), "spellings"
    )
    most_frequent = F.min(struct(-col("rows"), "label"))["label"].alias(
        "standard_label"
    )
    canonical = (
        normalized.filter(col("plain") != "")
        .groupBy("column_name", "plain")
        .agg(most_frequent)
    )
    return join_dimension(normalized, canonical, ["column_name", "plain"]).drop("plain")


def conform_labels(
    rows: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Replace labels with their canonical form. Labels missing from ``mapping`` are unchanged."""
    conformed = rows
    for name in columns:
        col_mapping = mapping.filter(col("column_name") == name)
        lookup = col_mapping.select(
            col("label").alias(name), struct("standard_label").alias("_entry")
        )
        label = when(isnull("_entry"), col(name)).otherwise(
            col("_entry.standard_label")
        )
        joined = join_dimension(conformed, lookup, name, key_profile=rows)
        conformed = joined.withColumn(name, label).select(rows.columns)
    return conformed


def _normalize_label(column: str) -> Column:
    """Normalize a label's Unicode form, case, whitespace and underscores.

    Spark has no Unicode normalization, so this uses a Python UDF, run once per distinct label.
    """

    def normalize_batch(labels: pa.Array) -> pa.Array:
        lowercased = (
            unicodedata.normalize("NFC", label).lower() for label in labels.to_pylist()
        )
        normalized = [
            re.sub("[ \t\r\n_]+", " ", label).strip(" ") for label in lowercased
        ]
        return pa.array(normalized, pa.string())

    return arrow_udf(normalize_batch, "string")(column)
