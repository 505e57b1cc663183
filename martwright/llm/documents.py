"""Shared helpers for document tables. Operators require only ``doc_id`` and ``text``.

Ids may be null or duplicated, so operators use ``document_key`` to join back to the input rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("bytes")


def document_key() -> Column:
    """Build the ``doc`` join key, which distinguishes different texts that share an id.

    The key sorts by id, nulls last. It is cast to the exact type it has after being stored, because
    a type mismatch would make joins add a cast and another shuffle.
    """
    fields = col("doc_id").isNull(), doc_id(), xxhash64("text")
    return struct(*fields).cast(KEY_TYPE).alias("doc")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and all columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def deduplicate_by_key(packed_rows: DataFrame, *keys: str) -> DataFrame:
    """Deterministically keep one packed row per key."""
    tiebreaker = to_json(col("row").dropFields("text"))
    return packed_rows.groupBy(*keys).agg(min_by("row", tiebreaker).alias("row"))


def unpack_rows(packed_rows: DataFrame, overrides: Mapping[str, Column]) -> DataFrame:
    """Expand ``row`` into columns. ``overrides`` replace same-named columns or are appended."""
    names = packed_rows.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: value.alias(name) for name, value in overrides.items()}
    return packed_rows.select(*columns.values())
