"""Exact distinct counts that encode ids or days as bitmaps to reduce memory and shuffle size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType

from martwright.functions.measures import sum_or_zero


def distinct_count(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    with_row_count: bool = False,
) -> DataFrame:
    """Count distinct non-null ids per group as ``output_col``, or globally if ``keys`` is empty.

    Integer ids are packed into 64-bit bitmap words, so up to 64 adjacent ids share one entry in
    task memory and one shuffled row. ``with_row_count`` adds each group's ``row_count`` from the
    same scan.
    """
    row_count = count("*")
    if isinstance(df.select(column).schema[0].dataType, IntegralType):
        word, mask = _bitmap_word_and_mask(column)
        # Without the count, Spark would rescan the source rather than reuse the shuffles of ``df``.
        ids_per_word = when(row_count > 0, bit_count(bit_or(mask)))
        df = df.groupBy(*keys, word).agg(
            ids_per_word.alias("ids"), row_count.alias("row_count")
        )
        id_count = sum_or_zero("ids")
        row_count = sum_or_zero("row_count")
    else:
        id_count = count_distinct(column)
    extra_aggs = [row_count.alias("row_count")] if with_row_count else []
    return df.groupBy(*keys).agg(id_count.alias(output_col), *extra_aggs)


def cube_distinct_counts(
    df: DataFrame, dimensions: Sequence[str], id_cols: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null ids for every subset of ``dimensions``, tagged by ``grouping_id``.

    ``id_cols`` maps each output column to an integer id column. Ids are first packed into 64-bit
    bitmap words at the finest grain. Bitmaps merge with bitwise OR, so only they are expanded
    across the grouping sets.
    """
    ids = _unpivot_ids(df, dimensions, id_cols)
    word, mask = _bitmap_word_and_mask("id")
    bitmaps = ids.groupBy(*dimensions, "measure", word).agg(bit_or(mask).alias("bits"))

    grouping_sets = [
        ["measure", "word", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    word_counts = bitmaps.groupingSets(
        grouping_sets, "measure", "word", *dimensions
    ).agg(grouping_id().alias("grouping_id"), bit_count(bit_or("bits")).alias("ids"))
    return _pivot_counts(word_counts, ["grouping_id", *dimensions], id_cols)


def trailing_distinct_counts(
    df: DataFrame, date_col: str, window_days: int, id_cols: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null ids over the trailing ``window_days`` days, omitting empty windows.

    Each occurrence makes its id active for a range of days, encoded as bitmap words of 64 days.
    An id's ranges are merged with bitwise OR in one shuffle, and identical bitmaps are counted
    before they are exploded into days.
    """
    first_day = f"unix_date({date_col})"
    last_day = f"(unix_date({date_col}) + {window_days - 1})"
    start_mask = f"-1L << greatest({first_day} - word * 64, 0)"
    end_mask = f"-1L >>> greatest(word * 64 + 63 - {last_day}, 0)"
    bitmaps = (
        _unpivot_ids(df, [date_col], id_cols)
        .withColumn(
            "word", explode(expr(f"sequence({first_day} >> 6, {last_day} >> 6)"))
        )
        .groupBy("measure", "id", "word")
        .agg(bit_or(expr(f"({start_mask}) & ({end_mask})")).alias("bits"))
    )
    daily_counts = (
        bitmaps.groupBy("measure", "word", "bits")
        .agg(count("*").alias("ids"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("bits", "bit") == 1)
        .withColumn(date_col, expr("date_from_unix_date(word * 64 + bit)"))
    )
    return _pivot_counts(daily_counts, [date_col], id_cols)


def _bitmap_word_and_mask(column: str) -> tuple[Column, Column]:
    return expr(f"{column} >> 6 as word"), expr(f"1L << int({column} & 63)")


def _unpivot_ids(
    df: DataFrame, keys: Sequence[str], id_cols: Mapping[str, str]
) -> DataFrame:
    value_cols = [col(column).alias(name) for name, column in id_cols.items()]
    return df.unpivot(list(keys), value_cols, "measure", "id").filter(isnotnull("id"))


def _pivot_counts(
    counts: DataFrame, keys: Sequence[str], id_cols: Mapping[str, str]
) -> DataFrame:
    totals = [
        sum_or_zero(f"if(measure = '{name}', ids, 0)").alias(name) for name in id_cols
    ]
    return counts.groupBy(*keys).agg(*totals)
