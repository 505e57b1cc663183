"""Fault injection with exact row counts, for testing data cleaning and quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when, xxhash64

from martwright.operators.numbering import NumberedRows
from martwright.operators.sampling import (
    ROW_KEY,
    build_sample_filter,
    add_row_keys_by_number,
    row_keys,
    split_rows_by_keys,
)
from martwright.session import run_concurrently
from martwright.storage.scratch import materialize


@dataclass(frozen=True)
class Duplicates:
    """Duplicate ``rows`` rows once each and mark the copies in the ``flag`` column."""

    rows: int
    seed: int
    flag: str = "is_copy"


@dataclass(frozen=True)
class Overwrite:
    """Set ``column`` to ``value`` on ``rows`` rows and mark them in the ``flag`` column."""

    column: str
    value: int | float | str | None
    rows: int
    seed: int
    flag: str


def inject_faults(
    table: DataFrame | NumberedRows,
    duplicates: Duplicates,
    overwrites: Sequence[Overwrite],
) -> DataFrame:
    """Add the duplicates, then apply each overwrite to both original and duplicate rows.

    Each fault uniformly samples exactly its number of rows, or all rows if there are fewer.
    Identical rows are separate candidates. Only affected rows are shuffled to assign them unique
    keys, and rows numbered from 1 need no shuffle at all.
    """
    if isinstance(table, NumberedRows):
        keyed_df, keys = add_row_keys_by_number(table)
        filters = _draw_faults(keys, table.total, duplicates, overwrites)
        return _apply_faults(keyed_df, filters, duplicates, overwrites)

    keys = materialize(row_keys(table), "row-keys")
    filters = _draw_faults(keys, keys.count(), duplicates, overwrites)
    keys = _add_duplicates(keys, filters[duplicates.flag], duplicates.flag)
    is_affected = reduce(
        or_, (filters[fault.flag] for fault in overwrites), col(duplicates.flag)
    )
    affected_df, unaffected_df = split_rows_by_keys(table, keys.filter(is_affected))
    unflagged_df = unaffected_df.withColumns(dict.fromkeys(filters, lit(False)))
    return _apply_faults(affected_df, filters, duplicates, overwrites).unionByName(
        unflagged_df
    )


def _draw_faults(
    keys: DataFrame, total: int, duplicates: Duplicates, overwrites: Sequence[Overwrite]
) -> dict[str, Column]:
    """Map each fault's flag to the filter on ``ROW_KEY`` that selects its rows."""
    filters = {
        duplicates.flag: build_sample_filter(
            keys, duplicates.rows, total, duplicates.seed
        )
    }
    keys = _add_duplicates(keys, filters[duplicates.flag], duplicates.flag)
    total += min(duplicates.rows, total)

    def build_overwrite_filter(fault: Overwrite) -> tuple[str, Column]:
        return fault.flag, build_sample_filter(keys, fault.rows, total, fault.seed)

    return filters | dict(
        run_concurrently(keys.sparkSession, build_overwrite_filter, overwrites)
    )


def _apply_faults(
    df: DataFrame,
    filters: dict[str, Column],
    duplicates: Duplicates,
    overwrites: Sequence[Overwrite],
) -> DataFrame:
    df = _add_duplicates(df, filters[duplicates.flag], duplicates.flag)
    for fault in overwrites:
        value = when(filters[fault.flag], lit(fault.value)).otherwise(col(fault.column))
        df = df.withColumns({fault.column: value, fault.flag: filters[fault.flag]})
    return df.drop(ROW_KEY)


def _add_duplicates(
    df: DataFrame, should_duplicate: Column, flag_col: str
) -> DataFrame:
    """Emit a copy with its own row key after each matching row, in a single scan."""
    flagged_df = df.withColumn(flag_col, explode(array(lit(False), lit(True))))
    key = when(col(flag_col), xxhash64(ROW_KEY, lit("copy"))).otherwise(col(ROW_KEY))
    return flagged_df.filter(~col(flag_col) | should_duplicate).withColumn(ROW_KEY, key)
