"""Reshaping between long and wide layouts, and chart encodings of categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_known(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    categories: Sequence[tuple[str, str]],
) -> DataFrame:
    """Long to wide with one output column per listed category, matched ignoring case.

    `categories` holds (output column, category value). Rows with a null index or category are
    dropped; a missing cell is 0. Conditional sums replace `pivot`, so no job runs to find
    the values and the output schema is fixed.
    """
    kept = df.where(F.col(index).isNotNull() & F.col(column).isNotNull())
    cells = [
        F.coalesce(
            F.sum(F.when(F.lower(column) == F.lit(cat.lower()), F.col(value))), F.lit(0)
        )
        .cast("long")
        .alias(out)
        for out, cat in categories
    ]
    return kept.groupBy(index).agg(*cells)


def melt(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[tuple[str, str]],
    name: str,
    value: str,
) -> DataFrame:
    """Wide to long: one row per id row and value column; `values` holds (column, series label)."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(label).alias(name), F.col(c).alias(value)) for c, label in values])
    )
    return df.select(*ids, stacked.alias("_cell")).select(*ids, f"_cell.{name}", f"_cell.{value}")


def encode_by_list(c: str | Column, values: Sequence[str]) -> Column:
    """Zero-based position of a value in a fixed list; an unknown value raises."""
    c = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c) - 1
    return F.when(pos >= 0, pos.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("value not in list: "), F.coalesce(c, F.lit("null"))))
    )


def encode_by_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds a zero-based position following `order`, for a result of one row per category.

    The window has no partition, so use it only on aggregated results whose size is bounded by
    the number of categories.
    """
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def row_label(cols: Sequence[str | Column], sep: str = " | ") -> Column:
    """Joins columns as text, writing a null as 'None'."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("None")) for c in cols]
    return F.concat_ws(sep, *parts)
