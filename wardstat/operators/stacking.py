"""Stacked-bar geometry and shares of a total, computed over aggregated report rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.exprs import percent


def stack_segments(
    df: DataFrame,
    bar: Sequence[str],
    order: Sequence[Column],
    value: str = "value",
) -> DataFrame:
    """Adds seg_start, seg_end and bar_total for segments stacked within each bar.

    Segments of a bar are stacked in `order`; seg_start is the sum of the earlier segments'
    values, so the segments tile 0 to bar_total.
    """
    running = Window.partitionBy(*bar).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*bar)
    start = F.coalesce(F.sum(value).over(running), F.lit(0)).cast("long")
    return (
        df.withColumn("seg_start", start)
        .withColumn("seg_end", (F.col("seg_start") + F.col(value)).cast("long"))
        .withColumn("bar_total", F.sum(value).over(whole).cast("long"))
    )


def share_of_total(df: DataFrame, value: str, name: str = "share_percentage") -> DataFrame:
    """Each row's value as an exact percentage of the sum over all rows of `df`.

    Meant for small results such as a top-k list; the total is a window over all rows.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(value), total, 2))
