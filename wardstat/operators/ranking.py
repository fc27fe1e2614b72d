"""Highest and lowest rows of a report, the figures the dashboard commentary states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extremes(
    report: DataFrame,
    label: str,
    metric: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows holding the largest metric ('highest') and the smallest ('lowest'), ties kept.

    Rows with a null label or metric are no candidates, and a lone row is both. With `by`, the
    extremes are taken per group. The report is aggregated already, so the windows run over
    one row per category.
    """
    rows = report.where(F.col(label).isNotNull() & F.col(metric).isNotNull())
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    marked = rows.select(
        *by, label, metric, F.max(metric).over(w).alias("_hi"), F.min(metric).over(w).alias("_lo")
    )
    hi = marked.where(F.col(metric) == F.col("_hi")).select(*by, F.lit("highest").alias("extreme"), label, metric)
    lo = marked.where(F.col(metric) == F.col("_lo")).select(*by, F.lit("lowest").alias("extreme"), label, metric)
    return hi.unionByName(lo)
