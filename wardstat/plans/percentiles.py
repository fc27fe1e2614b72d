"""Percentiles of stays and bills for any span of months, from small stored summaries.

Percentiles of months can't be added up, but sketches can: each month and diagnosis keeps one for stays and one
for bills, of bounded size whatever the number of rows. Any span is answered by merging its months' sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.exprs import month_key, stay_days

#: Values a sketch keeps at its lowest level. Ranks are then off by less than 0.4 % of the values.
SKETCH_SIZE = 1024
POINTS = {"median": 0.5, "p90": 0.9}


def write_monthly_sketches(enc: DataFrame, folder: str) -> None:
    """Stores one summary per admission month and diagnosis (case ignored) in the new `folder`."""
    rows = enc.select(month_key("admit_date").alias("month"), "diagnosis", stay_days().cast("long").alias("stay"), F.col("billing_amount").cast("long").alias("bill"))
    exact = rows.groupBy("month", "diagnosis").agg(
        *[F.count(c).alias(f"{c}s") for c in ("stay", "bill")], *[F.kll_sketch_agg_bigint(c, SKETCH_SIZE).alias(c) for c in ("stay", "bill")]
    )
    exact.groupBy("month", F.lower("diagnosis").alias("folded")).agg(
        F.min("diagnosis").alias("diagnosis"),
        *[F.sum(f"{c}s").alias(f"{c}s") for c in ("stay", "bill")],
        *[F.kll_merge_agg_bigint(c, SKETCH_SIZE).alias(c) for c in ("stay", "bill")],
    ).write.parquet(folder)


def stay_and_billing_percentiles(summaries: DataFrame, first_month: str = "2023-01", last_month: str = "2023-12") -> DataFrame:
    """Median and 90th percentile of stays and bills per diagnosis over a span of months, both ends included.

    `summaries` is what `write_monthly_sketches` stored; no encounter is read.
    """
    span = summaries.where(F.col("month").between(first_month, last_month)).groupBy("folded").agg(
        F.min("diagnosis").alias("diagnosis"),
        *[F.sum(f"{c}s").alias(f"{c}s") for c in ("stay", "bill")],
        *[F.kll_merge_agg_bigint(c, SKETCH_SIZE).alias(c) for c in ("stay", "bill")],
    )

    def points(sketch: str, count: str, name: str) -> list:
        return [F.when(F.col(count) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(p)).cast("double")).alias(f"{at}_{name}") for at, p in POINTS.items()]

    return span.select("diagnosis", "stays", *points("stay", "stays", "stay"), "bills", *points("bill", "bills", "billing"))
