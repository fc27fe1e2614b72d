"""Preparing the encounter table for readers outside the hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.exprs import fold, month_key, stay_days

LEAST_ROWS = 10


def release_anonymous_encounters(enc: DataFrame, k: int = LEAST_ROWS) -> DataFrame:
    """Encounters without names and dates, each sharing its period, diagnosis, bed type and test with k - 1 others.

    The period is the admission month where enough rows share it, else the admission year if enough of the rows
    left over share that; all others are withheld. Profiles are counted before rows are matched with them, so a
    very common one costs no more than a rare one.
    """
    text = ["diagnosis", "bed_occupancy", "test"]
    months = enc.groupBy(month_key("admit_date").alias("month"), F.year("admit_date").cast("string").alias("year"), *[fold(c).alias(c) for c in text]).agg(F.count("*").alias("n"))
    left = months.where(F.col("n") < k)
    years = left.groupBy("year", *text).agg(F.sum("n").alias("rows")).where(F.col("rows") >= k)
    same_year = [left[c].eqNullSafe(years[c]) for c in ("year", *text)]
    kept = months.where(F.col("n") >= k).select("month", *text, F.col("month").alias("period"))
    kept = kept.unionByName(left.join(years, same_year, "left_semi").select("month", *text, F.col("year").alias("period")))
    rows = enc.select(month_key("admit_date").alias("month"), *[fold(c).alias(c) for c in text], stay_days().alias("stay"), "feedback")
    same = [rows[c].eqNullSafe(kept[c]) for c in ("month", *text)]
    return rows.join(kept, same).select(kept["period"], *[rows[c] for c in text], "stay", "feedback")
