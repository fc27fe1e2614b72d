"""Findings the dashboard states in prose, computed from the data instead of written by hand.

Most take the rows of a finished report; two count encounters themselves. Extremes name the highest and
lowest rows of a report (ties kept); totals add a grand-total row to the per-group figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.exprs import admit_year, exact_ratio, net_amount, percent
from wardstat.operators.grouping import ci_aggregate
from wardstat.operators.ranking import extremes


def admission_month_extremes(monthly: DataFrame) -> DataFrame:
    return extremes(monthly, "month", "monthly_patient_admissions")


def stay_extremes(stays: DataFrame) -> DataFrame:
    return extremes(stays, "diagnosis", "avg_stay")


def billing_extremes_by_year(billing: DataFrame) -> DataFrame:
    return extremes(billing, "diagnosis", "total_billing", by=["years"])


def test_volume_extremes(volume: DataFrame) -> DataFrame:
    return extremes(volume, "test", "test_count")


def recovery_extremes(recovery: DataFrame) -> DataFrame:
    return extremes(recovery, "doctor", "avg_recovery_days")


def _level(gid_name: str, group_level: str) -> F.Column:
    return F.when(F.col(gid_name) == 0, F.lit(group_level)).otherwise(F.lit("all"))


def _with_total(per_group: DataFrame, key: str, *sums: str) -> DataFrame:
    """The groups (_g = 0) and one row of totals (_g = 1), which an empty table has too."""
    total = per_group.agg(*[F.sum(x).alias(x) for x in sums]).withColumns({key: F.lit(None), "_g": F.lit(1)})
    return per_group.select(key, *sums, F.lit(0).alias("_g")).unionByName(total)


def _count_with_share(per_group: DataFrame, key: str, level_name: str) -> DataFrame:
    """Per-group admissions and a grand total, also of no groups, plus each row's share of it."""
    rolled = _with_total(per_group, key, "admissions").fillna(0, ["admissions"])
    total = F.max(F.when(F.col("_g") == 1, F.col("admissions"))).over(Window.partitionBy())
    return rolled.select(
        _level("_g", level_name).alias("level"),
        F.when(F.col("_g") == 0, F.col(key)).alias(key),
        F.col("admissions").cast("long").alias("admissions"),
        percent("admissions", total, 2).alias("share_percentage"),
    )


def bed_type_totals(enc: DataFrame) -> DataFrame:
    """Admissions per bed type (ignoring case) and overall, with each one's share."""
    per = ci_aggregate(enc, ["bed_occupancy"], ["bed_occupancy"], {"admissions": ("sum", F.count("*"))})
    return _count_with_share(per, "bed_occupancy", "bed_type")


def season_totals(seasonal: DataFrame) -> DataFrame:
    """Admissions per season over all years and overall, with each one's share, from seasonal_admissions."""
    per = seasonal.groupBy("season").agg(F.sum("seasonal_admissions").alias("admissions"))
    return _count_with_share(per, "season", "season")


def coverage_totals(coverage: DataFrame) -> DataFrame:
    """insurance_coverage per diagnosis plus an overall row computed from the totals."""
    rolled = _with_total(coverage, "diagnosis", "total_billing_amount", "total_insurance_covered", "number_of_patients")
    rolled = rolled.fillna(0, ["number_of_patients"])
    return rolled.select(
        _level("_g", "diagnosis").alias("level"),
        F.when(F.col("_g") == 0, F.col("diagnosis")).alias("diagnosis"),
        F.col("total_billing_amount").cast("long"),
        F.col("total_insurance_covered").cast("long"),
        F.col("number_of_patients").cast("long"),
        percent("total_insurance_covered", "total_billing_amount", 2).alias("coverage_percentage"),
    )


def revenue_totals(enc: DataFrame) -> DataFrame:
    """net_revenue_by_year plus an overall row whose mean is over rows, not of yearly means."""
    net = net_amount()
    per = enc.groupBy(admit_year().alias("years")).agg(
        F.count("*").alias("total_patients"), F.sum(net).alias("net_revenue"), F.count(net).alias("_n")
    )
    rolled = _with_total(per, "years", "total_patients", "net_revenue", "_n").fillna(0, ["total_patients"])
    return rolled.select(
        _level("_g", "year").alias("level"),
        F.when(F.col("_g") == 0, F.col("years")).alias("years"),
        F.col("total_patients").cast("long"),
        F.col("net_revenue").cast("long"),
        exact_ratio("net_revenue", "_n", 4).alias("avg_revenue_per_patient"),
    )
