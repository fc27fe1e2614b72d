"""Reports that break the dashboard's figures down further: diagnoses by month, the shape of
follow-up delays, each doctor's diagnosis mix, daily bed occupancy, how long patients stay, and when
admission levels change.

Like the dashboard's reports they take the encounter DataFrame and return a lazy DataFrame, group
text keys ignoring case, keep NULL as a group of its own and compute percentages exactly.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.exprs import count_where, fold, followup_delay, month_key, percent
from wardstat.operators.grouping import ci_aggregate
from wardstat.schema import FOLLOWUP_DAYS

#: The last day that stays and trends are followed to.
LAST_DAY = datetime.date(2024, 12, 31)


def monthly_diagnosis_trend(enc: DataFrame) -> DataFrame:
    """Admissions per admission month and diagnosis group, to show seasonal peaks per diagnosis."""
    return ci_aggregate(
        enc,
        [("month", month_key("admit_date")), "diagnosis"],
        ["diagnosis"],
        {"admissions": ("sum", F.count("*"))},
    ).orderBy(F.col("month").asc_nulls_first(), F.lower("diagnosis").asc_nulls_first())


def followup_delay_distribution(enc: DataFrame, days: int = FOLLOWUP_DAYS) -> DataFrame:
    """Follow-ups per diagnosis in delay bands: before discharge, 0 to days-1, exactly `days`,
    and over `days`. Only rows with both a discharge and a follow-up date count."""
    delay = followup_delay()
    known = enc.where(delay.isNotNull())
    bands = {
        "total_followups": ("sum", F.count("*")),
        "before_discharge": ("sum", count_where(delay < 0)),
        "within_window": ("sum", count_where((delay >= 0) & (delay < days))),
        "on_window_day": ("sum", count_where(delay == days)),
        "after_window": ("sum", count_where(delay > days)),
    }
    return ci_aggregate(known, ["diagnosis"], ["diagnosis"], bands).orderBy(
        F.lower("diagnosis").asc_nulls_first()
    )


def doctor_diagnosis_mix(enc: DataFrame) -> DataFrame:
    """Rows per doctor and diagnosis group, and each diagnosis's share of the doctor's rows.

    The rows are aggregated to (doctor, diagnosis) groups first; the doctor's total is a window
    sum over that small result, so a doctor holding many rows never gathers them in one task.
    """
    mix = ci_aggregate(
        enc, ["doctor", "diagnosis"], ["doctor", "diagnosis"], {"diagnosis_rows": ("sum", F.count("*"))}
    )
    per_doctor = Window.partitionBy(fold("doctor"))
    with_total = mix.withColumn("doctor_rows", F.sum("diagnosis_rows").over(per_doctor))
    return with_total.select(
        "doctor",
        "diagnosis",
        "diagnosis_rows",
        "doctor_rows",
        percent("diagnosis_rows", "doctor_rows").alias("diagnosis_share_percentage"),
    ).orderBy(F.lower("doctor").asc_nulls_first(), F.col("diagnosis_rows").desc(), F.lower("diagnosis").asc_nulls_first())


def bed_occupancy_levels(enc: DataFrame) -> DataFrame:
    """Occupied beds per bed type and day: the stays whose admit-to-discharge days (both ends
    included) cover that day.

    Every day from a bed type's first admission to its last discharge is listed, zero-occupancy
    days included. Stays with a missing date or a discharge before admission occupy no day.

    Instead of expanding each stay into its days, each stay adds +1 on its admit day and -1 on the
    day after its discharge; those changes are summed per (bed type, day) with map-side partial
    aggregation, so the shuffle carries at most one row per bed type and day. A second aggregate
    gives each bed type its spelling and its first and last day. The level of a day is then the
    running sum of the changes over the calendar of the bed type's days; both inputs of that step
    hold one row per bed type and day, whatever the number of stays.
    """
    stays = enc.where(
        F.col("admit_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admit_date"))
    )
    change = F.explode(
        F.array(
            F.struct(F.col("admit_date").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.date_add("discharge_date", 1).alias("day"), F.lit(-1).alias("delta")),
        )
    )
    deltas = (
        stays.select(fold("bed_occupancy").alias("_k"), change.alias("e"))
        .groupBy("_k", F.col("e.day").alias("day"))
        .agg(F.sum(F.col("e.delta")).cast("long").alias("delta"))
    )
    spans = ci_aggregate(
        stays,
        ["bed_occupancy"],
        ["bed_occupancy"],
        {"_first": ("min", F.min("admit_date")), "_last": ("max", F.max("discharge_date"))},
    )
    calendar = spans.select(
        fold("bed_occupancy").alias("_ck"),
        "bed_occupancy",
        F.explode(F.sequence("_first", "_last")).alias("_day"),
    )
    daily = calendar.join(
        deltas, F.col("_ck").eqNullSafe(F.col("_k")) & (F.col("_day") == F.col("day")), "left"
    )
    by_day = Window.partitionBy("_ck").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        F.col("_day").alias("day"),
        "bed_occupancy",
        F.sum(F.coalesce("delta", F.lit(0).cast("long"))).over(by_day).alias("occupied_beds"),
    ).orderBy(F.lower("bed_occupancy").asc_nulls_first(), "day")


def stay_survival_curves(enc: DataFrame, last_day: datetime.date = LAST_DAY) -> DataFrame:
    """Share of patients still in hospital after each number of days, per diagnosis.

    The product-limit estimate: a patient without a discharge up to `last_day` counts as staying until then, and
    leaves the curve's base there without lowering it. Rows without an admission date, admitted after
    `last_day` or discharged before admission are left out.
    """
    end = F.lit(last_day)
    gone = F.coalesce(F.col("discharge_date") <= end, F.lit(False))
    known = enc.where((F.col("admit_date") <= end) & F.coalesce(F.col("discharge_date") >= F.col("admit_date"), F.lit(True)))
    days = F.datediff(F.when(gone, F.col("discharge_date")).otherwise(end), F.col("admit_date"))
    figures = {"patients": ("sum", F.count("*")), "discharged": ("sum", F.count_if(gone))}
    lengths = ci_aggregate(known, [("days", days), "diagnosis"], ["diagnosis"], figures)
    group = Window.partitionBy(fold("diagnosis"))
    later = group.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = lengths.withColumn("in_hospital", F.sum("patients").over(later)).where("discharged > 0")
    staying = F.product(1 - F.col("discharged") / F.col("in_hospital")).over(so_far)
    return curve.select("diagnosis", "days", "in_hospital", "discharged", staying.alias("share_staying"))


def cheapest_cuts(x: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where to cut a series into stretches of at least `least` values, so that the squared distances from each
    stretch's mean plus `penalty` for each cut are least in sum. Returns the starts of all stretches.

    A start is given up once a later one is cheaper even without paying for its cut; from then on, the later
    one stays ahead for every end that leaves room for a stretch between.
    """
    n = len(x)
    one, two = np.append(0, np.cumsum(x, dtype=float)), np.append(0, np.cumsum(np.square(x, dtype=float)))
    cost, previous = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = -penalty
    starts, until = np.zeros(1, np.int64), np.full(n + 1, n + 1)
    for end in range(min(least, n), n + 1):
        if end >= 2 * least:
            starts = np.append(starts, end - least)
        starts = starts[until[starts] >= end]
        size = end - starts
        within = cost[starts] + two[end] - two[starts] - (one[end] - one[starts]) ** 2 / size
        best = int(np.argmin(within))
        cost[end], previous[end] = within[best] + penalty, starts[best]
        beaten = starts[within > cost[end] + 1e-9 * two[-1]]
        until[beaten] = np.minimum(until[beaten], end + least - 1)
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(previous[cuts[-1]]))
    return cuts[:0:-1]


def admission_trend_breaks(
    enc: DataFrame, from_day: datetime.date = datetime.date(2022, 1, 1), to_day: datetime.date = LAST_DAY, min_days: int = 28, penalty: float = 3.0
) -> DataFrame:
    """Stretches of days between which a diagnosis's level of daily admissions changes, such as a flu wave.

    A change must lower the squared distances from the level by more than `penalty` times the mean of daily
    admissions times the logarithm of the number of days. Rows are counted per day first, so a diagnosis is
    never more than one row per day, whatever the number of its admissions.
    """
    span = (to_day - from_day).days + 1
    counts = ci_aggregate(enc.where(F.col("admit_date").between(F.lit(from_day), F.lit(to_day))), ["diagnosis", "admit_date"], ["diagnosis"], {"n": ("sum", F.count("*"))})
    shown = F.first("diagnosis").over(Window.partitionBy(fold("diagnosis")).orderBy("diagnosis"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(span, np.int64)
        np.add.at(x, [(day - from_day).days for day in days["admit_date"]], days["n"])
        starts = cheapest_cuts(x, min_days, penalty * x.mean() * np.log(span))
        totals, sizes = np.add.reduceat(x, starts), np.diff([*starts, span])
        first = [from_day + datetime.timedelta(s) for s in starts]
        last = [day + datetime.timedelta(int(size) - 1) for day, size in zip(first, sizes)]
        return pd.DataFrame({"diagnosis": days["diagnosis"].iloc[0], "first_day": first, "last_day": last, "admissions": totals, "daily_admissions": totals / sizes})

    schema = "diagnosis string, first_day date, last_day date, admissions long, daily_admissions double"
    return counts.withColumn("diagnosis", shown).groupBy("diagnosis").applyInPandas(cut, schema)
