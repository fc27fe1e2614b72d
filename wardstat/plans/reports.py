"""The dashboard's reports over the stored encounter table.

Every report takes the encounter DataFrame and returns a lazy DataFrame. Text keys (diagnosis,
bed type, test, doctor) group ignoring case through a two-level hash aggregation; means and
percentages are exact decimals rounded half away from zero. NULL is a group of its own, and
aggregates skip NULL inputs while row counts include them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.exprs import (
    admit_year,
    count_where,
    early_delay,
    exact_ratio,
    followup_delay,
    followup_status,
    late_delay,
    month_key,
    net_amount,
    percent,
    rating_hundredths,
    season_of,
    stay_days,
    text_equals,
)
from wardstat.operators.grouping import ci_aggregate, ci_distinct_patients
from wardstat.schema import FOLLOWUP_DAYS, NAMED_TESTS, SEASONS, TOP_K, TOP_RATING


def monthly_admissions(enc: DataFrame) -> DataFrame:
    """Admissions per calendar month; a null admit date forms one null month."""
    return (
        enc.groupBy(month_key("admit_date").alias("month"))
        .agg(F.count("*").alias("monthly_patient_admissions"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def top_diagnoses(enc: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k diagnoses with the most non-null rows (the null group scores 0)."""
    counts = ci_aggregate(
        enc, ["diagnosis"], ["diagnosis"], {"diagnosis_count": ("sum", F.count("diagnosis"))}
    )
    return counts.orderBy(
        F.col("diagnosis_count").desc(), F.lower("diagnosis").asc_nulls_first()
    ).limit(k)


def _bed_side(enc: DataFrame, date_col: str, name: str) -> DataFrame:
    return ci_aggregate(
        enc,
        [("month", month_key(date_col)), "bed_occupancy"],
        ["bed_occupancy"],
        {name: ("sum", F.count("*"))},
    )


def bed_flow(enc: DataFrame) -> DataFrame:
    """Monthly admissions (by admit month) and discharges (by discharge month) per bed type.

    Both sides are aggregated first, then matched with one full outer join on (month, folded bed
    type). A null month or bed type never matches, so it yields one row per side. Each side's
    groups are unique and its counts positive, so the join equals the union of both one-sided
    joins with duplicates removed.
    """
    adm = _bed_side(enc, "admit_date", "total_monthly_admissions").alias("a")
    dis = _bed_side(enc, "discharge_date", "total_monthly_discharges").alias("d")
    cond = (F.col("a.month") == F.col("d.month")) & (
        F.lower("a.bed_occupancy") == F.lower("d.bed_occupancy")
    )
    return (
        adm.join(dis, cond, "full")
        .select(
            F.coalesce("a.month", "d.month").alias("month"),
            F.coalesce("a.bed_occupancy", "d.bed_occupancy").alias("bed_occupancy"),
            F.coalesce("a.total_monthly_admissions", F.lit(0)).cast("long").alias("total_monthly_admissions"),
            F.coalesce("d.total_monthly_discharges", F.lit(0)).cast("long").alias("total_monthly_discharges"),
        )
        .orderBy(F.col("month").asc_nulls_first(), F.lower("bed_occupancy").asc_nulls_first())
    )


def _stay_by_diagnosis(enc: DataFrame) -> DataFrame:
    stay = stay_days()
    return ci_aggregate(
        enc,
        ["diagnosis"],
        ["diagnosis"],
        {
            "_stay_sum": ("sum", F.sum(stay.cast("long"))),
            "_stay_n": ("sum", F.count(stay)),
            "max_stay": ("max", F.max(stay)),
        },
    )


def length_of_stay(enc: DataFrame) -> DataFrame:
    """Mean and longest stay per diagnosis, over stays where both dates are known."""
    s = _stay_by_diagnosis(enc)
    return s.select(
        "diagnosis",
        exact_ratio("_stay_sum", "_stay_n", 2).alias("avg_stay"),
        F.col("max_stay").cast("int").alias("max_stay"),
    )


def average_stay(enc: DataFrame) -> DataFrame:
    """Mean stay per diagnosis, without the maximum."""
    return length_of_stay(enc).drop("max_stay")


def seasonal_admissions(enc: DataFrame, seasons=SEASONS) -> DataFrame:
    """Admissions per admission year and season."""
    return enc.groupBy(
        admit_year().alias("years"), season_of("admit_date", seasons).alias("season")
    ).agg(F.count("*").alias("seasonal_admissions"))


def _named_test_counts(tests: Sequence[tuple[str, str]]) -> dict:
    return {out: ("sum", count_where(text_equals("test", name))) for out, name in tests}


def tests_by_diagnosis(enc: DataFrame, tests: Sequence[tuple[str, str]] = NAMED_TESTS) -> DataFrame:
    """Crosstab of the named lab tests by diagnosis, with each diagnosis's total rows."""
    aggs = _named_test_counts(tests)
    aggs["total_tests"] = ("sum", F.count("*"))
    return ci_aggregate(enc, ["diagnosis"], ["diagnosis"], aggs).orderBy(
        F.col("total_tests").desc(), F.lower("diagnosis").asc_nulls_first()
    )


def distinct_tests(enc: DataFrame) -> DataFrame:
    """The distinct lab test values, case variants merged, null included."""
    return ci_aggregate(enc, ["test"], ["test"], {})


def billing_by_diagnosis(enc: DataFrame) -> DataFrame:
    """Total and mean billing per admission year and diagnosis."""
    agg = ci_aggregate(
        enc,
        [("years", admit_year()), "diagnosis"],
        ["diagnosis"],
        {
            "total_billing": ("sum", F.sum(F.col("billing_amount").cast("long"))),
            "_bill_n": ("sum", F.count("billing_amount")),
            "number_of_visits": ("sum", F.count("*")),
        },
    )
    return agg.select(
        "years",
        "diagnosis",
        "total_billing",
        "number_of_visits",
        exact_ratio("total_billing", "_bill_n", 2).alias("average_billing_per_visit"),
    ).orderBy(
        F.col("average_billing_per_visit").desc_nulls_last(),
        F.col("years").asc_nulls_first(),
        F.lower("diagnosis").asc_nulls_first(),
    )


def insurance_coverage(enc: DataFrame) -> DataFrame:
    """Billed and insured totals per diagnosis and the insured share of the bill, in percent."""
    agg = ci_aggregate(
        enc,
        ["diagnosis"],
        ["diagnosis"],
        {
            "total_billing_amount": ("sum", F.sum(F.col("billing_amount").cast("long"))),
            "total_insurance_covered": ("sum", F.sum(F.col("health_insurance_amount").cast("long"))),
            "number_of_patients": ("sum", F.count("*")),
        },
    )
    return agg.withColumn(
        "coverage_percentage", percent("total_insurance_covered", "total_billing_amount", 2)
    ).orderBy(F.col("coverage_percentage").desc_nulls_last(), F.lower("diagnosis").asc_nulls_first())


def top_rated_doctors(enc: DataFrame, rating: float = TOP_RATING) -> DataFrame:
    """Doctors ranked by their number of top ratings, with the diagnoses behind them.

    Diagnoses are made distinct ignoring case per doctor first, so the list collected per doctor
    is bounded by the number of distinct diagnoses, not by the doctor's rows.
    """
    rated = enc.where(F.col("feedback") == F.lit(rating))
    pairs = ci_aggregate(
        rated, ["doctor", "diagnosis"], ["doctor", "diagnosis"], {"_n": ("sum", F.count("*"))}
    )
    entry = F.when(
        F.col("diagnosis").isNotNull(), F.struct(F.lower("diagnosis").alias("k"), F.col("diagnosis").alias("v"))
    )
    per_doctor = pairs.groupBy(F.lower("doctor").alias("_k")).agg(
        F.min("doctor").alias("doctor"),
        F.array_sort(F.collect_list(entry)).alias("_dx"),
        F.sum("_n").alias("number_of_ratings"),
    )
    listed = F.array_join(F.transform("_dx", lambda e: e["v"]), ",")
    return per_doctor.select(
        "doctor",
        F.when(F.size("_dx") > 0, listed).alias("diagnosis"),
        F.lit(rating).cast("float").alias("feedback"),
        F.col("number_of_ratings").cast("long").alias("number_of_ratings"),
    ).orderBy(F.col("number_of_ratings").desc(), F.lower("doctor").asc_nulls_first())


def test_volume(enc: DataFrame) -> DataFrame:
    """Rows per lab test, case variants merged."""
    return ci_aggregate(enc, ["test"], ["test"], {"test_count": ("sum", F.count("*"))}).orderBy(
        F.col("test_count").desc(), F.lower("test").asc_nulls_first()
    )


def followup_compliance(enc: DataFrame) -> DataFrame:
    """Rows with and without a follow-up date per diagnosis."""
    return ci_aggregate(
        enc,
        ["diagnosis", ("followup_status", followup_status())],
        ["diagnosis"],
        {"patient_count": ("sum", F.count("*"))},
    )


def doctor_workload(enc: DataFrame) -> DataFrame:
    """Distinct patients and mean rating per admission year and doctor."""
    base = ci_distinct_patients(
        enc,
        [("years", admit_year()), "doctor"],
        ["doctor"],
        {
            "_fb_sum": ("sum", F.sum(rating_hundredths())),
            "_fb_n": ("sum", F.count("feedback")),
        },
    )
    return base.select(
        "years",
        "doctor",
        F.col("_patients").cast("long").alias("patients_attended"),
        exact_ratio("_fb_sum", F.col("_fb_n") * 100, 2).alias("average_feedback"),
    ).orderBy(
        F.col("years").asc_nulls_first(),
        F.col("patients_attended").desc(),
        F.lower("doctor").asc_nulls_first(),
    )


def followup_timeliness(enc: DataFrame, days: int = FOLLOWUP_DAYS) -> DataFrame:
    """Follow-up delay per diagnosis and the shares before and after `days` days."""
    both = enc.where(F.col("followup_date").isNotNull() & F.col("discharge_date").isNotNull())
    agg = ci_aggregate(
        both,
        ["diagnosis"],
        ["diagnosis"],
        {
            "_delay_sum": ("sum", F.sum(followup_delay().cast("long"))),
            "total_followups": ("sum", F.count("*")),
            "late_followups": ("sum", count_where(late_delay(days))),
            "_early": ("sum", count_where(early_delay(days))),
        },
    )
    return agg.select(
        "diagnosis",
        exact_ratio("_delay_sum", "total_followups", 2).alias("avg_followup_delay"),
        "total_followups",
        "late_followups",
        percent("_early", "total_followups", 2).alias("early_followup_percentage"),
        percent("late_followups", "total_followups", 2).alias("late_followup_percentage"),
    ).orderBy(F.col("late_followup_percentage").desc_nulls_last(), F.lower("diagnosis").asc_nulls_first())


def lab_demand_by_year(enc: DataFrame, tests: Sequence[tuple[str, str]] = NAMED_TESTS) -> DataFrame:
    """Named lab tests per admission year, with all rows of the year."""
    return enc.groupBy(admit_year().alias("years")).agg(
        *[count_where(text_equals("test", name)).cast("long").alias(out) for out, name in tests],
        F.count("*").alias("number_of_tests"),
    )


def doctor_recovery_time(enc: DataFrame) -> DataFrame:
    """Shortest, mean and longest stay per doctor."""
    stay = stay_days()
    agg = ci_aggregate(
        enc,
        ["doctor"],
        ["doctor"],
        {
            "total_patients": ("sum", F.count("*")),
            "min_recovery_days": ("min", F.min(stay)),
            "_stay_sum": ("sum", F.sum(stay.cast("long"))),
            "_stay_n": ("sum", F.count(stay)),
            "max_recovery_days": ("max", F.max(stay)),
        },
    )
    return agg.select(
        "doctor",
        "total_patients",
        F.col("min_recovery_days").cast("int"),
        exact_ratio("_stay_sum", "_stay_n", 2).alias("avg_recovery_days"),
        F.col("max_recovery_days").cast("int"),
    ).orderBy(F.col("avg_recovery_days").desc_nulls_last(), F.lower("doctor").asc_nulls_first())


def net_revenue_by_year(enc: DataFrame) -> DataFrame:
    """Uninsured part of the bills per admission year, in total and per patient."""
    net = net_amount()
    agg = enc.groupBy(admit_year().alias("years")).agg(
        F.count("*").alias("total_patients"),
        F.sum(net).alias("net_revenue"),
        F.count(net).alias("_net_n"),
    )
    return agg.select(
        "years",
        "total_patients",
        "net_revenue",
        exact_ratio("net_revenue", "_net_n", 4).alias("avg_revenue_per_patient"),
    ).orderBy(F.col("years").asc_nulls_first())
