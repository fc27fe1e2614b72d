"""One-row-per-entity summaries that combine several reports' figures in a single pass.

Each figure equals the one its single report gives; the scorecards compute them together so the
table is scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.exprs import (
    admit_year,
    count_where,
    exact_ratio,
    late_delay,
    month_key,
    net_amount,
    percent,
    rating_hundredths,
    stay_days,
)
from wardstat.operators.grouping import ci_aggregate, ci_distinct_patients
from wardstat.schema import FOLLOWUP_DAYS, TOP_RATING

HLL_LG_K = 14


def diagnosis_scorecard(enc: DataFrame, days: int = FOLLOWUP_DAYS) -> DataFrame:
    """Volume, stay, billing, coverage and follow-up figures per diagnosis."""
    stay = stay_days()
    both = F.col("followup_date").isNotNull() & F.col("discharge_date").isNotNull()
    agg = ci_aggregate(
        enc,
        ["diagnosis"],
        ["diagnosis"],
        {
            "encounters": ("sum", F.count("*")),
            "_stay_sum": ("sum", F.sum(stay.cast("long"))),
            "_stay_n": ("sum", F.count(stay)),
            "max_stay": ("max", F.max(stay)),
            "total_billing": ("sum", F.sum(F.col("billing_amount").cast("long"))),
            "_ins": ("sum", F.sum(F.col("health_insurance_amount").cast("long"))),
            "followup_present": ("sum", F.count("followup_date")),
            "_both": ("sum", count_where(both)),
            "_late": ("sum", count_where(both & late_delay(days))),
        },
    )
    return agg.select(
        "diagnosis",
        "encounters",
        exact_ratio("_stay_sum", "_stay_n", 2).alias("avg_stay"),
        F.col("max_stay").cast("int"),
        "total_billing",
        percent("_ins", "total_billing", 2).alias("coverage_percentage"),
        "followup_present",
        percent("_late", "_both", 2).alias("late_followup_percentage"),
    )


def doctor_scorecard(enc: DataFrame, rating: float = TOP_RATING) -> DataFrame:
    """Patient volume, top ratings, mean rating and stay per doctor over all years.

    Like every figure here, five_star_ratings is null when the doctor has no rating at all.
    """
    stay = stay_days()
    base = ci_distinct_patients(
        enc,
        ["doctor"],
        ["doctor"],
        {
            "total_patients": ("sum", F.count("*")),
            "five_star_ratings": ("sum", count_where(F.col("feedback") == F.lit(rating))),
            "_fb_sum": ("sum", F.sum(rating_hundredths())),
            "_fb_n": ("sum", F.count("feedback")),
            "_stay_sum": ("sum", F.sum(stay.cast("long"))),
            "_stay_n": ("sum", F.count(stay)),
            "max_recovery_days": ("max", F.max(stay)),
        },
    )
    return base.select(
        "doctor",
        F.col("total_patients").cast("long"),
        F.col("_patients").cast("long").alias("distinct_patients"),
        F.when(F.col("_fb_n") > 0, F.col("five_star_ratings")).cast("long").alias("five_star_ratings"),
        exact_ratio("_fb_sum", F.col("_fb_n") * 100, 2).alias("average_feedback"),
        exact_ratio("_stay_sum", "_stay_n", 2).alias("avg_recovery_days"),
        F.col("max_recovery_days").cast("int"),
    )


def monthly_kpis(enc: DataFrame) -> DataFrame:
    """Admissions, discharges, mean stay and billing per calendar month."""
    stay = stay_days()
    adm = (
        enc.where(F.col("admit_date").isNotNull())
        .groupBy(month_key("admit_date").alias("month"))
        .agg(
            F.count("*").alias("admissions"),
            F.sum(stay.cast("long")).alias("_s"),
            F.count(stay).alias("_n"),
            F.sum(F.col("billing_amount").cast("long")).alias("total_billing"),
        )
    )
    dis = (
        enc.where(F.col("discharge_date").isNotNull())
        .groupBy(month_key("discharge_date").alias("month"))
        .agg(F.count("*").alias("discharges"))
    )
    return (
        adm.join(dis, "month", "full")
        .select(
            "month",
            F.coalesce("admissions", F.lit(0)).cast("long").alias("admissions"),
            F.coalesce("discharges", F.lit(0)).cast("long").alias("discharges"),
            exact_ratio("_s", "_n", 2).alias("avg_stay"),
            "total_billing",
        )
        .orderBy("month")
    )


def yearly_kpis(enc: DataFrame) -> DataFrame:
    """Admissions, active doctors, money figures and mean rating per admission year.

    Doctors are counted by first aggregating per (year, folded doctor), which makes them
    distinct with a hash aggregate and keeps every other figure mergeable.
    """
    net = net_amount()
    per_doctor = enc.groupBy(admit_year().alias("years"), F.lower("doctor").alias("_d")).agg(
        F.count("*").alias("_rows"),
        F.sum(F.col("billing_amount").cast("long")).alias("_bill"),
        F.sum(F.col("health_insurance_amount").cast("long")).alias("_ins"),
        F.sum(net).alias("_net"),
        F.sum(rating_hundredths()).alias("_fb"),
        F.count("feedback").alias("_fb_n"),
    )
    per_year = per_doctor.groupBy("years").agg(
        F.sum("_rows").alias("admissions"),
        F.count("_d").alias("doctors"),
        F.sum("_bill").alias("total_billing"),
        F.sum("_ins").alias("total_insured"),
        F.sum("_net").alias("net_revenue"),
        F.sum("_fb").alias("_fb"),
        F.sum("_fb_n").alias("_fb_n"),
    )
    return per_year.select(
        "years",
        F.col("admissions").cast("long"),
        F.col("doctors").cast("long"),
        "total_billing",
        "total_insured",
        "net_revenue",
        percent("total_insured", "total_billing", 2).alias("coverage_percentage"),
        exact_ratio("_fb", F.col("_fb_n") * 100, 2).alias("average_feedback"),
    ).orderBy(F.col("years").asc_nulls_first())


def approx_doctor_workload(enc: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """doctor_workload with the distinct patients estimated by mergeable HLL sketches.

    Sketches are built per (year, exact doctor spelling) with map-side partial aggregation and
    unioned per folded doctor, so no per-patient shuffle happens. lg_k=14 gives a relative
    standard error near 0.8%.
    """
    exact = enc.groupBy(admit_year().alias("years"), F.col("doctor")).agg(
        F.hll_sketch_agg("patient_id", lg_k).alias("_sk"),
        F.sum(rating_hundredths()).alias("_fb"),
        F.count("feedback").alias("_fb_n"),
    )
    merged = exact.groupBy("years", F.lower("doctor").alias("_k")).agg(
        F.min("doctor").alias("doctor"),
        F.hll_union_agg("_sk").alias("_sk"),
        F.sum("_fb").alias("_fb"),
        F.sum("_fb_n").alias("_fb_n"),
    )
    return merged.select(
        "years",
        "doctor",
        F.hll_sketch_estimate("_sk").cast("long").alias("patients_estimate"),
        exact_ratio("_fb", F.col("_fb_n") * 100, 2).alias("average_feedback"),
    )


def casemix_adjusted_recovery(enc: DataFrame) -> DataFrame:
    """Each doctor's mean stay beside what their mix of diagnoses and bed types leads one to expect.

    A row is expected to stay as long as the mean of all rows with its diagnosis and bed type. Both sides come
    from one small table of counts per doctor, diagnosis and bed type, so no doctor's rows are gathered.
    """
    mix = ["diagnosis", "bed_occupancy"]
    known = enc.where(stay_days().isNotNull())
    cells = ci_aggregate(known, ["doctor", *mix], ["doctor", *mix], {"n": ("sum", F.count("*")), "days": ("sum", F.sum(stay_days().cast("long")))})
    same_mix = Window.partitionBy(*[F.lower(c) for c in mix])
    usual = F.sum("days").over(same_mix) / F.sum("n").over(same_mix)
    doctors = cells.withColumn("usual", F.col("n") * usual).groupBy(F.lower("doctor").alias("_k")).agg(
        F.min("doctor").alias("doctor"), F.sum("n").alias("patients"), (F.sum("days") / F.sum("n")).alias("avg_stay"), (F.sum("usual") / F.sum("n")).alias("expected_stay")
    )
    ratio = F.when(F.col("expected_stay") != 0, F.col("avg_stay") / F.col("expected_stay"))
    return doctors.select("doctor", "patients", "avg_stay", "expected_stay", ratio.alias("stay_ratio"))
