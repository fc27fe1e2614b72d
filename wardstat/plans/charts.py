"""Chart-ready datasets derived from finished reports.

Each function takes the rows of one report, computed just now or read back from where it was stored. These are
bounded by months, bed types, diagnoses, doctors and years, so windows and pivots run over small inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.reshape import encode_by_list, encode_by_order, melt, pivot_known, row_label
from wardstat.operators.stacking import share_of_total, stack_segments
from wardstat.schema import NAMED_TESTS, SEASONS

# Bed types that get a column in the stacked bed charts, as (output column, bed type).
BED_TYPES = [("general", "General"), ("icu", "ICU"), ("private", "Private")]

# Names of the five tests in the 3-D scatter chart, in axis order.
TEST_POINT_NAMES = ["BLOOD_TEST", "MRI", "CT_SCAN", "X_RAY", "ULTRASOUND"]

# Series labels of the yearly lab demand chart, paired with the report columns.
LAB_SERIES = [
    ("blood_test", "Blood test"),
    ("mri", "MRI"),
    ("ct_scan", "CT Scan"),
    ("x_ray", "X Ray"),
    ("ultrasound", "Ultrasound"),
]


def _known_bed_rows(flow: DataFrame) -> DataFrame:
    return flow.where(F.col("month").isNotNull() & F.col("bed_occupancy").isNotNull())


def bed_admissions_matrix(flow: DataFrame) -> DataFrame:
    """Monthly admissions with one column per bed type."""
    wide = pivot_known(_known_bed_rows(flow), "month", "bed_occupancy", "total_monthly_admissions", BED_TYPES)
    return wide.orderBy("month")


def bed_discharges_matrix(flow: DataFrame) -> DataFrame:
    """Monthly discharges with one column per bed type."""
    wide = pivot_known(_known_bed_rows(flow), "month", "bed_occupancy", "total_monthly_discharges", BED_TYPES)
    return wide.orderBy("month")


def diagnosis_test_points(tests: DataFrame) -> DataFrame:
    """One point per diagnosis and named test with numeric axis positions and a label."""
    ct = encode_by_order(
        tests,
        [F.col("total_tests").desc(), F.lower("diagnosis").asc_nulls_first()],
        "diagnosis_m",
    )
    cols = [out for out, _ in NAMED_TESTS]
    long = melt(ct, ["diagnosis", "diagnosis_m"], list(zip(cols, TEST_POINT_NAMES)), "tests", "total_tests")
    return long.select(
        "diagnosis",
        "tests",
        F.col("total_tests").cast("long").alias("total_tests"),
        "diagnosis_m",
        encode_by_list("tests", TEST_POINT_NAMES).alias("tests_m"),
        row_label(["diagnosis", "tests", "total_tests"]).alias("label"),
    )


def billing_for_year(billing: DataFrame, year: int = 2023, scope: str | None = None) -> DataFrame:
    """One admission year of billing_by_diagnosis with the chart's axis ceiling.

    axis_max is 1.1 times the largest total billing of that year (scope 'year') or of all years
    (scope 'all'); the default scope is 'all' for 2023 and 'year' otherwise.
    """
    scope = scope or ("all" if year == 2023 else "year")
    rows = billing
    if scope == "year":
        rows = rows.where(F.col("years") == year)
    top = F.max("total_billing").over(Window.partitionBy())
    ceiling = (top.cast("decimal(38,0)") * F.lit(1.1).cast("decimal(2,1)")).cast("double")
    return rows.withColumn("axis_max", ceiling).where(F.col("years") == year)


def admitted_in(enc: DataFrame, years: Sequence[int]) -> DataFrame:
    """Rows admitted in the given years, by date ranges that the scan can skip files with."""
    day = F.col("admit_date")
    spans = [(day >= F.make_date(F.lit(y), F.lit(1), F.lit(1))) & (day <= F.make_date(F.lit(y), F.lit(12), F.lit(31))) for y in years]
    return enc.where(reduce(Column.__or__, spans, F.lit(False)))


def workload_for_years(workload: DataFrame, years: Iterable[int] = (2023,)) -> DataFrame:
    """doctor_workload restricted to a set of admission years."""
    return workload.where(F.col("years").isin(list(years)))


def diagnosis_share_of_top(top: DataFrame) -> DataFrame:
    """Each top diagnosis's share of the top five's total."""
    return share_of_total(top, "diagnosis_count")


def bed_flow_segments(flow: DataFrame) -> DataFrame:
    """Segments of the monthly stacked admission and discharge bars, bed types in name order."""
    long = melt(
        _known_bed_rows(flow),
        ["month", "bed_occupancy"],
        [("total_monthly_admissions", "admissions"), ("total_monthly_discharges", "discharges")],
        "measure",
        "value",
    )
    seg = stack_segments(long, ["month", "measure"], [F.lower("bed_occupancy"), F.col("bed_occupancy")])
    return seg.select("month", "measure", "bed_occupancy", F.col("value").cast("long"), "seg_start", "seg_end", "bar_total")


def seasonal_segments(seasonal: DataFrame) -> DataFrame:
    """Segments of the yearly admission bars stacked by season, in calendar order."""
    rows = seasonal.where(F.col("years").isNotNull() & F.col("season").isNotNull())
    order = F.array_position(F.array(*[F.lit(name) for name, _ in SEASONS]), F.col("season"))
    seg = stack_segments(rows.withColumnRenamed("seasonal_admissions", "value"), ["years"], [order])
    return seg.select("years", "season", "value", "seg_start", "seg_end", "bar_total")


def workload_segments(workload: DataFrame, years: tuple[int, int] = (2022, 2024)) -> DataFrame:
    """Per doctor, patients attended in two years stacked into one bar, earlier year first."""
    rows = workload_for_years(workload, years).where(F.col("doctor").isNotNull())
    seg = stack_segments(rows.withColumnRenamed("patients_attended", "value"), [F.lower("doctor")], [F.col("years")])
    return seg.select("doctor", "years", "value", "seg_start", "seg_end", "bar_total")


def coverage_series(coverage: DataFrame) -> DataFrame:
    """Billed and insured totals per diagnosis as (diagnosis, series, value) rows."""
    return melt(
        coverage,
        ["diagnosis"],
        [("total_billing_amount", "Billed Amount"), ("total_insurance_covered", "Insured Amount")],
        "series",
        "value",
    )


def timeliness_series(timeliness: DataFrame) -> DataFrame:
    """Early and late follow-up percentages per diagnosis as (diagnosis, series, value) rows."""
    return melt(
        timeliness,
        ["diagnosis"],
        [("early_followup_percentage", "Early"), ("late_followup_percentage", "Late")],
        "series",
        "value",
    )


def lab_demand_series(demand: DataFrame) -> DataFrame:
    """Yearly counts of the five named tests as (years, series, value) rows."""
    rows = demand.where(F.col("years").isNotNull())
    return melt(rows, ["years"], LAB_SERIES, "series", "value")
