"""Forecasts for planning beds and lab supplies, learned from earlier years of the encounter table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.exprs import stay_days
from wardstat.operators.grouping import ci_aggregate

FORECAST_YEAR = 2024
# Years before the forecast that count in full; older ones tell less about today's volume.
YEARS_BACK = 3
# What is known at admission and moves the length of stay.
STAY_FACTORS = ["diagnosis", "bed_occupancy", "test"]
# Rows of average stay that each factor value starts from, so that rare values stay near the average.
PRIOR_ROWS = 20


def forecast_monthly_admissions(enc: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Expected and actual admissions per month of `year` and diagnosis admitted before it.

    The forecast is the group's mean count in the same month of all earlier years with admissions. The last
    three weigh the same; the weight of older ones falls with the fourth power of their age.
    """
    admitted = enc.select("diagnosis", F.year("admit_date").alias("y"), F.month("admit_date").alias("m")).where(F.col("y") <= year)
    counts = ci_aggregate(admitted, ["diagnosis", "y", "m"], ["diagnosis"], {"n": ("sum", F.count("*"))})
    past = F.col("y") < year
    weight = F.pow(YEARS_BACK / F.greatest(year - F.col("y"), F.lit(YEARS_BACK)), F.lit(4))
    years = counts.where(past).select("y").distinct().agg(F.sum(weight).alias("years"))
    groups = counts.where(past).groupBy(F.lower("diagnosis").alias("k")).agg(F.min("diagnosis").alias("diagnosis"))
    months = groups.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    figures = counts.groupBy(F.lower("diagnosis").alias("fk"), F.col("m").alias("fm")).agg(
        F.sum(F.when(past, weight * F.col("n"))).alias("seen"), F.sum(F.when(F.col("y") == year, F.col("n"))).alias("actual")
    )
    found = months.join(figures, F.col("k").eqNullSafe(F.col("fk")) & (F.col("m") == F.col("fm")), "left")
    return found.join(F.broadcast(years)).select(  # one row
        F.format_string("%04d-%02d", F.lit(year), "m").alias("month"),
        "diagnosis",
        (F.coalesce("seen", F.lit(0.0)) / F.col("years")).cast("double").alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )


def predict_length_of_stay(enc: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Predicted and actual stay in days of every patient admitted in `year`.

    The model adds to the average stay one effect per diagnosis, bed type and test, each fitted to what
    the effects before it leave over. It learns from patients admitted and discharged before `year`;
    a value that they do not show has no effect. Without any such patient the prediction is 0.
    """
    start, end = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    keys = [F.lower(c).alias(c) for c in STAY_FACTORS]
    earlier = enc.where((F.col("admit_date") < start) & (F.col("discharge_date") < start))
    # All that the fit needs, in one pass: a row per combination of values.
    cells = earlier.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(stay_days()).alias("days")).cache()
    n, days = cells.agg(F.sum("n"), F.sum("days")).first()
    mean = days / n if n else 0.0
    left_over = cells.withColumn("days", F.col("days") - F.lit(mean) * F.col("n"))
    effects = []
    for c in STAY_FACTORS:
        effect = left_over.groupBy(F.col(c).alias(f"{c}_value")).agg(
            (F.sum("days") / (F.sum("n") + PRIOR_ROWS)).alias(f"{c}_effect")
        )
        effects.append(effect)
        left_over = _with_effect(left_over, effect, c).withColumn("days", F.col("days") - F.col("n") * F.col(f"{c}_effect"))
        left_over = left_over.select(*STAY_FACTORS, "n", "days")
    patients = enc.where((F.col("admit_date") >= start) & (F.col("admit_date") < end))
    patients = patients.select("patient_id", stay_days().alias("actual_stay"), *keys)
    rated = reduce(lambda df, x: _with_effect(df, x[1], x[0]), zip(STAY_FACTORS, effects), patients)
    predicted = sum((F.col(f"{c}_effect") for c in STAY_FACTORS), F.lit(float(mean)))
    return rated.select("patient_id", "actual_stay", predicted.alias("predicted_stay"))


def _with_effect(df: DataFrame, effect: DataFrame, column: str) -> DataFrame:
    """Each row with the effect of its value in `column`, 0 if there is none."""
    joined = df.join(effect, F.col(column).eqNullSafe(F.col(f"{column}_value")), "left").drop(f"{column}_value")
    return joined.withColumn(f"{column}_effect", F.coalesce(f"{column}_effect", F.lit(0.0)))
