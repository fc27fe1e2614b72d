"""Forecasts beat the plain ones, and later rows don't change them."""

import pytest
from pyspark.sql import functions as F

from wardstat.plans.planning import forecast_monthly_admissions, predict_length_of_stay
from wardstat.sources.tables import read_encounters


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_repeating_last_year(spark, data_dir, scale):
    enc = read_encounters(spark, f"{data_dir}/{scale}")
    rows = forecast_monthly_admissions(enc).collect()
    last = enc.where(F.year("admit_date") == 2023).groupBy(F.lower("diagnosis"), F.month("admit_date")).count().collect()
    naive = {(k, m): n for k, m, n in last}
    key = lambda r: (r.diagnosis and r.diagnosis.lower(), int(r.month[5:]))
    assert len({key(r) for r in rows}) == len(rows) and len(rows) % 12 == 0
    assert sum(abs(r.forecast - r.actual) for r in rows) <= sum(abs(naive.get(key(r), 0) - r.actual) for r in rows)
    before = forecast_monthly_admissions(enc.where(F.year("admit_date") < 2024)).drop("actual").collect()
    assert {r[0:1] + (key(r)[0], r.forecast) for r in before} == {r[0:1] + (key(r)[0], r.forecast) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predicted_stays_beat_the_mean(spark, data_dir, scale):
    enc = read_encounters(spark, f"{data_dir}/{scale}")
    earlier = enc.where("admit_date < '2024-01-01' and discharge_date < '2024-01-01'")
    mean = earlier.agg(F.avg(F.datediff("discharge_date", "admit_date"))).first()[0]
    rows = predict_length_of_stay(enc).collect()
    assert len(rows) == enc.where(F.year("admit_date") == 2024).count()
    assert all(r.predicted_stay is not None for r in rows)
    known = [r for r in rows if r.actual_stay is not None]
    error = sum((r.predicted_stay - r.actual_stay) ** 2 for r in known)
    assert error <= 0.98 * sum((mean - r.actual_stay) ** 2 for r in known)


def test_forecast_counts_all_earlier_years(spark, data_dir):
    enc = read_encounters(spark, f"{data_dir}/odd")
    old = enc.where(F.year("admit_date") == 2023).withColumns({"admit_date": F.add_months("admit_date", -96), "diagnosis": F.lit("Last seen in 2015")})
    rows = forecast_monthly_admissions(enc.unionByName(old)).where("diagnosis = 'Last seen in 2015'").collect()
    assert len(rows) == 12 and sum(r.forecast for r in rows) > 0


def test_forecasts_of_an_empty_table(spark, data_dir):
    none = read_encounters(spark, f"{data_dir}/odd").limit(0)
    assert forecast_monthly_admissions(none).count() == predict_length_of_stay(none).count() == 0
