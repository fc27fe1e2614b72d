"""The sketch-based workload agrees with the exact one: same groups, estimates within 5%."""

from pyspark.sql import functions as F

from wardstat import jobs


def test_estimates_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = jobs.doctor_workload(spark, tables).select(
        "years", F.lower("doctor").alias("k"), "patients_attended", F.col("average_feedback").alias("fb")
    )
    approx = jobs.approx_doctor_workload(spark, tables).select(
        "years", F.lower("doctor").alias("k"), "patients_estimate", F.col("average_feedback").alias("fb2")
    )
    keys = [exact["years"].eqNullSafe(approx["years"]), exact["k"].eqNullSafe(approx["k"])]
    joined = exact.join(approx, keys, "full")
    rows = joined.collect()
    assert rows and len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r["patients_attended"] is not None and r["patients_estimate"] is not None
        assert abs(r["patients_estimate"] - r["patients_attended"]) <= 0.05 * r["patients_attended"]
        assert r["fb"] == r["fb2"]
