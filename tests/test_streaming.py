"""Streamed reports end equal to the batch reports, survive restarts and count late rows."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstat.plans import reports
from wardstat.sources.tables import read_encounters
from wardstat.streaming import aggregates


def _bag(df, fold=("bed_occupancy", "doctor")):
    idx = [i for i, c in enumerate(df.columns) if c in fold]
    return Counter(
        tuple((v.lower() if isinstance(v, str) and i in idx else v) for i, v in enumerate(r)) for r in df.collect()
    )


def _land(enc, folder, parts):
    """Writes `enc` into `folder` as one file per slice; later slices hold the oldest admissions."""
    ordered = enc.withColumn("_s", F.ntile(parts).over(Window.orderBy(F.col("admit_date").desc_nulls_first(), "patient_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)


def test_monthly_admissions_with_late_rows_and_restart(spark, data_dir):
    enc = read_encounters(spark, f"{data_dir}/sf0.001")
    run = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ck = f"{run}/landing", f"{run}/sink", f"{run}/ck"
    first, rest = enc.where(F.col("admit_date") >= "2023-06-01"), enc.where(~(F.col("admit_date") >= "2023-06-01") | F.col("admit_date").isNull())
    _land(first, landing, 2)
    q = aggregates.start_monthly_admissions(aggregates.encounter_stream(spark, landing), sink, ck)
    aggregates.await_all(q)
    partial = aggregates.monthly_admissions_result(spark, sink)
    assert _bag(partial) == _bag(reports.monthly_admissions(first))
    _land(rest, landing, 3)
    q = aggregates.start_monthly_admissions(aggregates.encounter_stream(spark, landing), sink, ck)
    aggregates.await_all(q)
    assert _bag(aggregates.monthly_admissions_result(spark, sink)) == _bag(reports.monthly_admissions(enc))


def test_bed_flow_and_workload_end_equal_to_batch(spark, data_dir):
    enc = read_encounters(spark, f"{data_dir}/odd")
    run = tempfile.mkdtemp(prefix="stream-")
    _land(enc, f"{run}/landing", 4)
    stream = aggregates.encounter_stream(spark, f"{run}/landing", max_files_per_trigger=1)
    q = aggregates.start_bed_flow(stream, f"{run}/bed", f"{run}/ck_bed")
    qs = aggregates.start_doctor_workload(stream, f"{run}/p", f"{run}/r", f"{run}/ck_w")
    aggregates.await_all(q, *qs)
    assert _bag(aggregates.bed_flow_result(spark, f"{run}/bed")) == _bag(reports.bed_flow(enc))
    assert _bag(aggregates.doctor_workload_result(spark, f"{run}/p", f"{run}/r")) == _bag(reports.doctor_workload(enc))


def test_patient_seen_again_counts_once(spark):
    # Made-up rows for the test: patient 1 arrives twice in different files.
    rows = [
        (1, "2023-01-05", "2023-01-07", "Flu", "General", "MRI", "Dr. A", None, 5.0, 100, 90),
        (2, "2023-02-05", "2023-02-07", "Flu", "General", "MRI", "DR. A", None, 4.0, 100, 90),
    ]
    schema = aggregates.ENCOUNTER_SCHEMA
    run = tempfile.mkdtemp(prefix="stream-")
    for batch in (rows, rows[:1]):
        df = spark.createDataFrame(batch, "patient_id long, a string, d string, diagnosis string, bed_occupancy string, test string, doctor string, f string, feedback float, billing_amount int, health_insurance_amount int")
        df = df.select(
            "patient_id", F.to_date("a").alias("admit_date"), F.to_date("d").alias("discharge_date"), "diagnosis",
            "bed_occupancy", "test", "doctor", F.to_date("f").alias("followup_date"), "feedback", "billing_amount",
            "health_insurance_amount",
        )
        spark.createDataFrame(df.rdd, schema).write.mode("append").parquet(f"{run}/landing")
    qs = aggregates.start_doctor_workload(aggregates.encounter_stream(spark, f"{run}/landing"), f"{run}/p", f"{run}/r", f"{run}/ck")
    aggregates.await_all(*qs)
    out = aggregates.doctor_workload_result(spark, f"{run}/p", f"{run}/r").collect()
    assert len(out) == 1
    assert out[0]["patients_attended"] == 2
    assert out[0]["average_feedback"] == 4.67
