"""Alerts for discharged patients without a follow-up, raised while encounter events arrive as a stream.

Each row of the stream tells of up to two events of a patient: a discharge and a follow-up. State holds one
small row per patient with the latest discharge and the first follow-up. The clock is the latest event day seen,
up to the day the stream is to stop at, so a mistyped date far in the future doesn't move it.

Every micro-batch publishes the alerts that stand once its rows have arrived: those of all patients whose due
date the clock has passed without a follow-up, also of patients the batch doesn't name. Rows may arrive in any order; none
is dropped as late, and a follow-up that took place in time but arrives after its patient's alert withdraws it. A
restart writes the same batch again rather than twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstat.schema import FOLLOWUP_DAYS
from wardstat.streaming.snapshots import publish, read_latest, snapshot_path
from wardstat.streaming.state import start_with_state_on_disk

ALERTS = "patient_id long, diagnosis string, doctor string, discharge_date date, due_date date"


def patient_events(stream: DataFrame, last_day: datetime.date) -> DataFrame:
    """Per patient the latest discharge, the first follow-up and the latest event day up to `last_day`.

    Rows without a patient form a group of their own, which moves the clock only.
    """
    seen = F.greatest(*[F.when(F.col(c) <= F.lit(last_day), F.col(c)) for c in ("discharge_date", "followup_date")])
    discharge = F.when(F.col("discharge_date").isNotNull(), F.struct("discharge_date", "diagnosis", "doctor"))
    return stream.groupBy("patient_id").agg(
        F.max(discharge).alias("discharge"), F.min("followup_date").alias("followed"), F.max(seen).alias("seen")
    )


def overdue(patients: DataFrame, days: int) -> DataFrame:
    """The alerts for all `patients` whose due date is before the latest day seen of any of them."""
    clock = patients.agg(F.max("seen")).first()[0]
    due = F.date_add("discharge.discharge_date", days)
    waits = F.col("followed").isNull() | (F.col("followed") > F.col("due_date"))
    return (
        patients.where("patient_id is not null")
        .select("patient_id", "discharge.diagnosis", "discharge.doctor", "discharge.discharge_date", due.alias("due_date"), "followed")
        .where((F.col("due_date") < F.lit(clock)) & waits)
        .drop("followed")
    )


def start_followup_alerts(stream: DataFrame, sink: str, checkpoint: str, last_day: datetime.date, days: int = FOLLOWUP_DAYS, available_now: bool = True) -> StreamingQuery:
    """Raises an alert for each patient of the encounter `stream` who had no follow-up within `days` days.

    A patient discharged more than once counts by the latest discharge. A follow-up before the discharge
    counts as done.
    """

    def raise_alerts(patients: DataFrame, batch_id: int) -> None:
        publish(patients, f"{sink}/patients", batch_id)
        stored = patients.sparkSession.read.schema(patients.schema).parquet(snapshot_path(f"{sink}/patients", batch_id))
        publish(overdue(stored, days), sink, batch_id)

    writer = patient_events(stream, last_day).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(raise_alerts).queryName("followup_alerts")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_state_on_disk(stream.sparkSession, writer)


def followup_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that stand after the last batch."""
    return read_latest(spark, sink, ALERTS)
