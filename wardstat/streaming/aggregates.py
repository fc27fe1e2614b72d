"""Reports kept current while encounter rows arrive as a stream.

The source is a folder of Parquet files with the encounter schema; files may arrive in any
order and hold rows of any admission date. Aggregation state lives in the query's checkpoint,
without a watermark, so a row admitted long ago still updates its month when it arrives. The
state holds one entry per group (months, bed types, doctors and years: bounded), except for
the distinct-patient count, which must remember each (year, doctor, patient) it has seen.

Every micro-batch publishes the complete current result (see `snapshots`), so the published
figures are always those of every row read so far, and a restart from the checkpoint neither
loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstat.functions.exprs import admit_year, exact_ratio, month_key, rating_hundredths
from wardstat.schema import ENCOUNTER_SCHEMA
from wardstat.streaming.snapshots import publish, read_latest
from wardstat.streaming.state import start_with_state_on_disk

MONTHLY_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("monthly_patient_admissions", T.LongType())]
)
BED_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("bed_occupancy", T.StringType()),
        T.StructField("total_monthly_admissions", T.LongType()),
        T.StructField("total_monthly_discharges", T.LongType()),
    ]
)
BED_SIDES_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("_k", T.StringType()),
        T.StructField("bed_occupancy", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
WORKLOAD_SCHEMA = T.StructType(
    [
        T.StructField("years", T.IntegerType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("patients_attended", T.LongType()),
        T.StructField("average_feedback", T.DoubleType()),
    ]
)
PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("years", T.IntegerType()),
        T.StructField("_k", T.StringType()),
        T.StructField("patients", T.LongType()),
    ]
)
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("years", T.IntegerType()),
        T.StructField("_k", T.StringType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("_fb", T.LongType()),
        T.StructField("_fb_n", T.LongType()),
    ]
)


def encounter_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Encounter rows read from the Parquet files landing in `source`."""
    return (
        spark.readStream.schema(ENCOUNTER_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _start(agg: DataFrame, sink: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: publish(df, sink, batch_id))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_state_on_disk(agg.sparkSession, writer)


def start_monthly_admissions(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Admissions per admit month, revised as rows for any month arrive."""
    agg = stream.groupBy(month_key("admit_date").alias("month")).agg(
        F.count("*").alias("monthly_patient_admissions")
    )
    return _start(agg, sink, checkpoint, "monthly_admissions", available_now)


def monthly_admissions_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, MONTHLY_SCHEMA).orderBy(F.col("month").asc_nulls_first())


def start_bed_flow(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Both sides of bed_flow in one stateful aggregate: each row counts once per side.

    A row yields an admission keyed by its admit month and a discharge keyed by its discharge
    month; the sides are matched when the published snapshot is read.
    """
    sides = stream.select(
        F.explode(
            F.array(
                F.struct(F.lit("a").alias("side"), month_key("admit_date").alias("month")),
                F.struct(F.lit("d").alias("side"), month_key("discharge_date").alias("month")),
            )
        ).alias("s"),
        "bed_occupancy",
    ).select("s.side", "s.month", "bed_occupancy")
    agg = sides.groupBy("side", "month", F.lower("bed_occupancy").alias("_k")).agg(
        F.min("bed_occupancy").alias("bed_occupancy"), F.count("*").alias("n")
    )
    return _start(agg, sink, checkpoint, "bed_flow", available_now)


def bed_flow_result(spark: SparkSession, sink: str) -> DataFrame:
    """The latest snapshot shaped as bed_flow: sides fully joined, a missing side 0."""
    snap = read_latest(spark, sink, BED_SIDES_SCHEMA)
    a = snap.where(F.col("side") == "a").alias("a")
    d = snap.where(F.col("side") == "d").alias("d")
    cond = (F.col("a.month") == F.col("d.month")) & (F.col("a._k") == F.col("d._k"))
    return (
        a.join(d, cond, "full")
        .select(
            F.coalesce("a.month", "d.month").alias("month"),
            F.coalesce("a.bed_occupancy", "d.bed_occupancy").alias("bed_occupancy"),
            F.coalesce("a.n", F.lit(0)).cast("long").alias("total_monthly_admissions"),
            F.coalesce("d.n", F.lit(0)).cast("long").alias("total_monthly_discharges"),
        )
        .orderBy(F.col("month").asc_nulls_first(), F.lower("bed_occupancy").asc_nulls_first())
    )


def start_doctor_workload(
    stream: DataFrame, patients_sink: str, ratings_sink: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries: distinct patients per (year, doctor) and rating sums per (year, doctor).

    The first drops repeated (year, folded doctor, patient) keys with streaming deduplication, so
    a patient seen again is counted once; the second sums ratings over every row. Each keeps its
    own checkpoint below `checkpoint`.
    """
    keyed = stream.select(
        admit_year().alias("years"),
        F.lower("doctor").alias("_k"),
        "doctor",
        "patient_id",
        rating_hundredths().alias("_fbh"),
        "feedback",
    )
    patients = (
        keyed.where(F.col("patient_id").isNotNull())
        .dropDuplicates(["years", "_k", "patient_id"])
        .groupBy("years", "_k")
        .agg(F.count("*").alias("patients"))
    )
    ratings = keyed.groupBy("years", "_k").agg(
        F.min("doctor").alias("doctor"), F.sum("_fbh").alias("_fb"), F.count("feedback").alias("_fb_n")
    )
    q1 = _start(patients, patients_sink, f"{checkpoint}/patients", "doctor_patients", available_now)
    q2 = _start(ratings, ratings_sink, f"{checkpoint}/ratings", "doctor_ratings", available_now)
    return q1, q2


def doctor_workload_result(spark: SparkSession, patients_sink: str, ratings_sink: str) -> DataFrame:
    """The latest snapshots joined into doctor_workload's shape."""
    p = read_latest(spark, patients_sink, PATIENTS_SCHEMA)
    r = read_latest(spark, ratings_sink, RATINGS_SCHEMA)
    cond = [r["years"].eqNullSafe(p["years"]), r["_k"].eqNullSafe(p["_k"])]
    return (
        r.join(p, cond, "left")
        .select(
            r["years"],
            r["doctor"],
            F.coalesce(p["patients"], F.lit(0)).cast("long").alias("patients_attended"),
            exact_ratio(r["_fb"], r["_fb_n"] * 100, 2).alias("average_feedback"),
        )
        .orderBy(F.col("years").asc_nulls_first(), F.col("patients_attended").desc(), F.lower("doctor").asc_nulls_first())
    )


def await_all(*queries: StreamingQuery) -> None:
    """Waits for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
