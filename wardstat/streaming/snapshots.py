"""Publishing a streaming aggregate's current result as Parquet snapshots.

Each micro-batch writes the complete result to `<sink>/batch_id=<n>`; a replayed batch after a
restart overwrites its own folder with the same rows, so publishing is idempotent. Readers take
the highest batch whose write committed (its `_SUCCESS` marker exists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id:012d}"


def publish(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(sink, batch_id))


def committed_snapshots(spark: SparkSession, sink: str) -> list[str]:
    """Paths of all committed snapshots below `sink`, oldest first."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    root = Path(sink)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(root)
        if s.isDirectory()
        and s.getPath().getName().startswith("batch_id=")
        and fs.exists(Path(s.getPath(), "_SUCCESS"))
    )


def latest_snapshot(spark: SparkSession, sink: str) -> str | None:
    """Path of the newest committed snapshot below `sink`, or None."""
    done = committed_snapshots(spark, sink)
    return done[-1] if done else None


def read_latest(spark: SparkSession, sink: str, schema) -> DataFrame:
    path = latest_snapshot(spark, sink)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
