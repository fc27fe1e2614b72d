"""Streaming ingest: delivered files arrive as a stream and each is loaded or quarantined.

The stream carries `csv_files` rows (one per delivered file) in arrival order; a file's lines are
looked up in the lines table, which is opened anew for every micro-batch. A file's row must land
after its lines. Each micro-batch runs the incremental load on its files, so the
rules, the arrival order and the known-key check are exactly those of the batch append. The
query's checkpoint records which batches ran; the store records which files were decided, so a
batch replayed after a restart finds its files done and appends nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstat.plans.loading import append_encounter_files
from wardstat.sources.store import EncounterStore

FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("header", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Delivered-file rows read from the Parquet files landing in `source`, oldest first."""
    return (
        spark.readStream.schema(FILES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def start_file_ingest(
    files: DataFrame,
    read_lines: Callable[[], DataFrame],
    store: EncounterStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the query that appends each micro-batch's accepted files to `store`.

    read_lines opens the lines table; it is called for each batch, so lines delivered since count.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        append_encounter_files(store, batch, read_lines())

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).queryName("file_ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
