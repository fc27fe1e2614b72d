"""Loads and exports that fail midway, late lines, and totals and amounts at their limits."""

import uuid

import pytest
from pyspark.sql import functions as F

from wardstat.functions.exprs import rating_hundredths
from wardstat.functions.parsing import amount_value
from wardstat.plans import findings, reports
from wardstat.plans.loading import append_encounter_files, load_encounter_files
from wardstat.schema import ENCOUNTER_SCHEMA
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import new_run_dir, read_table
from wardstat.streaming.ingest import file_stream, start_file_ingest


@pytest.fixture
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_unfinished_commit_is_not_read(spark, tables):
    store = EncounterStore(spark, new_run_dir(spark, "store"))
    store.initialize(f"{tables}/encounters.parquet")
    rows = store.table().count()
    store._fs.create(store._Path(f"{store.root}/_commits/0000000001.json.x.draft"), False).close()
    assert store.table().count() == rows
    with pytest.raises(Exception, match="exist"):
        store._write_commit(store.latest())


def test_second_reload_replaces_the_first(spark, tables):
    store = EncounterStore(spark, new_run_dir(spark, "store"))
    files, lines = read_table(spark, tables, "csv_files"), read_table(spark, tables, "encounter_rows")
    counts = []
    for _ in range(2):
        load_encounter_files(store, files, lines)
        counts.append((store.table().count(), store.quarantined().count(), store.loaded_files().count()))
    assert counts[0] == counts[1]


def test_stream_reads_lines_delivered_after_it_began(spark, tables):
    run = new_run_dir(spark, "late")
    files, lines = read_table(spark, tables, "csv_files").orderBy("received_at", "source_file"), read_table(spark, tables, "encounter_rows")
    names = [x.source_file for x in files.select("source_file").collect()]
    stored, streamed = (EncounterStore(spark, f"{run}/{x}") for x in ("batch", "stream"))
    append_encounter_files(stored, files, lines)
    for part in (names[:3], names[3:]):
        arrived = F.col("source_file").isin(part)
        lines.filter(arrived).write.mode("append").parquet(f"{run}/lines")
        files.filter(arrived).coalesce(1).write.mode("append").parquet(f"{run}/files")
        query = start_file_ingest(file_stream(spark, f"{run}/files"), lambda: spark.read.parquet(f"{run}/lines"), streamed, f"{run}/checkpoint")
        query.awaitTermination()
    # A spelling once stored stays, so which one a group shows depends on the order of loads.
    assert sorted(str(x).lower() for x in streamed.table().collect()) == sorted(str(x).lower() for x in stored.table().collect())


@pytest.mark.parametrize(
    "totals",
    [
        findings.bed_type_totals,
        findings.revenue_totals,
        lambda enc: findings.season_totals(reports.seasonal_admissions(enc)),
        lambda enc: findings.coverage_totals(reports.insurance_coverage(enc)),
    ],
)
def test_an_empty_table_has_a_grand_total(spark, totals):
    assert [x.level for x in totals(spark.createDataFrame([], ENCOUNTER_SCHEMA)).collect()] == ["all"]


def test_numbers_at_their_limits(spark):
    amounts = spark.createDataFrame([("0.49999999999",), ("0.5",), ("-0.5",), ("7.",)], "x string")
    assert [x[0] for x in amounts.select(amount_value("x")).collect()] == [0, 1, -1, 7]
    assert spark.range(1).select(rating_hundredths(F.lit(200000000.0).cast("float"))).first()[0] == 20000000000
