"""Loads keep what grows with the lines away from the driver."""

import datetime
import tempfile

from pyspark.sql import functions as F

from wardstat.plans import ingest, misspellings
from wardstat.plans.ingest import typed_lines, unify_spellings
from wardstat.plans.loading import load_encounter_files, newest_rows
from wardstat.schema import ENCOUNTER_COLUMNS
from wardstat.sources.store import EncounterStore


def test_full_reload_broadcasts_no_keys(spark):
    """300,000 made-up lines in three files: the third holds one key of the first and is rejected."""
    folder = tempfile.mkdtemp(prefix="load-sizes-")
    n = 100_000
    key = F.when(F.col("id") == 3 * n - 1, 0).otherwise(F.col("id")).cast("string")
    fields = [key.alias("patient_id"), *[F.lit(None).cast("string").alias(c) for c in ENCOUNTER_COLUMNS[1:]]]
    spark.range(3 * n).select(F.concat(F.lit("f"), (F.col("id") / n).cast("int")).alias("source_file"), *fields).write.parquet(f"{folder}/lines")
    files = [(f"f{i}", datetime.datetime(2024, 1, 1 + i), ",".join(ENCOUNTER_COLUMNS)) for i in range(3)]
    spark.createDataFrame(files, "source_file string, received_at timestamp_ntz, header string").write.parquet(f"{folder}/files")
    store = EncounterStore(spark, f"{folder}/store")
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1m", "spark.sql.maxBroadcastTableSize": "8m"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        table = load_encounter_files(store, spark.read.parquet(f"{folder}/files"), spark.read.parquet(f"{folder}/lines"))
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert table.count() == 2 * n
    assert [(r.source_file, r.reasons) for r in store.quarantined().collect()] == [("f2", ["known_key"])]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dictionary_is_broadcast(spark):
    """Made-up rows with two spellings per column: rows of one value are not gathered in one task."""
    folder = tempfile.mkdtemp(prefix="spellings-")
    text = F.when(F.col("id") % 2 == 0, "Flu").otherwise("FLU")
    rows = spark.range(100_000).select("id", *[text.alias(c) for c in ("diagnosis", "bed_occupancy", "test", "doctor")])
    rows.write.parquet(f"{folder}/rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        unified, dictionary = unify_spellings(spark.read.parquet(f"{folder}/rows"))
        assert "SortMergeJoin" not in _plan(unified)
        assert [tuple(r) for r in unified.select("diagnosis", "doctor").distinct().collect()] == [("FLU", "FLU")]
        dictionary.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merge_shuffles_lines_once(spark):
    """Made-up lines: patient 1 has a newer row, patient 2 differing rows in its only file."""
    lines = [("1", "Flu", 1), ("1", "Cold", 2), ("2", "Flu", 1), ("2", "Cold", 1)]
    sent = spark.createDataFrame(lines, "patient_id string, diagnosis string, source int")
    sent = sent.withColumns({c: F.lit(None).cast("string") for c in ENCOUNTER_COLUMNS if c not in sent.columns})
    newest = newest_rows(typed_lines(sent, F.col("source")))
    assert _plan(newest).count("Exchange") == 1
    got = {r.patient_id: (r.row and r.row.diagnosis, r.torn) for r in newest.collect()}
    assert got == {1: ("Cold", []), 2: (None, [1])}

def test_stored_keys_are_not_broadcast(spark):
    folder = tempfile.mkdtemp(prefix="stored-keys-")
    spark.range(1000).select(F.col("id").alias("patient_id")).write.parquet(f"{folder}/stored")
    keys = spark.createDataFrame([("a", 5), ("b", 2000)], "source_file string, _key long")
    holding = ingest._holding_stored_keys(keys, spark.read.parquet(f"{folder}/stored"))
    assert "Broadcast" not in _plan(holding)
    assert [r.source_file for r in holding.collect()] == ["a"]


def test_keys_are_dealt_out_by_number(spark, monkeypatch):
    """Made-up lines: key 7 comes twice in each file."""
    monkeypatch.setattr(ingest, "KEYS_PER_TASK", 10)
    lines = spark.createDataFrame([(f, str(k)) for f in "ab" for k in [*range(19 * (f == "a")), 7] + [7] * (f == "b")], "source_file string, patient_id string")
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in ENCOUNTER_COLUMNS if c not in lines.columns})
    tasks = ingest._key_tasks(lines)
    pairs = ingest._file_keys(ingest.line_flags(lines), tasks)
    assert pairs.rdd.getNumPartitions() == tasks == 3
    stored = spark.createDataFrame([(3,)], "patient_id long")
    found = ingest.key_violations(lines, stored).collect()
    assert sorted(tuple(r) for r in found) == [(3, "stored", 1, 1), (7, "repeated", 4, 2)]


def test_shared_keys_are_found_once(spark):
    """However many steps settle which files win, the keys that files share are worked out a single time."""
    worked_out = spark.sparkContext.accumulator(0)

    def seen(key):
        worked_out.add(1)
        return key

    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3)], "_key long, _ord int").repartition(2)
    losing = ingest._resolve_conflicts(rows.select(F.udf(seen, "long")("_key").alias("_key"), "_ord"))
    assert [r._ord for r in losing.collect()] == [2]
    assert worked_out.value == 4


def test_shortened_spellings_are_not_broadcast(spark):
    """Made-up lines with one misspelt diagnosis."""
    folder = tempfile.mkdtemp(prefix="misspellings-")
    lines = spark.createDataFrame([("Asthma",), ("Asthma",), ("Astma",), ("Flu",)], "diagnosis string")
    lines.withColumns({c: F.lit(None).cast("string") for c in ("bed_occupancy", "test", "doctor")}).write.parquet(f"{folder}/lines")
    hints = misspellings.suggest_spelling_corrections(spark.read.parquet(f"{folder}/lines"))
    assert "Broadcast" not in _plan(hints)
    assert [tuple(r) for r in hints.collect()] == [("diagnosis", "astma", "asthma", 1, 1, 2)]
