"""File acceptance, full reload and incremental append against the sequential statement of the rules."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import brute_ingest as brute
from wardstat.plans import ingest, loading
from wardstat.schema import ENCOUNTER_COLUMNS
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import read_table, table_path

SCALES = ["sf0.001", "sf0.01", "odd"]


def _inputs(spark, tables):
    return read_table(spark, tables, "csv_files"), read_table(spark, tables, "encounter_rows")


def _store(spark):
    return EncounterStore(spark, tempfile.mkdtemp(prefix="store-"))


@pytest.mark.parametrize("scale", SCALES)
def test_rejections_match_sequential_rules(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    files, lines = _inputs(spark, tables)
    enc = read_table(spark, tables, "encounters")
    stored = {r[0] for r in enc.select("patient_id").collect()}
    expected = brute.decide(files.toPandas(), lines.toPandas(), stored)
    got = {
        r["source_file"]: (r["lines"], list(r["reasons"]))
        for r in ingest.rejected_files_report(files, lines, enc).collect()
    }
    want = {f: (n, reasons) for f, (ok, reasons, n) in expected.items() if not ok}
    assert got == want
    quality = {r["source_file"]: r["accepted"] for r in ingest.file_quality_report(files, lines, enc).collect()}
    assert quality == {f: ok for f, (ok, _, _) in expected.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_full_reload_holds_lines_of_accepted_files(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    files, lines = _inputs(spark, tables)
    expected = brute.decide(files.toPandas(), lines.toPandas(), None)
    ok_files = {f for f, (ok, _, _) in expected.items() if ok}
    raw = lines.toPandas()
    raw = raw[raw.source_file.isin(ok_files)]
    table = loading.load_encounter_files(_store(spark), files, lines)
    assert table.columns == ENCOUNTER_COLUMNS
    got = {r["patient_id"]: r for r in table.collect()}
    assert len(got) == len(raw) == table.count()
    for r in raw.to_dict("records"):
        row = got[brute.key(r["patient_id"])]
        assert row["admit_date"] == brute.parse_date(r["admit_date"])
        assert row["followup_date"] == brute.parse_date(r["followup_date"])
        assert row["billing_amount"] == brute.amount(r["billing_amount"])
        for c in ("diagnosis", "doctor"):
            v = None if brute.blank(r[c]) else r[c]
            assert (row[c] or "").lower() == (v or "").lower()
    for c in ("diagnosis", "bed_occupancy", "test", "doctor"):
        spell = table.where(F.col(c).isNotNull()).groupBy(F.lower(c)).agg(F.countDistinct(c).alias("n"))
        assert spell.where("n > 1").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_append_adds_accepted_lines_once(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    files, lines = _inputs(spark, tables)
    enc = read_table(spark, tables, "encounters")
    stored = {r[0] for r in enc.select("patient_id").collect()}
    expected = brute.decide(files.toPandas(), lines.toPandas(), stored)
    n_new = sum(n for ok, _, n in expected.values() if ok)
    store = _store(spark)
    store.initialize(base_segment=table_path(tables, "encounters"))
    first = loading.append_encounter_files(store, files, lines)
    assert first.count() == enc.count() + n_new
    assert first.select("patient_id").distinct().count() == first.count()
    assert enc.select(*ENCOUNTER_COLUMNS).exceptAll(first).count() == 0
    stored_spelling = {
        r["k"]: r["s"] for r in enc.where(F.col("doctor").isNotNull()).groupBy(F.lower("doctor").alias("k")).agg(F.min("doctor").alias("s")).collect()
    }
    new_rows = first.join(enc.select("patient_id"), "patient_id", "left_anti")
    for r in new_rows.where(F.col("doctor").isNotNull()).select("doctor").distinct().collect():
        if r["doctor"].lower() in stored_spelling:
            assert r["doctor"] == stored_spelling[r["doctor"].lower()]
    again = loading.append_encounter_files(store, files, lines)
    assert again.count() == first.count()
    accepted = {r["source_file"] for r in store.loaded_files().collect()}
    assert accepted == {f for f, (ok, _, _) in expected.items() if ok}


def test_failed_commit_leaves_table(spark, data_dir, monkeypatch):
    tables = f"{data_dir}/sf0.001"
    files, lines = _inputs(spark, tables)
    store = _store(spark)
    store.initialize(base_segment=table_path(tables, "encounters"))
    before = store.table().count()

    def refuse(commit):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(store, "_write_commit", refuse)
    with pytest.raises(RuntimeError):
        loading.append_encounter_files(store, files, lines)
    monkeypatch.undo()
    assert store.table().count() == before
    after = loading.append_encounter_files(store, files, lines)
    assert after.count() > before


HEADER = "Patient_ID,Admit_Date,Discharge_Date,Diagnosis,Bed_Occupancy,Test,Doctor,Followup Date,Feedback,Billing Amount,Health Insurance Amount"


LINE_COLUMNS = (
    "source_file string, patient_id string, admit_date string, discharge_date string, diagnosis string, "
    "bed_occupancy string, test string, doctor string, followup_date string, feedback string, "
    "billing_amount string, health_insurance_amount string, extra_fields array<string>"
)
FILE_COLUMNS = "source_file string, received_at timestamp_ntz, header string"


def _line(f, pid, admit="2023-01-01", bill="100", diag="Flu", doctor="Dr. A"):
    return (f, pid, admit, "2023-01-03", diag, "General", "MRI", doctor, "2023-02-01", "4.5", bill, "90", None)


def test_conflicts_resolve_in_arrival_order(spark):
    # Made-up files for the test: a chain where acceptance depends on earlier decisions.
    t = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [
            ("a.csv", t, HEADER),                             # bad date: rejected, so it blocks nothing
            ("b.csv", t + dt.timedelta(hours=1), HEADER),     # shares key 1 with a: accepted
            ("c.csv", t + dt.timedelta(hours=2), HEADER),     # shares key 2 with b: known_key
            ("d.csv", t + dt.timedelta(hours=2), HEADER),     # same time as c, sorts after: shares 3 with c only
            ("e.csv", t + dt.timedelta(hours=3), HEADER + ",Ward"),  # extra column
            ("f.csv", t + dt.timedelta(hours=4), HEADER),     # no lines at all
            ("g.csv", t + dt.timedelta(hours=5), HEADER),     # key 9 stored already
            ("h.csv", t + dt.timedelta(hours=6), HEADER),     # doubled key and a bad amount
        ],
        "source_file string, received_at timestamp_ntz, header string",
    )
    lines = spark.createDataFrame(
        [
            _line("a.csv", "1", admit="2023-02-30"),
            _line("b.csv", "1"), _line("b.csv", "2"),
            _line("c.csv", "2"), _line("c.csv", "3"),
            _line("d.csv", "3", diag="FLU"), _line("d.csv", "4", doctor="DR. A"),
            _line("e.csv", "5"),
            _line("g.csv", "9"),
            _line("h.csv", "7"), _line("h.csv", "7", bill="Rs. 40"),
        ],
        LINE_COLUMNS,
    )
    stored = spark.createDataFrame([(9,)], "patient_id long")
    decided = {r["source_file"]: (r["accepted"], list(r["reasons"])) for r in ingest.decide_files(files, lines, stored).collect()}
    expected = brute.decide(files.toPandas(), lines.toPandas(), {9})
    assert decided == {f: (ok, reasons) for f, (ok, reasons, _) in expected.items()}
    assert decided["b.csv"] == (True, [])
    assert decided["c.csv"] == (False, ["known_key"])
    assert decided["d.csv"] == (True, [])
    assert decided["f.csv"] == (True, [])
    assert decided["h.csv"] == (False, ["bad_number", "repeated_key"])
    table = loading.load_encounter_files(_store(spark), files, lines)
    rows = {r["patient_id"]: r for r in table.collect()}
    assert set(rows) == {1, 2, 3, 4, 9}
    assert {rows[k]["diagnosis"] for k in rows} == {"FLU"} or {rows[k]["diagnosis"] for k in rows} == {"Flu"}


def test_long_chain_of_overlapping_files(spark):
    # Made-up daily exports: each repeats three patients of the day before.
    files = spark.createDataFrame([(f"{i:02}.csv", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), HEADER) for i in range(40)], FILE_COLUMNS)
    lines = spark.createDataFrame([_line(f"{i:02}.csv", str(i * 3 + k)) for i in range(40) for k in range(6)], LINE_COLUMNS)
    decided = {r["source_file"]: (r["accepted"], list(r["reasons"])) for r in ingest.decide_files(files, lines, None).collect()}
    expected = brute.decide(files.toPandas(), lines.toPandas(), None)
    assert decided == {f: (ok, reasons) for f, (ok, reasons, _) in expected.items()}


def test_merge_takes_the_newest_line_per_patient(spark):
    # Made-up corrections of stored patients 1 to 4.
    day = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([("b.csv", day, HEADER), ("a.csv", day, "?"), ("c.csv", day + dt.timedelta(days=1), HEADER)], FILE_COLUMNS)
    lines = spark.createDataFrame(
        [
            _line("a.csv", "1", bill="10"), _line("b.csv", "1", bill="20"),  # same arrival: the greater name wins
            _line("b.csv", "2", bill="30"), _line("c.csv", "2", bill=None), _line("c.csv", "2", bill="NA"),  # one typed row
            _line("b.csv", "3", bill="40"), _line("c.csv", "3", bill="50"), _line("c.csv", "3", bill="60"),  # c differs: b stands
            _line("c.csv", "4", admit="2023-02-30"), _line("c.csv", None),
            _line("c.csv", "6", diag=" Flu "), _line("other.csv", "7"),
        ],
        LINE_COLUMNS,
    )
    store = _store(spark)
    old = loading.load_encounter_files(
        store,
        spark.createDataFrame([("0.csv", day, HEADER)], FILE_COLUMNS),
        spark.createDataFrame([_line("0.csv", str(k), bill="1") for k in range(1, 6)], LINE_COLUMNS),
    )
    assert old.count() == 5
    for _ in range(2):
        merged = loading.merge_corrected_encounters(store, files, lines).collect()
        assert sorted((r.patient_id, r.billing_amount) for r in merged) == [(1, 20), (2, None), (3, 40), (4, 1), (5, 1), (6, 100)]
        assert {r.diagnosis for r in merged if r.patient_id == 6} == {" Flu "}
    left_out = spark.read.parquet(f"{store.root}/left_out/*").select("source_file", "patient_id", "reasons").distinct().collect()
    assert sorted((r.source_file, r.patient_id or "", r.reasons) for r in left_out) == [
        ("c.csv", "", ["blank_key"]), ("c.csv", "3", ["differing_rows"]), ("c.csv", "4", ["bad_date"]),
    ]
