"""Recalling files leaves the table that a load without them would have given."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_loading import FILE_COLUMNS, HEADER, LINE_COLUMNS, _line
from wardstat import jobs
from wardstat.plans import loading, refresh
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import new_run_dir, read_encounters, read_table, table_path

DAY = dt.datetime(2024, 1, 1)


def _rows(table):
    """Rows without regard to case, since the order of loads decides which spelling a value takes."""
    return sorted(str(tuple(r)).lower() for r in table.collect())


def _without(spark, tables, names):
    store = EncounterStore(spark, new_run_dir(spark, "store"))
    store.initialize(table_path(tables, "encounters"))
    files = read_table(spark, tables, "csv_files").where(~F.col("source_file").isin(names))
    loading.append_encounter_files(store, files, read_table(spark, tables, "encounter_rows"))
    return store


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_a_load_without_the_files(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    loaded = _without(spark, tables, [])
    first = [r.source_file for r in loaded.loaded_files().orderBy("received_at", "source_file").take(1)]
    assert _rows(jobs.withdraw_delivered_files(spark, tables)) == _rows(_without(spark, tables, first).table())
    assert _rows(jobs.withdraw_delivered_files(spark, tables, [])) == _rows(loaded.table())
    every = [r.source_file for r in read_table(spark, tables, "csv_files").collect()]
    assert _rows(jobs.withdraw_delivered_files(spark, tables, every)) == _rows(read_encounters(spark, tables))


def test_blocked_files_come_in_and_later_loads_skip_the_recalled(spark):
    # Made-up files: b repeats a key of a, c one of b; d comes with a second load.
    names = ["a.csv", "b.csv", "c.csv", "d.csv"]
    files = spark.createDataFrame([(n, DAY + dt.timedelta(hours=i), HEADER) for i, n in enumerate(names)], FILE_COLUMNS)
    lines = spark.createDataFrame(
        [_line("a.csv", "1"), _line("b.csv", "1", bill="5"), _line("b.csv", "2", bill="5"), _line("c.csv", "2"), _line("d.csv", "4")], LINE_COLUMNS
    )
    store = EncounterStore(spark, new_run_dir(spark, "store"))
    store.initialize()
    loading.append_encounter_files(store, files.where("source_file < 'd'"), lines)
    refresh.refresh_figures(store, lines)
    loading.append_encounter_files(store, files, lines)
    assert sorted(r.patient_id for r in store.table().collect()) == [1, 2, 4]
    for _ in range(2):
        table = loading.withdraw_delivered_files(store, files, lines, ["a.csv"])
        assert sorted((r.patient_id, r.billing_amount) for r in table.collect()) == [(1, 5), (2, 5), (4, 100)]
    assert [r.source_file for r in store.quarantined().collect()] == ["c.csv"]
    commit = store.latest().number
    loading.append_encounter_files(store, files, lines)
    assert store.latest().number == commit
    refresh.refresh_figures(store, lines)
    assert [(r.admissions, r.total_billing) for r in refresh.monthly_figures(store).collect()] == [(3, 110)]
    assert sorted(r.patient_id for r in loading.load_encounter_files(store, files, lines).collect()) == [1, 2, 4]


def test_rewritten_rows_cannot_be_withdrawn(spark):
    files = spark.createDataFrame([("a.csv", DAY, HEADER)], FILE_COLUMNS)
    lines = spark.createDataFrame([_line("a.csv", "1")], LINE_COLUMNS)
    store = EncounterStore(spark, new_run_dir(spark, "store"))
    loading.load_encounter_files(store, files, lines)
    store.rewrite(store.table())
    with pytest.raises(ValueError, match="rewritten"):
        loading.withdraw_delivered_files(store, files, lines, ["a.csv"])
