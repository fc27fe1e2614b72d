"""Monthly figures kept after loads equal those of the whole table, and stored key summaries miss no key."""

import tempfile

import pytest
from pyspark.sql import functions as F

from wardstat.operators.key_summary import build_key_summary, extend_key_summary, may_be_stored
from wardstat.plans.refresh import _figures, monthly_figures, partial_figures, refresh_figures, refresh_reports_after_load
from wardstat.plans.loading import append_encounter_files
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import read_table, table_path


def bag(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_figures_after_each_load(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    files, lines = read_table(spark, tables, "csv_files"), read_table(spark, tables, "encounter_rows")
    half = files.orderBy("received_at", "source_file").limit(files.count() // 2)
    revisions = []
    for parts in ([files], [half, files, files]):
        store = EncounterStore(spark, tempfile.mkdtemp(prefix="store-"))
        store.initialize(base_segment=table_path(tables, "encounters"))
        for part in parts:
            found = refresh_reports_after_load(store, part, lines)
            assert bag(monthly_figures(store).select("month", "admissions", "total_billing", "net_revenue")) == bag(_figures(store.table()))
        revisions.append(bag(found))
    assert revisions[0] == revisions[1]
    loaded = store.loaded_files().agg(F.sum("lines")).first()[0] or 0
    assert sum(x[2] for x in revisions[0]) == loaded


def test_refresh_catches_up_with_a_load_it_missed(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    files, lines = read_table(spark, tables, "csv_files"), read_table(spark, tables, "encounter_rows")
    store = EncounterStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.initialize(base_segment=table_path(tables, "encounters"))
    refresh_figures(store, lines)
    append_encounter_files(store, files, lines)
    refresh_figures(store, lines)
    before = partial_figures(store).count()
    refresh_figures(store, lines)
    assert partial_figures(store).count() == before
    assert bag(monthly_figures(store).select("month", "admissions", "total_billing", "net_revenue")) == bag(_figures(store.table()))


def test_key_summary(spark):
    keys = spark.range(0, 60_000, 2).withColumnRenamed("id", "patient_id")
    folder = tempfile.mkdtemp(prefix="keys-") + "/summary"
    build_key_summary(keys.union(spark.sql("select cast(null as long)")), "patient_id", folder)
    asked = spark.range(-10, 60_000).withColumnRenamed("id", "patient_id")
    found = may_be_stored(asked, "patient_id", folder).withColumn("there", F.expr("patient_id >= 0 and patient_id % 2 = 0"))
    counts = {(x.there, x.may_be_stored): x["count"] for x in found.groupBy("there", "may_be_stored").count().collect()}
    assert (True, False) not in counts and counts[False, True] <= 0.01 * 30_010
    assert extend_key_summary(spark.range(70_001, 76_001).withColumnRenamed("id", "patient_id"), "patient_id", folder)
    both = keys.union(spark.range(70_001, 76_001))
    assert may_be_stored(both, "patient_id", folder).where("not may_be_stored").count() == 0
    assert not extend_key_summary(keys, "patient_id", folder)


def test_empty_key_summary(spark):
    folder = tempfile.mkdtemp(prefix="keys-") + "/summary"
    none = spark.createDataFrame([], "patient_id long")
    build_key_summary(none, "patient_id", folder)
    assert may_be_stored(spark.range(5).withColumnRenamed("id", "patient_id"), "patient_id", folder).where("may_be_stored").count() == 0
    assert extend_key_summary(spark.createDataFrame([(7,)], "patient_id long"), "patient_id", folder)
    assert may_be_stored(spark.range(9).withColumnRenamed("id", "patient_id"), "patient_id", folder).where("may_be_stored and patient_id = 7").count() == 1
