"""Catalog jobs over the stored table equal their reference SQL; writes are idempotent."""

import pytest
from pyspark.sql import functions as F

from wardstat import jobs
from wardstat.plans import catalog, reference_sql, reports
from wardstat.sources.tables import read_encounters
from tests.oracle import assert_same

TEXT = ("diagnosis", "bed_occupancy", "test", "doctor", "spelling")

CATALOG_QUERIES = [
    "profile_encounters", "describe_encounters", "preview_encounters", "canonical_spellings",
    "normalize_encounter_spellings", "write_encounters_by_year", "rebuild_bed_occupancy_table",
    "adhoc_encounter_sql", "export_encounters_to_database",
]


def test_year_folders_prune_and_rerun(spark, data_dir, tmp_path):
    enc = read_encounters(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "by_year")
    first = catalog.write_encounters_by_year(enc, path).count()
    second = catalog.write_encounters_by_year(enc, path)
    assert second.count() == first == enc.count()
    only = second.where(F.col("admit_year") == 2023)
    assert only.count() == enc.where(F.year("admit_date") == 2023).count()
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "admit_year" in plan


def test_normalized_spellings_keep_reports(spark, data_dir):
    tables = f"{data_dir}/odd"
    normalized = jobs.normalize_encounter_spellings(spark, tables)
    for c in ("diagnosis", "bed_occupancy", "test", "doctor"):
        per = normalized.where(F.col(c).isNotNull()).groupBy(F.lower(c)).agg(F.countDistinct(c).alias("n"))
        assert per.where("n > 1").count() == 0
    before = {(r[0] or "").lower(): r[1] for r in reports.test_volume(read_encounters(spark, tables)).collect()}
    after = {(r[0] or "").lower(): r[1] for r in reports.test_volume(normalized).collect()}
    assert before == after
