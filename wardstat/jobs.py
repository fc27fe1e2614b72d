"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads what it needs from `<tables_dir>/<table>.parquet`, runs one plan, and returns the
result as a lazy DataFrame; jobs that write tables return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.functions.parsing import key_value
from wardstat.operators.key_summary import build_key_summary, may_be_stored
from wardstat.plans import (
    catalog,
    charts,
    dashboard,
    findings,
    ingest,
    loading,
    misspellings,
    percentiles,
    planning,
    refresh,
    release,
    reports,
    scorecards,
    trends,
)
from wardstat.schema import ENCOUNTER_COLUMNS
from wardstat.sources import jdbc
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import new_run_dir, read_encounters, read_table, table_path

# Catalog database the loads publish the encounter table in.
DATABASE = "hospital"


def _enc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_encounters(spark, tables_dir)


def monthly_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_admissions(_enc(spark, tables_dir))


def top_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_diagnoses(_enc(spark, tables_dir))


def bed_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bed_flow(_enc(spark, tables_dir))


def length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_of_stay(_enc(spark, tables_dir))


def average_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_stay(_enc(spark, tables_dir))


def seasonal_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seasonal_admissions(_enc(spark, tables_dir))


def tests_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tests_by_diagnosis(_enc(spark, tables_dir))


def distinct_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_tests(_enc(spark, tables_dir))


def billing_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billing_by_diagnosis(_enc(spark, tables_dir))


def insurance_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.insurance_coverage(_enc(spark, tables_dir))


def top_rated_doctors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_rated_doctors(_enc(spark, tables_dir))


def test_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.test_volume(_enc(spark, tables_dir))


def followup_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.followup_compliance(_enc(spark, tables_dir))


def doctor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.doctor_workload(_enc(spark, tables_dir))


def followup_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.followup_timeliness(_enc(spark, tables_dir))


def monthly_diagnosis_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_diagnosis_trend(_enc(spark, tables_dir))


def followup_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.followup_delay_distribution(_enc(spark, tables_dir))


def doctor_diagnosis_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.doctor_diagnosis_mix(_enc(spark, tables_dir))


def bed_occupancy_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.bed_occupancy_levels(_enc(spark, tables_dir))


def lab_demand_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lab_demand_by_year(_enc(spark, tables_dir))


def doctor_recovery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.doctor_recovery_time(_enc(spark, tables_dir))


def net_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.net_revenue_by_year(_enc(spark, tables_dir))


def bed_admissions_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.bed_admissions_matrix(bed_flow(spark, tables_dir))


def bed_discharges_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.bed_discharges_matrix(bed_flow(spark, tables_dir))


def diagnosis_test_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.diagnosis_test_points(tests_by_diagnosis(spark, tables_dir))


def billing_for_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.billing_for_year(billing_by_diagnosis(spark, tables_dir))


def workload_for_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of other years are not read."""
    years = [2023]
    return charts.workload_for_years(reports.doctor_workload(charts.admitted_in(_enc(spark, tables_dir), years)), years)


def diagnosis_share_of_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.diagnosis_share_of_top(top_diagnoses(spark, tables_dir))


def bed_flow_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.bed_flow_segments(bed_flow(spark, tables_dir))


def seasonal_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.seasonal_segments(seasonal_admissions(spark, tables_dir))


def workload_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of other years are not read."""
    years = (2022, 2024)
    return charts.workload_segments(reports.doctor_workload(charts.admitted_in(_enc(spark, tables_dir), years)), years)


def coverage_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.coverage_series(insurance_coverage(spark, tables_dir))


def timeliness_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.timeliness_series(followup_timeliness(spark, tables_dir))


def lab_demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.lab_demand_series(lab_demand_by_year(spark, tables_dir))


def admission_month_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.admission_month_extremes(monthly_admissions(spark, tables_dir))


def stay_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.stay_extremes(length_of_stay(spark, tables_dir))


def billing_extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.billing_extremes_by_year(billing_by_diagnosis(spark, tables_dir))


def test_volume_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.test_volume_extremes(test_volume(spark, tables_dir))


def recovery_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.recovery_extremes(doctor_recovery_time(spark, tables_dir))


def bed_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.bed_type_totals(_enc(spark, tables_dir))


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.season_totals(seasonal_admissions(spark, tables_dir))


def coverage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.coverage_totals(insurance_coverage(spark, tables_dir))


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.revenue_totals(_enc(spark, tables_dir))


def diagnosis_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.diagnosis_scorecard(_enc(spark, tables_dir))


def doctor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.doctor_scorecard(_enc(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.monthly_kpis(_enc(spark, tables_dir))


def yearly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.yearly_kpis(_enc(spark, tables_dir))


def approx_doctor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.approx_doctor_workload(_enc(spark, tables_dir))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def read_encounter_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_encounter_csv(_table(spark, tables_dir, "encounter_rows"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_headers(_table(spark, tables_dir, "csv_files"))


def parse_encounter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_encounter_dates(_table(spark, tables_dir, "encounter_rows"))


def bad_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.bad_date_values(_table(spark, tables_dir, "encounter_rows"))


def profile_encounter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.profile_encounter_rows(_table(spark, tables_dir, "encounter_rows"))


def line_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.line_problems(_table(spark, tables_dir, "encounter_rows"), _enc(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.key_violations(_table(spark, tables_dir, "encounter_rows"), _enc(spark, tables_dir))


def rejected_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.rejected_files_report(
        _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows"), _enc(spark, tables_dir)
    )


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.file_quality_report(
        _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows"), _enc(spark, tables_dir)
    )


def load_encounter_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of all delivered files into a new store below the shared work folder."""
    store = EncounterStore(spark, new_run_dir(spark, "encounter-store"))
    return loading.load_encounter_files(
        store, _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows"), DATABASE
    )


def append_encounter_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load of all delivered files onto the stored encounter table.

    The store starts from the given encounter table as its first segment (no copy is made).
    """
    store = EncounterStore(spark, new_run_dir(spark, "encounter-store"))
    store.initialize(base_segment=table_path(tables_dir, "encounters"))
    return loading.append_encounter_files(
        store, _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows")
    )


def withdraw_delivered_files(spark: SparkSession, tables_dir: str, withdrawn: list[str] | None = None) -> DataFrame:
    """Loads all delivered files onto the given encounter table, then takes some back out; by default the first one loaded."""
    store = EncounterStore(spark, new_run_dir(spark, "encounter-store"))
    store.initialize(base_segment=table_path(tables_dir, "encounters"))
    files, lines = _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows")
    loading.append_encounter_files(store, files, lines)
    if withdrawn is None:
        withdrawn = [r.source_file for r in store.loaded_files().orderBy("received_at", "source_file").take(1)]
    return loading.withdraw_delivered_files(store, files, lines, withdrawn)


def profile_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.profile_encounters(_enc(spark, tables_dir))


def describe_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.describe_encounters(_enc(spark, tables_dir))


def preview_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.preview_encounters(_enc(spark, tables_dir))


def canonical_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.canonical_spellings(_enc(spark, tables_dir))


def normalize_encounter_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalizes spellings in a store that starts from the given encounter table."""
    store = EncounterStore(spark, new_run_dir(spark, "encounter-store"))
    store.initialize(base_segment=table_path(tables_dir, "encounters"))
    return catalog.normalize_encounter_spellings(store)


def write_encounters_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.write_encounters_by_year(_enc(spark, tables_dir), new_run_dir(spark, "encounters-by-year"))


def rebuild_bed_occupancy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    return catalog.rebuild_bed_occupancy_table(_enc(spark, tables_dir), f"{DATABASE}.{catalog.BED_TABLE}")


def adhoc_encounter_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.adhoc_encounter_sql(spark, _enc(spark, tables_dir))


def export_encounters_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the encounter table to a table of a fresh embedded database and reads it back."""
    url = jdbc.embedded_database_url()
    jdbc.write_jdbc(_enc(spark, tables_dir), url, "encounters")
    return jdbc.read_jdbc(spark, url, "encounters").select(*ENCOUNTER_COLUMNS)


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report-page run: bed table rebuilt, every dataset written below a fresh run folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    return dashboard.run_all_reports(
        _enc(spark, tables_dir), new_run_dir(spark, "report-run"), f"{DATABASE}.{catalog.BED_TABLE}"
    )


def merge_corrected_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all delivered lines into a store that starts from the given encounter table."""
    store = EncounterStore(spark, new_run_dir(spark, "encounter-store"))
    store.initialize(base_segment=table_path(tables_dir, "encounters"))
    return loading.merge_corrected_encounters(
        store, _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows")
    )


def recreate_encounter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.recreate_encounter_table(_enc(spark, tables_dir), DATABASE)


def dashboard_filter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    return dashboard.dashboard_filter_summary(_enc(spark, tables_dir), f"{DATABASE}.{dashboard.FILTER_TABLE}")


def forecast_monthly_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.forecast_monthly_admissions(_enc(spark, tables_dir))


def predict_length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.predict_length_of_stay(_enc(spark, tables_dir))


def implausible_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.implausible_encounters(_enc(spark, tables_dir))


def refresh_reports_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all delivered files onto the given encounter table and shows which months each revised."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    store = EncounterStore(spark, new_run_dir(spark, "encounter-store"))
    store.initialize(base_segment=table_path(tables_dir, "encounters"))
    return refresh.refresh_reports_after_load(
        store, _table(spark, tables_dir, "csv_files"), _table(spark, tables_dir, "encounter_rows"), f"{DATABASE}.monthly_figures"
    )


def screen_delivered_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered patient key, and whether a stored summary of the loaded keys may hold it."""
    folder = new_run_dir(spark, "key-summary")
    build_key_summary(_enc(spark, tables_dir), "patient_id", folder)
    keys = _table(spark, tables_dir, "encounter_rows").select(key_value("patient_id").alias("patient_id"))
    return may_be_stored(keys.where("patient_id is not null").distinct(), "patient_id", folder)


def suggest_spelling_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspellings.suggest_spelling_corrections(_table(spark, tables_dir, "encounter_rows"))


def stay_and_billing_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the monthly summaries, then answers the year 2023 from them."""
    folder = new_run_dir(spark, "monthly-sketches")
    percentiles.write_monthly_sketches(_enc(spark, tables_dir), folder)
    return percentiles.stay_and_billing_percentiles(spark.read.parquet(folder))


def stay_survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.stay_survival_curves(_enc(spark, tables_dir))


def admission_trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.admission_trend_breaks(_enc(spark, tables_dir))


def casemix_adjusted_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.casemix_adjusted_recovery(_enc(spark, tables_dir))


def detect_date_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.detect_date_layouts(_table(spark, tables_dir, "encounter_rows"))


def release_anonymous_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release.release_anonymous_encounters(_enc(spark, tables_dir))
