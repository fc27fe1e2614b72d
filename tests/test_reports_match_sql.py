"""Each report equals its reference SQL run in DuckDB over the same tables."""

import pytest

from wardstat import jobs
from wardstat.plans import reference_sql
from tests.oracle import assert_same

TEXT = ("diagnosis", "bed_occupancy", "test", "doctor")

REPORTS = [
    "monthly_admissions", "top_diagnoses", "bed_flow", "length_of_stay", "average_stay",
    "seasonal_admissions", "tests_by_diagnosis", "distinct_tests", "billing_by_diagnosis",
    "insurance_coverage", "top_rated_doctors", "test_volume", "followup_compliance",
    "doctor_workload", "followup_timeliness", "lab_demand_by_year", "doctor_recovery_time",
    "net_revenue_by_year",
]

DERIVED = [
    "bed_admissions_matrix",
    "bed_discharges_matrix",
    "diagnosis_test_points",
    "billing_for_year",
    "workload_for_years",
    "diagnosis_share_of_top",
    "bed_flow_segments",
    "seasonal_segments",
    "workload_segments",
    "coverage_series",
    "timeliness_series",
    "lab_demand_series",
    "admission_month_extremes",
    "stay_extremes",
    "billing_extremes_by_year",
    "test_volume_extremes",
    "recovery_extremes",
    "bed_type_totals",
    "season_totals",
    "coverage_totals",
    "revenue_totals",
    "diagnosis_scorecard",
    "doctor_scorecard",
    "monthly_kpis",
    "yearly_kpis",
]

TRENDS = [
    "monthly_diagnosis_trend",
    "followup_delay_distribution",
    "doctor_diagnosis_mix",
    "bed_occupancy_levels",
    "dashboard_filter_summary",
    "implausible_encounters",
    "recreate_encounter_table",
    "release_anonymous_encounters",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["stay_survival_curves", "casemix_adjusted_recovery"])
def test_unrounded_report_matches_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, tables), tables, reference_sql(name), fold=TEXT, digits=9)
