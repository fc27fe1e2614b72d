"""One run of the report page: compute and store every report, then the bed table and charts from them.

Each report is computed once, reading only its own columns of the encounter table. Chart datasets and the
bed table start from the stored reports. Each dataset is
written to its own Parquet folder below the run folder, where a dashboard reads it. The datasets
are independent small jobs, so a few are submitted at once and share the executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.exprs import count_where, followup_delay, month_key, net_amount, stay_days
from wardstat.operators.grouping import ci_aggregate
from wardstat.plans import catalog, charts, findings, reports
from wardstat.schema import FOLLOWUP_DAYS
from wardstat.sources.tables import materialize

FILTER_TABLE = "encounter_filter_summary"

REPORTS = {
    "monthly_admissions": reports.monthly_admissions,
    "top_diagnoses": reports.top_diagnoses,
    "bed_flow": reports.bed_flow,
    "length_of_stay": reports.length_of_stay,
    "average_stay": reports.average_stay,
    "seasonal_admissions": reports.seasonal_admissions,
    "tests_by_diagnosis": reports.tests_by_diagnosis,
    "distinct_tests": reports.distinct_tests,
    "billing_by_diagnosis": reports.billing_by_diagnosis,
    "insurance_coverage": reports.insurance_coverage,
    "top_rated_doctors": reports.top_rated_doctors,
    "test_volume": reports.test_volume,
    "followup_compliance": reports.followup_compliance,
    "doctor_workload": reports.doctor_workload,
    "followup_timeliness": reports.followup_timeliness,
    "lab_demand_by_year": reports.lab_demand_by_year,
    "doctor_recovery_time": reports.doctor_recovery_time,
    "net_revenue_by_year": reports.net_revenue_by_year,
    "bed_type_totals": findings.bed_type_totals,
    "revenue_totals": findings.revenue_totals,
}

# Dataset writes submitted at the same time. Each is a small job whose later
# stages use few tasks, so running several together keeps the executors busy.
CONCURRENT_WRITES = 4

# Chart datasets, each as (report it starts from, function of that report's rows).
CHART_DATASETS = {
    "bed_admissions_matrix": ("bed_flow", charts.bed_admissions_matrix),
    "bed_discharges_matrix": ("bed_flow", charts.bed_discharges_matrix),
    "diagnosis_test_points": ("tests_by_diagnosis", charts.diagnosis_test_points),
    "billing_2022": ("billing_by_diagnosis", partial(charts.billing_for_year, year=2022)),
    "billing_2023": ("billing_by_diagnosis", partial(charts.billing_for_year, year=2023)),
    "billing_2024": ("billing_by_diagnosis", partial(charts.billing_for_year, year=2024)),
    "workload_2023": ("doctor_workload", partial(charts.workload_for_years, years=[2023])),
    "workload_2022_2024": ("doctor_workload", partial(charts.workload_for_years, years=[2022, 2024])),
    "diagnosis_share_of_top": ("top_diagnoses", charts.diagnosis_share_of_top),
    "bed_flow_segments": ("bed_flow", charts.bed_flow_segments),
    "seasonal_segments": ("seasonal_admissions", charts.seasonal_segments),
    "workload_segments": ("doctor_workload", charts.workload_segments),
    "coverage_series": ("insurance_coverage", charts.coverage_series),
    "timeliness_series": ("followup_timeliness", charts.timeliness_series),
    "lab_demand_series": ("lab_demand_by_year", charts.lab_demand_series),
    "admission_month_extremes": ("monthly_admissions", findings.admission_month_extremes),
    "stay_extremes": ("length_of_stay", findings.stay_extremes),
    "billing_extremes_by_year": ("billing_by_diagnosis", findings.billing_extremes_by_year),
    "test_volume_extremes": ("test_volume", findings.test_volume_extremes),
    "recovery_extremes": ("doctor_recovery_time", findings.recovery_extremes),
    "season_totals": ("seasonal_admissions", findings.season_totals),
    "coverage_totals": ("insurance_coverage", findings.coverage_totals),
}


def run_all_reports(enc: DataFrame, out_dir: str, bed_table: str = catalog.BED_TABLE) -> DataFrame:
    """Rebuilds `bed_table`, writes every dataset below `out_dir`, returns (dataset, rows, path)."""
    spark = enc.sparkSession

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    def write(name: str) -> None:
        if name in REPORTS:
            rows = REPORTS[name](enc)
        else:
            report, build = CHART_DATASETS[name]
            rows = build(stored(report))
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write, REPORTS))
        list(pool.map(write, CHART_DATASETS))
    materialize(stored("bed_flow"), bed_table)
    index = [
        stored(name)
        .agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("dataset"), "rows", F.lit(f"{out_dir}/{name}").alias("path"))
        for name in [*REPORTS, *CHART_DATASETS]
    ]
    return reduce(DataFrame.unionByName, index)


def dashboard_filter_summary(enc: DataFrame, name: str = FILTER_TABLE) -> DataFrame:
    """Stores counts and sums per month, diagnosis, bed type and test as the catalog table `name`.

    Every figure adds up (or takes the maximum) over rows, so stays, coverage and follow-ups under any
    filter on the four columns come from this table alone.
    """
    stay, delay = stay_days(), followup_delay()
    figures = {
        "encounters": ("sum", F.count("*")),
        "stays": ("sum", F.count(stay)),
        "stay_days": ("sum", F.sum(stay)),
        "max_stay": ("max", F.max(stay)),
        "bills": ("sum", F.count("billing_amount")),
        "total_billing": ("sum", F.sum("billing_amount")),
        "total_insurance": ("sum", F.sum("health_insurance_amount")),
        "net_bills": ("sum", F.count(net_amount())),
        "net_revenue": ("sum", F.sum(net_amount())),
        "followups": ("sum", F.count("followup_date")),
        "timed_followups": ("sum", F.count(delay)),
        "delay_days": ("sum", F.sum(delay)),
        "early_followups": ("sum", count_where(delay < FOLLOWUP_DAYS)),
        "late_followups": ("sum", count_where(delay > FOLLOWUP_DAYS)),
    }
    text = ["diagnosis", "bed_occupancy", "test"]
    materialize(ci_aggregate(enc, [("month", month_key("admit_date")), *text], text, figures), name)
    return enc.sparkSession.table(name)
