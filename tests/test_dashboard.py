"""A report-page run writes every dataset, each equal to the report computed on its own."""

from collections import Counter

from wardstat import jobs
from wardstat.plans import catalog, dashboard, reports
from wardstat.sources.tables import read_encounters


def test_report_run_writes_every_dataset(spark, data_dir):
    tables = f"{data_dir}/odd"
    index = {r["dataset"]: r for r in jobs.run_all_reports(spark, tables).collect()}
    charts = {name: lambda enc, report=report, build=build: build(dashboard.REPORTS[report](enc)) for name, (report, build) in dashboard.CHART_DATASETS.items()}
    names = {**dashboard.REPORTS, **charts}
    assert set(index) == set(names)
    enc = read_encounters(spark, tables)
    for name, build in names.items():
        expected = build(enc)
        written = spark.read.parquet(index[name]["path"])
        assert written.columns == expected.columns, name
        assert Counter(map(tuple, written.collect())) == Counter(map(tuple, expected.collect())), name
        assert index[name]["rows"] == written.count()
    bed_table = spark.table(f"{jobs.DATABASE}.{catalog.BED_TABLE}")
    assert Counter(map(tuple, bed_table.collect())) == Counter(map(tuple, reports.bed_flow(enc).collect()))
