"""Line-level ingest queries equal their reference SQL run in DuckDB over the same tables."""

import pytest

from wardstat import jobs
from wardstat.plans import reference_sql
from tests.oracle import assert_same

LINE_QUERIES = [
    "read_encounter_csv", "normalize_headers", "parse_encounter_dates", "bad_date_values",
    "profile_encounter_rows", "line_problems", "key_violations",
    "detect_date_layouts", "suggest_spelling_corrections",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LINE_QUERIES)
def test_ingest_query_matches_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, tables), tables, reference_sql(name))
