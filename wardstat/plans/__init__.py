"""Query plans: reports, chart datasets, findings, scorecards, ingest and catalog jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query `name` returns over the tables as views, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None
