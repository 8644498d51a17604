"""Reference SQL for the jobs, as plain DuckDB-dialect text.

Each ``sql/<job>.sql`` file states, independently of the Spark plan, what the
job of the same name returns over the input tables registered as views under
their table names.  The tests run both and compare them row by row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files("trisketch.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("trisketch.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
