"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is named after the query it states and reads the raw sources as
tables under their own names.  The test suite runs these statements on DuckDB
over the same Parquet files and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for a query name."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
