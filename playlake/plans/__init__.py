"""Named jobs, each a function of (spark, table_root) returning a DataFrame.

Where a job's result can be stated in plain SQL, ``sql/<job>.sql`` holds that
statement for DuckDB over the same input tables (registered as views under
their table names); the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def check_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    """Jobs that have such a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
