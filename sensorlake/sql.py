"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``plans/sql`` is named for the query it states and reads the
tables as views named after them. The SQL serves as an independent check of
the Spark jobs, not as an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every reference SQL file."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
