"""Check SQL: DuckDB statements that state exactly what some jobs return.

Each ``<job>.sql`` file in this folder is an independent statement of one
job's result over views named after the landing tables; the tests compare
the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def check_sql() -> dict[str, str]:
    """Job name to SQL text, for every statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
