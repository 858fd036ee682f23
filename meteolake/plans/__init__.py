"""Runnable queries and jobs over a lake folder.

Each function takes ``(spark, root)`` where ``root`` holds the lake tables
(``readings``, ``raw_current``, ``raw_history``, ``locations``), reads what it
needs and returns a DataFrame built by the operators.  SQL files in ``sql/``
state the same results for DuckDB and are used by the tests as oracles.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """Text of the DuckDB statement ``sql/<name>.sql`` giving the same result as query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of all queries that ship a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
