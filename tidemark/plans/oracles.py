"""SQL statements of query results, one ``.sql`` file per query in ``sql/``.

Each statement is written for DuckDB over the input tables registered as
views under their table names; tests compare a job's rows with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
