"""Access to the plain-SQL statements of what some queries return.

Several operators ship a ``<query>.sql`` file beside their module: a DuckDB
statement over the source tables (registered as views under their names) that
states the query's result at its default parameters, written independently of
the Spark plan (correlated subqueries, row-level joins). Tests run both and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
