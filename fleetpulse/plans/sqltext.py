"""Expected-result SQL kept beside the queries, one ``<query>.sql`` file per query.

Each file states in plain SQL (DuckDB dialect, over the stored tables registered
as views under their own names) what the query of the same name returns.  The
test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Names of all queries that have expected-result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
