"""Jobs: each public function takes a session and a table location and returns a DataFrame.

Some jobs also ship a DuckDB statement of what they return, ``<job>.sql``
beside the job modules, over the same tables registered as views under
their names. They state each job's result independently of the Spark plan
and are used to test it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_statement(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def duckdb_statement_names() -> list[str]:
    """Names of the jobs that ship a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
