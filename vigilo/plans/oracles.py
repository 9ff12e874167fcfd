"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``<name>.sql`` file in ``vigilo/plans/sql`` computes what the job of the same name
returns, over the source tables registered as views under their names. Tests compare the
Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
