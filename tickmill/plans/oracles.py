"""SQL statements of query results, kept beside the jobs as `<query>.sql` files.

Each file states, in DuckDB SQL over the input tables registered as views under their names,
what the query of the same name returns.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every statement kept beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
