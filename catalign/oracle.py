"""Reference SQL for some queries, as DuckDB-dialect ``.sql`` files under
``catalign/sql`` named after the query. Tests run them over the same Parquet
tables (registered as views under their table names) and compare results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def library_oracles() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
