"""DuckDB SQL stating the result of a query, kept in ``sql/<query>.sql`` beside the plans.

Each file reads views named like the tables (provider_records, provider_lines,
hospital_registry) and serves as an independent statement of what the Spark job
must return.  Hexadecimal float literals are outside what these statements parse.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
