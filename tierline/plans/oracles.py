"""DuckDB statements of what the queries return, used to test them.

Each ``sql/<query>.sql`` file states one query's result over the input tables
registered as views under their own names.  They are independent of the Spark
code (plain SQL, no shared helpers) so a mismatch points at a real difference.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    """The DuckDB statement stating the result of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
