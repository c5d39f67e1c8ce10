"""Reference SQL of billing results, for cross-checking the DataFrame jobs in DuckDB.

Each ``sql/<job>.sql`` file reads the billing tables as views named after them
and states the result of the job of the same name for the March 2024 run
(period 2024-02-26 00:00 to 2024-03-26 00:00) in plain SQL. The statements are
written independently of the DataFrame plans so the two do not share mistakes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

REFERENCE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
