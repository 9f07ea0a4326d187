"""DuckDB statements that state independently what several reports return.

Each ``sql/<name>.sql`` file is plain SQL over the landed tables registered as views under their
own names. They are used to cross-check the Spark jobs on small data; they are not executed by the
library itself.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
