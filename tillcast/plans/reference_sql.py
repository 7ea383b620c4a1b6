"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file reads the raw tables as views named ``bills``,
``bill_updates`` and ``tenant_configs`` and returns the job's rows. The
tests compare every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


ALL = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
