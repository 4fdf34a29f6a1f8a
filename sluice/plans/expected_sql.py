"""DuckDB SQL that states what a job returns, kept beside the jobs as tests of them.

Each ``sql/<name>.sql`` reads the workload's tables registered as views under
their own names. Jobs whose result no single SQL statement states well (the
rise timer, the JSON re-serialisation, sinks with side effects) have none and
are checked against plain Python event loops instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
