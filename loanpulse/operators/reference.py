"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file computes one query over views named like the
stored tables. The files document the semantics in plain SQL and serve as
independent checks of the DataFrame implementations.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
