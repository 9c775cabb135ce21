"""Reference SQL for the jobs, written for DuckDB over the same raw tables.

Each ``sql/{name}.sql`` file is one job's answer as a ``SELECT`` over the staged tables of
``sql/staged.sql``; ``reference_sql(name)`` joins the two into one statement. The tests run these
statements with DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

import os
from functools import lru_cache

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and f != "staged.sql")


def reference_sql(name: str) -> str:
    """One DuckDB statement computing job ``name`` from the raw tables."""
    return "WITH " + _strip_comments(_read("staged")).strip() + "\n" + _read(name)
