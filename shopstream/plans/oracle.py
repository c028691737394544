"""Reference SQL for the jobs, run by the tests on DuckDB over the same tables.

Each ``<job>.sql`` file beside the plan modules states in plain SQL what the
job of that name returns, with the shop's tables registered as views under
their own names. Jobs whose result SQL cannot state (streams read back after a
run, approximations, previews) have no file and are tested otherwise.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has reference SQL."""
    return {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}
