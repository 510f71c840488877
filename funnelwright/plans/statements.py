"""Reference SQL implementations of the jobs.

A ``<job>.sql`` file next to a job's module defines, in DuckDB SQL, the job's expected output with default
arguments. The queries favour clarity over scalability. The tests compare each job against its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_name("shared_terms.sql")


def get_sql_statement(job: Callable) -> str | None:
    """Return the job's reference query over views named after the input tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return f"{_SHARED_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
