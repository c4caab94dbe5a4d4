"""Independent DuckDB reference queries for testing job results.

Each query is named after its job and stored in the `sql` directory of the job's package. The
queries favour readability over scalability and read the staging tables as views of the same names.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = (
    Path(__file__).parent / "operators" / "sql" / "shared_relations.sql"
)


def get_sql_path(job: Callable) -> Path:
    """Return the path to the job's reference query. Model and estimation jobs have no such file."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def build_reference_sql(job: Callable) -> str:
    """Build a self-contained query that returns the same rows as the job."""
    return with_shared_relations(get_sql_path(job).read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs, such as `plays`, `songs` and `fact`, to a query."""
    return f"{_SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
