"""DuckDB SQL equivalents of the jobs that read no XML, written against the dataset's tables.

The statements are reference implementations for validating the jobs. Each is named after its job
and may use the ``message_values`` and ``landed`` CTEs, defined in the SQL files of the same names.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED_RELATIONS = ("message_values", "landed")


def _read_sql_file(name: str) -> str:
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    file_names = [file.name for file in resources.files(__package__).iterdir()]
    names = {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
    return sorted(names - set(_SHARED_RELATIONS))


def build_statement(job_name: str) -> str:
    """Build a job's SQL statement, including any shared CTEs it references."""
    query = _read_sql_file(job_name)
    for relation in _SHARED_RELATIONS:
        if re.search(rf"\bFROM {relation}\b", query):
            query = f"WITH {relation} AS (\n{_read_sql_file(relation)})\nSELECT * FROM (\n{query})"
    return query
