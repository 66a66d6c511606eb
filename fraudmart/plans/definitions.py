"""Reference SQL for the jobs, written in the DuckDB dialect against views named after the input tables.

The queries favor readability over scalability, and the tests compare the Spark jobs' results against
them. Each file declares its dependencies on other files in a ``-- uses:`` comment.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_definition(name: str) -> bool:
    """Return whether the job ``name`` has a SQL definition."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
