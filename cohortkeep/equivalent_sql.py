"""Reference DuckDB SQL for each job, used to validate results on a single machine.

Each file in the ``sql`` directories next to the jobs defines one relation, named after the file.
The queries read the input tables as views and may reference each other.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by relation name."""
    sql_dirs = (
        resources.files("cohortkeep") / package / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a single SQL statement for a relation, including its dependencies as CTEs."""
    queries, ctes = definitions(), {}

    def add_cte(relation: str) -> None:
        for dependency in _RELATION_PATTERN.findall(queries[relation]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = f"{relation} AS (\n{queries[relation]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
