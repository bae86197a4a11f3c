"""Single-node reference SQL for each query, in DuckDB's dialect.

Each statement is stored under the query's name in its package's `sql` folder. It is written for
clarity rather than speed, and the tests validate the Spark job against it. Statements may reference
the shared definitions in `playmart/sql` by name.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def plain_sql(query: Callable) -> str | None:
    """Return standalone SQL over the snapshot's tables, or None if `query` has no SQL version."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    path = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_definitions(path.read_text()) if path.is_file() else None


def with_shared_definitions(statement: str) -> str:
    """Prepend CTEs for the shared definitions that `statement` uses directly or transitively."""
    definitions = {
        path.name.removesuffix(".sql"): path.read_text()
        for path in (files("playmart") / "sql").iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions and name not in ctes:
                collect_dependencies(definitions[name])
                ctes[name] = f"{name} AS (\n{definitions[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
