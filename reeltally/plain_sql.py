"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in a ``sql`` directory next to each group of queries. They favor clarity and
ignore skew and scale, and the tests compare the Spark results against them. A statement references
source tables by name and declares dependencies on other statements in a ``-- uses:`` directive. An
``-- include:`` directive inlines another statement in full, which can then reference the names in
scope at that point.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    sql_files = Path(__file__).parent.rglob("sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_statements())


def build_standalone_sql(name: str) -> str:
    """Build a query that reads only the source tables, with its dependencies inlined as CTEs."""
    ctes = [
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INCLUDE_PATTERN.sub(lambda match: build_standalone_sql(match[1]), statement)
