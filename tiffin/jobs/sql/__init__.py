"""DuckDB reference queries that compute each job's expected output from the source tables.

Each file contains one query and may reference the other files by name as tables. The tests
compare job output against these queries; no job runs them.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

QUERIES = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def _find_referenced_queries(sql: str) -> list[str]:
    return sorted(set(re.findall(r"\b(?:from|join)\s+(\w+)", sql)) & set(QUERIES))


def _build_dependency_graph(sql: str) -> dict[str, list[str]]:
    """Map each query that ``sql`` transitively depends on to its direct dependencies."""
    graph = {}
    for name in _find_referenced_queries(sql):
        graph |= {
            name: _find_referenced_queries(QUERIES[name])
        } | _build_dependency_graph(QUERIES[name])
    return graph


def prepend_ctes(select_sql: str) -> str:
    """Prepend the queries that ``select_sql`` depends on as CTEs, in dependency order."""
    cte_names = TopologicalSorter(_build_dependency_graph(select_sql)).static_order()
    ctes = ",\n".join(f"{name} as (\n{QUERIES[name]})" for name in cte_names)
    return f"with {ctes}\n{select_sql}"


def statement(name: str) -> str:
    """Return the named query as a self-contained SQL statement."""
    return prepend_ctes(f"select * from {name}")
