"""Reference DuckDB SQL definitions of the report and job outputs.

The statements live in the ``sql`` directories next to the code. Each is named after its function
or, for a shared step, after what it computes. They favor readability over scalability, and the
tests validate the Spark results against them. A statement references landing tables and other
statements by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_named_query(name: str) -> str:
    """Expand the named statement into a self-contained query over the landing tables."""
    return with_dependency_ctes(statements()[name])


def with_dependency_ctes(query: str) -> str:
    """Prepend the statements a query depends on as common table expressions (CTEs)."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in resolve_dependencies(query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def resolve_dependencies(query: str) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order."""
    direct_deps = [name for name in _TABLE_NAME.findall(query) if name in statements()]
    chains = [
        [*resolve_dependencies(statements()[name]), name]
        for name in dict.fromkeys(direct_deps)
    ]
    return list(dict.fromkeys(name for chain in chains for name in chain))
