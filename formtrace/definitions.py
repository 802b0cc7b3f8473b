"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The statements live in each package's ``sql`` directory. They use whole-run windows and self-joins,
which are readable but do not scale, and the tests validate the Spark jobs against them. A statement
can select from another by its file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Return a self-contained SQL query for the named definition."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prefix a ``SELECT`` with CTEs for its direct and transitive dependencies."""
    statements, dependencies = _load_statements(), {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements and name not in dependencies:
                collect_dependencies(statements[name])
                dependencies[name] = statements[name]

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\n{query}"
