"""Reference implementations of the queries in DuckDB SQL, used as documentation and in tests.

Each statement is a file in the ``sql`` directory next to the code it describes. A
``-- uses: a, b`` line declares the other statements that it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Build a query over views named after the archive tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    statements: dict[str, str] = {}
    for dependency in uses_match.group(1).split(", ") if uses_match else []:
        statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}
