"""Reference SQL definitions for validating job results with DuckDB.

Each `NAME.sql` in this package contains one query, which can reference input tables and other definitions
by name. `{{NAME key=value}}` expands to the named template with its `$key` placeholders substituted.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for the named definition, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its dependencies, keyed by name in topological order."""
    sql, ctes = _render_template(name), {}
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if source in SQL_FILES:
            ctes.update(_resolve_dependencies(source))
    return {**ctes, name: sql}


def _render_template(name: str, *assignments: str) -> str:
    sql = Template(SQL_FILES[name].read_text()).substitute(
        dict(pair.split("=") for pair in assignments)
    )
    return re.sub(
        r"\{\{(.+?)\}\}",
        lambda match: f"(\n{_render_template(*match[1].split())})",
        sql,
    )
