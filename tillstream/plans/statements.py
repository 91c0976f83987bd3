"""DuckDB reference SQL for the built-in queries, used to verify their results independently."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\w+))?\}\}")


def load_sql(query: Callable) -> str | None:
    """Load the SQL file named after `query`, or return None if it does not exist.

    The SQL reads from views with the same names as the input tables.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_includes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def expand_includes(statement: str) -> str:
    """Recursively inline the shared subqueries referenced in a SQL statement.

    `{{name}}` expands to the subquery in `common_sql/name.sql`. `{{name table}}` also substitutes `table`
    for that subquery's `$input` placeholder.
    """

    def render_subquery(match: re.Match) -> str:
        template = (files(__package__) / "common_sql" / f"{match[1]}.sql").read_text(
            "utf-8"
        )
        return f"(\n{expand_includes(template.replace('$input', match[2] or ''))})"

    return _INCLUDE_PATTERN.sub(render_subquery, statement)
