"""Reference implementations of the table-only jobs in plain DuckDB SQL.

The statements live in the `sql` directories next to the jobs and query views named after the input tables. They
favor clarity over scalability, and the tests compare job output against them. A `{{name}}` placeholder includes
another statement as a subquery.
"""

import re
from importlib.resources import files


def get_sql_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    for package in ("plans", "streaming"):
        path = files("flatledger") / package / "sql" / f"{name}.sql"
        if path.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{get_sql_statement(match[1])})",
                path.read_text("utf-8"),
            )
    raise KeyError(f"there is no SQL statement named {name}")
