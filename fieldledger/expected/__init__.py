"""DuckDB reference queries that give the tests each job's expected result, independently of its Spark code.

A job's query is stored in `<job>.sql` next to its module and reads from views named after the input tables.
Within a query, `@name` expands to the query in `name.sql`, and `@name(column)` expands to the expression in that
file with `$1` replaced by the column. SQL fragments shared by several jobs are stored in this directory.
"""

import re
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\(([\w.]+)\))?")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _SHARED_SQL_DIR.parent.rglob("*.sql")}


def list_query_names() -> list[str]:
    return sorted(
        name
        for name, path in _find_sql_files().items()
        if path.parent != _SHARED_SQL_DIR
    )


def load_expected_sql(name: str) -> str:
    """Load a query and recursively expand its `@name` includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})".replace(
            "$1", match[2] or "$1"
        ),
        sql,
    )
