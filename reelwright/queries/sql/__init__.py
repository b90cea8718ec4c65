"""Reference implementations of the queries in DuckDB SQL, run against the tables in a data directory.

Each ``<name>.sql`` is stored next to the query of the same name, and the tests compare their results. A file can
include another as a subquery with a ``${name}`` placeholder. The files in this directory are used only as subqueries.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _list_sql_files()


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its placeholders into subqueries."""
    template = _list_sql_files()[name].read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_statement(match[1])})", template)


@cache
def _list_sql_files() -> dict[str, Traversable]:
    query_dirs = (
        entry for entry in files("reelwright.queries").iterdir() if entry.is_dir()
    )
    sql_files = (
        file
        for query_dir in query_dirs
        for file in query_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}
