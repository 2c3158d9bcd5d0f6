"""Reference implementations of the queries in plain DuckDB SQL over the landing tables.

``<name>.sql`` corresponds to the query of that name. The SQL favours clear correctness over performance, and the tests
compare each query with its reference. ``{{name}}`` includes another statement from this folder or ``shared`` as a
subquery, and ``{{name table}}`` also replaces its ``source_table`` placeholder with that table.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: (\w+))?\}\}")


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""

    def expand_include(match: re.Match[str]) -> str:
        return f"({equivalent_sql(match[1]).replace('source_table', match[2] or 'source_table')})"

    folder = _SQL_FOLDER if has_sql(name) else _SQL_FOLDER / "shared"
    return _INCLUDE_PATTERN.sub(
        expand_include, (folder / f"{name}.sql").read_text(encoding="utf-8")
    )
