"""Conversion of Python values to SQL literals."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

# The dollar sign is escaped because Spark substitutes ${...} anywhere in SQL text.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | None) -> str:
    """Render ``value`` as a SQL literal, escaping any special characters."""
    if value is None:
        return "NULL"
    return (
        f"'{value.translate(_ESCAPES)}'" if isinstance(value, str) else str(int(value))
    )


def literals(values: Iterable[str | int | None]) -> str:
    """Render comma-separated literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def is_in_null_safe(column: str, values: Collection[str | int | None]) -> str:
    """Build an ``IN`` predicate on ``column`` that also matches null if ``values`` contains None."""
    non_null_values = sorted(value for value in values if value is not None)
    predicate = (
        f"{column} IN ({literals(non_null_values)})" if non_null_values else "false"
    )
    return f"({predicate} OR {column} IS NULL)" if None in values else predicate


def string_map_literal(entries: Mapping[str, object]) -> str:
    """Render a mapping as a ``map<string,string>`` literal."""
    pairs = literals(
        part for key, value in entries.items() for part in (key, str(value))
    )
    return f"CAST(map({pairs}) AS map<string,string>)"
