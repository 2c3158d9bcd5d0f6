"""SQL expressions for sparse maps, which hold only a row's non-null values."""

from __future__ import annotations

from collections.abc import Sequence

from tickerfold.functions.literals import literal, literals


def arrays_to_map(keys: str, values: str) -> str:
    """Build a map from parallel key and value arrays, dropping null values but keeping zeros."""
    return f"map_filter(map_from_arrays({keys}, {values}), (name, value) -> value IS NOT NULL)"


def columns_to_array(names: Sequence[str], value_type: str) -> str:
    """Build an array from the named columns, cast to ``value_type``."""
    values = ", ".join(f"CAST({name} AS {value_type})" for name in names)
    return f"CAST(array({values}) AS array<{value_type}>)"


def columns_to_map(names: Sequence[str], value_type: str) -> str:
    """Build a map of the named columns' non-null values, keyed by column name."""
    return arrays_to_map(
        f"CAST(array({literals(names)}) AS array<string>)",
        columns_to_array(names, value_type),
    )


def json_to_map(text: str) -> str:
    """Parse a JSON object into a map. Values stay strings, so that one invalid value does not null out the rest."""
    return f"from_json({text}, 'map<string,string>')"


def get_map_value(map_expr: str, key: str) -> str:
    """Look up ``key`` case-insensitively in a map with lowercase keys, returning null if it is absent."""
    return f"{map_expr}[{literal(key.lower())}]"


def map_to_string(map_expr: str, separator: str) -> str:
    """Format a map as unescaped ``key=value`` pairs, sorted by key."""
    pairs = f"transform(sort_array(map_entries({map_expr})), pair -> concat(pair.key, '=', pair.value))"
    return f"array_join({pairs}, {literal(separator)})"
