"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerfold.queries import (
    analysts,
    facts,
    fetching,
    loading,
    models,
    peers,
    quality,
    staging,
    streams,
    valuation,
)

_QUERY_MODULES = (
    fetching,
    staging,
    loading,
    facts,
    valuation,
    peers,
    analysts,
    quality,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
