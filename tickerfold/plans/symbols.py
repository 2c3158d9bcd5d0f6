"""Parse ticker symbols and select the universe of companies for a run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickerfold.functions.literals import literals

# US large caps. Runs without a ticker list use the first few.
DEFAULT_SYMBOLS = """AAPL MSFT GOOGL AMZN META TSLA NVDA JPM V JNJ WMT PG HD BAC INTC VZ DIS CSCO XOM NFLX ADBE CRM
PYPL CMCSA PEP""".split()
DEFAULT_COUNT = 3

Symbols = DataFrame | Iterable[str] | str | None


def parse_symbols(
    symbols: Iterable[str] | str | None, default_count: int = DEFAULT_COUNT
) -> list[str]:
    """Return trimmed, deduplicated tickers from an iterable or comma-separated string.

    If ``symbols`` is None, return the first ``default_count`` default tickers.
    """
    if symbols is None:
        return DEFAULT_SYMBOLS[:default_count]
    entries = symbols.split(",") if isinstance(symbols, str) else symbols
    return list(dict.fromkeys(entry.strip() for entry in entries if entry.strip()))


def build_universe(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Return the distinct tickers from a DataFrame, iterable or string as a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").filter("symbol IS NOT NULL").distinct()
    return spark.sql(
        f"SELECT explode(CAST(array({literals(parse_symbols(symbols))}) AS array<string>)) AS symbol"
    )


def filter_by_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter to the given symbols, using a pushdown predicate for a list or a semi join for a DataFrame."""
    if isinstance(symbols, DataFrame):
        return df.join(symbols, "symbol", "left_semi")
    return df.filter(f"symbol IN ({literals(parse_symbols(symbols)) or 'NULL'})")
