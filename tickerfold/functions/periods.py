"""SQL expressions for calendar and fiscal periods, all independent of the session time zone."""

from datetime import date

IS_QUARTER = "period IN ('Q1', 'Q2', 'Q3', 'Q4')"


def utc_midnight(day: date) -> str:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return f"TIMESTAMP '{day} 00:00:00Z'"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def fiscal_quarter(period: str) -> str:
    """Return the digit after a leading uppercase Q, or null. The digit is not range-checked, and Q10 yields 1."""
    return f"CASE WHEN startswith({period}, 'Q') THEN try_cast(substr({period}, 2, 1) AS int) END"


def year_end(year: str) -> str:
    """Return 31 December of a four-digit year, or null for any other input."""
    return rf"CASE WHEN {year} RLIKE r'^(?!0000)\d{{4}}\z' THEN try_cast(concat({year}, '-12-31') AS date) END"
