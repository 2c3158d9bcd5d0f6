"""Value formatting for reports. Numbers are rounded half away from zero from their shortest decimal form."""

MISSING = "'N/A'"


def text_or_missing(text: str) -> str:
    """Return the text untrimmed, or N/A if it is null or empty."""
    return f"IF({text} <> '', {text}, {MISSING})"


def day_text(day: str) -> str:
    """Format a date as YYYY-MM-DD, or N/A if it is null."""
    return f"coalesce(CAST({day} AS string), {MISSING})"


def price_text(price: str) -> str:
    """Format a price, e.g. $12.50, or N/A if it is null. Adding zero normalizes negative zero to $0.00."""
    return f"IF({price} IS NULL, {MISSING}, format_string('$%.2f', {price} + 0D))"


def millions_text(amount: str) -> str:
    """Format an amount in millions, e.g. $1500.0M. Null and zero ("not reported" in the feed) show as N/A."""
    return f"IF({amount} <> 0, format_string('$%.1fM', {amount} / 1000000), {MISSING})"


def percent_text(fraction: str) -> str:
    """Format a fraction as a percentage, e.g. 35.0%. Null and zero show as N/A."""
    return f"IF({fraction} <> 0, format_string('%.1f%%', {fraction} * 100), {MISSING})"
