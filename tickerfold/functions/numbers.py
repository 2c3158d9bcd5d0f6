"""Arithmetic expressions that use null as the only missing value and never raise errors."""


def finite(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite. Spark sorts NaN above infinity, so one check covers both."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def relative_change(value: str, base: str) -> str:
    """Divide the change from ``base`` to ``value`` by ``abs(base)``, so that a smaller loss is a positive change."""
    return f"try_divide({value} - {base}, abs({base}))"


def exceeds_tolerance(left: str, right: str, tolerance: float) -> str:
    """Check whether two amounts differ by more than ``tolerance`` times the larger absolute value."""
    return (
        f"abs({left} - {right}) > {tolerance!r}D * greatest(abs({left}), abs({right}))"
    )


def bullish(price_target: str, posted_price: str) -> str:
    """Return 1 if a price target is at least the share price when posted, or 0 if it is lower or either is null."""
    return f"IF({price_target} >= {posted_price}, 1, 0)"
