"""Strict parsing of source strings. Invalid values become null and never fail a job.

Spark's casts alone are too lenient: they accept ``1d`` as a number and ``2024`` as a date.
"""

_NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_US_DATE_PATTERN = r"^(\d\d)/(\d\d)/(?!0000)(\d{4})\z"
_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN
    + r"(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_number(text: str) -> str:
    """Parse a decimal number with an optional exponent. Values that overflow a double become infinite."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS double) END"


def whole_number(number: str) -> str:
    """Cast a double to an integer, or return null if it has a fractional part or is out of range."""
    return f"CASE WHEN {number} = rint({number}) THEN try_cast({number} AS int) END"


def parse_date(text: str) -> str:
    """Parse a YYYY-MM-DD prefix, ignoring any trailing time or zone, or an exact MM/DD/YYYY string."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN substr({text}, 1, 10)
        WHEN {text} RLIKE r'{_US_DATE_PATTERN}' THEN regexp_replace({text}, r'{_US_DATE_PATTERN}', '$3-$1-$2')
    END AS date)"""


def parse_timestamp(text: str) -> str:
    """Parse YYYY-MM-DD with an optional time (after T or a space) and an optional offset (UTC by default)."""

    def extract(group: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', {group}), ''), '{default}')"

    normalized = f"concat(substr({text}, 1, 10), 'T', {extract(1, '00:00')}, {extract(2, ':00')}, {extract(3, 'Z')})"
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({normalized} AS timestamp) END"


def normalize_name(name: str) -> str:
    """Lowercase a field name and replace spaces and hyphens with underscores. Camel case is not split."""
    return f"replace(replace(lower({name}), ' ', '_'), '-', '_')"
