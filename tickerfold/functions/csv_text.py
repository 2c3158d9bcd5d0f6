"""SQL expressions for parsing and serializing the contents of a CSV file.

Spark's CSV reader applies one header, by position, to every file in a scan, and cannot quarantine a whole malformed
file. Staged files need per-file headers and quarantining, so they are read as text and parsed by these expressions.
All regex quantifiers are possessive: matching takes linear time and constant stack space, regardless of cell length.
"""

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Matches unquoted text, a quoted section at the start of a cell, a stray quote, or a CR not followed by LF.
_LINE_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?|"|\r(?!\n))++'
_CELL_PATTERN = rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+),'


def lines(content: str) -> str:
    """Split file content into raw, non-empty rows. Line breaks inside quotes do not end a row."""
    return rf"regexp_extract_all(concat({content}, '\r\n'), r'{_LINE_PATTERN}', 0)"


def has_unclosed_quote(lines_expr: str) -> str:
    """Check for an unclosed quote, which makes the last row from `lines` consume the trailing line break."""
    return rf"endswith(try_element_at({lines_expr}, -1), '\n')"


def cells(line: str) -> str:
    """Split a row into cells and unquote them."""
    unquoted_cell = f"""concat(
        replace(regexp_extract(cell, r'^"({_QUOTED_CONTENT_PATTERN})"', 1), '""', '"'),
        regexp_replace(cell, r'^"{_QUOTED_CONTENT_PATTERN}"', ''))"""
    quote_aware_split = f"""transform(
        regexp_extract_all(concat({line}, ','), r'{_CELL_PATTERN}', 1),
        cell -> IF(startswith(cell, '"'), {unquoted_cell}, cell))"""
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def format_csv_row(cells_expr: str) -> str:
    """Serialize cells as a newline-terminated CSV row, the inverse of `cells`. Nulls are written as empty cells."""
    quoted_cell = """concat('"', replace(cell, '"', '""'), '"')"""
    escaped_cells = rf"""transform({cells_expr}, cell -> IF(cell RLIKE r'[",\r\n]', {quoted_cell}, cell))"""
    return rf"concat(array_join({escaped_cells}, ',', ''), '\n')"
