"""SQL expressions for validating and parsing JSON response bodies.

Spark's parser stops after the first value, so it would accept ``[] junk`` as an empty array. A body is therefore
wrapped as ``[body, sentinel]``, and is valid only if the sentinel is parsed as the second and last element. The
sentinel is the body's own hash, which the body cannot contain by accident.
"""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_OBJECT_ARRAY_SCHEMA = "array<map<string,string>>"
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BLANK_PATTERN = (
    r'^\s*+(?:null|false|""|\[\s*+\]|\{\s*+\}|-?0(?:\.0++)?(?:[eE][+-]?\d++)?)\s*+\z'
)


def _sentinel(body: str) -> str:
    return f"CAST(xxhash64({body}) AS string)"


def is_json(body: str) -> str:
    """Check whether the text is exactly one valid JSON value. The result is never null."""
    wrapped = f"from_json(concat('[', {body}, ',', {_sentinel(body)}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"(slice({wrapped}, 2, 2) <=> array({_sentinel(body)}))"


def is_blank(body: str) -> str:
    """Check whether a JSON value is null, false, zero, or an empty string, array or object."""
    return f"({body} RLIKE r'{_BLANK_PATTERN}')"


def objects(body: str) -> str:
    """Parse a body into an array of string maps, or null if the body is not valid JSON.

    An array yields one entry per element, with null for non-objects. A single object yields one entry, and any
    other value yields none. The common case, an array of objects, is validated and parsed in a single pass.
    """
    wrapped = f"""concat('[', {body}, ',[{{"end":', {_sentinel(body)}, '}}]]')"""
    single_object = f"from_json(concat('[', {body}, ']'), '{_OBJECT_ARRAY_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    return f"""transform(array(from_json({wrapped}, 'array<{_OBJECT_ARRAY_SCHEMA}>', {_STRICT_JSON_OPTIONS})), framed -> CASE
        WHEN array_size(framed) = 2 AND get(get(framed, 1), 0)['end'] = {_sentinel(body)}
            THEN coalesce(framed[0], array())
        WHEN NOT {is_json(body)} THEN NULL
        WHEN {body} RLIKE r'^\\s*+\\[' THEN {_parse_elements_individually(body)}
        WHEN {body} RLIKE r'^\\s*+\\{{' THEN {single_object}
        ELSE array()
    END)[0]"""


def _parse_elements_individually(array: str) -> str:
    """Parse each array element as a map, with null for non-objects.

    When parsed as a string, an object looks the same as a JSON string that encodes it. A copy of the array with
    its string literals emptied distinguishes the two.
    """
    masked = f"""regexp_replace({array}, r'{_STRING_PATTERN}', '""')"""
    elements, shapes = (
        f"from_json({text}, 'array<string>', {_STRICT_JSON_OPTIONS})"
        for text in (array, masked)
    )
    parsed = f"from_json(element, 'map<string,string>', {_STRICT_JSON_OPTIONS})"
    return f"zip_with({elements}, {shapes}, (element, outline) -> IF(startswith(outline, '{{'), {parsed}, NULL))"


def deduplicate_fields(record: str) -> str:
    """Deduplicate the keys of a parsed object, keeping the last value for each."""
    keys = f"map_keys({record})"
    is_last = f"(field, i) -> NOT array_contains(slice({keys}, i + 2, size({record})), field.key)"
    deduplicated = f"map_from_entries(filter(map_entries({record}), {is_last}))"
    return (
        f"IF(size(array_distinct({keys})) = size({record}), {record}, {deduplicated})"
    )
