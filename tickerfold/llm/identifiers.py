"""Per-text extraction for PII detection: rule-based matches, candidate identifiers, and their patterns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

PII_TYPES = ("email", "ip", "card", "phone")
MIN_IDENTIFIER_CHARS = 6

# Group 1 is the match. The alternative skips a run in which no match can start, which keeps the search linear.
_BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Prefilter: every identifier contains one of these, so lines without a match are skipped.
_CANDIDATE_HINT_PATTERN = re.compile(r"[0-9@_]|\[at\]|\(at\)")
_NUMBER_PATTERN = r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,18}(?![\w@])"
_NAME_PATTERN = r"\w+(?:(?:[.%+@-]|[\[(](?:at|dot)[\])])\w+)*"
_IDENTIFIER_PATTERN = re.compile(f"{_NUMBER_PATTERN}|{_NAME_PATTERN}")
_MID_WORD_PATTERN = re.compile(r"(?<=\w)\w")
_UNCOVERED_PATTERN = re.compile(rb"\0+")
_MASK_DIGITS = str.maketrans("012345678", "9" * 9)
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
# Sentinel token that marks a mention or a text boundary in the token sequence.
_GAP = ""


class Mention(NamedTuple):
    """An identifier found in a text, with offsets in code points. ``kind`` is set if a base rule matched it.

    ``patterns`` maps each context, such as ``call me _``, to the fraction of its occurrences in this text that are next
    to a mention. A number also has its format as a pattern, such as ``+9 (999) 999-9999``, with a fraction of 1.
    """

    start: int
    end: int
    kind: str | None
    value: str
    shape: str
    patterns: dict[str, float]


def is_candidate(value: str, min_chars: int = MIN_IDENTIFIER_CHARS) -> bool:
    """Return whether ``value`` is detected without a lookup: a number, or a name with a digit, _, @, [at] or (at)."""
    return len(value) >= min_chars and bool(
        _CANDIDATE_HINT_PATTERN.search(value) and _IDENTIFIER_PATTERN.fullmatch(value)
    )


def mentions(
    text: str,
    min_chars: int = MIN_IDENTIFIER_CHARS,
    known_values: ahocorasick.Automaton | None = None,
) -> list[Mention]:
    """Return base rule matches, the candidates between them, and whole-word ``known_values`` matches, in text order.

    ``known_values`` maps each value to its length.
    """
    spans, offset = [], 0
    for line in text.split("\n"):
        if _CANDIDATE_HINT_PATTERN.search(line):
            spans += [
                (offset + start, offset + end, pii_type)
                for start, end, pii_type in _find_spans(line, min_chars)
            ]
        offset += len(line) + 1
    if known_values:
        hits = {
            (last + 1 - length, last + 1) for last, length in known_values.iter(text)
        } - {span[:2] for span in spans}
        whole_word_spans = [
            (*hit, None)
            for hit in sorted(hits)
            if not any(_MID_WORD_PATTERN.match(text, boundary) for boundary in hit)
        ]
        spans = sorted(spans + whole_word_spans, key=lambda span: span[0])
    patterns = _extract_context_patterns(text, spans) if spans else []
    values = [text[start:end] for start, end, _ in spans]
    return [
        Mention(
            *span,
            value,
            _classify_shape(value),
            context_patterns | _extract_format_features(value),
        )
        for span, value, context_patterns in zip(spans, values, patterns)
    ]


def _find_spans(line: str, min_chars: int) -> list[tuple[int, int, str | None]]:
    spans: list[tuple[int, int, str | None]] = []
    covered = bytearray(len(line))
    for pii_type, pattern in _BASE_PATTERNS.items():
        for match in (
            pattern.finditer(line) if pii_type != "email" or "@" in line else ()
        ):
            if match[1] and _is_valid(pii_type, match[1]):
                spans.append((*match.span(), pii_type))
                covered[match.start() : match.end()] = b"\1" * len(match[1])
    for gap in _UNCOVERED_PATTERN.finditer(covered):
        for match in _IDENTIFIER_PATTERN.finditer(line, *gap.span()):
            if len(match[0]) >= min_chars and _CANDIDATE_HINT_PATTERN.search(match[0]):
                spans.append((*match.span(), None))
    return sorted(spans, key=lambda span: span[0])


def _is_valid(pii_type: str, value: str) -> bool:
    if pii_type == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = [int(char) for char in value if char.isdigit()]
    if pii_type == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def _classify_shape(value: str) -> str:
    return (
        "code"
        if value.isupper()
        else "name" if any(map(str.isalpha, value)) else "number"
    )


def _extract_format_features(value: str) -> dict[str, float]:
    """Encode a number's digit format and the base rules it fully matches, to distinguish cards from order numbers."""
    if _classify_shape(value) != "number":
        return {}
    matched_types = [
        pii_type
        for pii_type, pattern in _BASE_PATTERNS.items()
        if _is_full_match(pattern, value) and _is_valid(pii_type, value)
    ]
    return {f"<{'|'.join([value.translate(_MASK_DIGITS), *matched_types])}>": 1.0}


def _is_full_match(pattern: re.Pattern[str], value: str) -> bool:
    match = pattern.match(value)
    return match is not None and match[1] == value


def _extract_context_patterns(
    text: str, spans: list[tuple[int, int, str | None]]
) -> list[dict[str, float]]:
    """Score the unigrams and bigrams before and after each span. Common words such as "the" score close to zero."""
    tokens, mention_positions, cursor = [_GAP, _GAP], [], 0
    for start, end, _ in spans:
        tokens += _TOKEN_PATTERN.findall(text[cursor:start].lower())
        mention_positions.append(len(tokens))
        tokens.append(_GAP)
        cursor = max(cursor, end)
    tokens += [*_TOKEN_PATTERN.findall(text[cursor:].lower()), _GAP, _GAP]
    unigram_counts = Counter(tokens)
    bigram_counts = Counter(pairwise(tokens))

    def iter_contexts(position: int) -> Iterator[tuple[str, int]]:
        for template, start_offset, end_offset in (
            ("{} _", -1, 0),
            ("{} _", -2, 0),
            ("_ {}", 1, 2),
            ("_ {}", 1, 3),
        ):
            words = tuple(tokens[position + start_offset : position + end_offset])
            if _GAP not in words and any(map(str.isalpha, words)):
                yield template.format(" ".join(words)), bigram_counts[
                    words
                ] or unigram_counts[words[0]]

    context_counts = [dict(iter_contexts(position)) for position in mention_positions]
    mention_counts = Counter(pattern for counts in context_counts for pattern in counts)
    return [
        {pattern: mention_counts[pattern] / total for pattern, total in counts.items()}
        for counts in context_counts
    ]
