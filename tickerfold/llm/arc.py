"""Read ARC files, the predecessor of the WARC web archive format, into records with all fields that WARC requires.

An ARC record is a space-delimited header line followed by a content block whose length is given by the last field. The
first record, ``filedesc://``, declares the version, which determines the header fields:

1. URL, IP address, date, content type, length
2. URL, IP address, date, content type, result code, checksum, location, offset, file name, length

ARC has no record ids, record types, digests or ISO 8601 dates. All four are derived deterministically from the record
and its location, so rereading a file produces the same values.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from pyspark.sql import DataFrame, SparkSession

from tickerfold.llm.archive_files import read_block, read_records, split_http
from tickerfold.tables import columns

CAPTURE_COLUMNS = columns(
    string="archive record_id warcinfo_id record_type url ip_address date content_type payload_digest problem",
    int="version",
    bigint="offset payload_bytes",
    binary="http_head payload",
)

# Old crawlers left spaces in URLs and content types, so parsing is anchored on the IP address and date.
_IP_AND_DATE_PATTERN = re.compile(rb" ([0-9A-Fa-f.:]{1,45}|-) (\d{8,17}) ")
_SCHEME_PATTERN = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:")
_FIELDS_AFTER_CONTENT_TYPE = {1: 1, 2: 6}
_FILEDESC_PREFIX = b"filedesc:"
_RESPONSE_SCHEMES = ("http:", "https:", "dns:")
_PRINTABLE = bytes(range(0x21, 0x7F))
_DEFAULT_DATE = "1970-01-01T00:00:00Z"


def read_arc(
    spark: SparkSession,
    folder: str,
    column_names: Sequence[str] = tuple(CAPTURE_COLUMNS),
) -> DataFrame:
    """Read all ``.arc[.gz]`` files under ``folder`` as one row per record, with the selected `CAPTURE_COLUMNS`."""
    return read_records(
        spark,
        folder,
        "arc",
        parse_arc,
        {name: CAPTURE_COLUMNS[name] for name in column_names},
    )


def parse_arc(archive: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield each record of a file with its ``offset`` in the decompressed stream. Concatenated files are read as one.

    Errors are reported in ``problem``. A record cut off by EOF is marked ``truncated`` and keeps its partial content.
    Other error rows have no ``record_id``: parsing resumes at the next valid record after ``bad_header`` or
    ``bad_gzip``, and stops after ``unknown_version``. Files without a ``filedesc`` record default to version 1.
    """
    version, filedesc, is_resyncing = 1, {}, False
    while True:
        offset = stream.tell()
        try:
            if not (line := stream.readline()):
                return
            if line.isspace():
                continue
            is_filedesc = line.startswith(_FILEDESC_PREFIX)
            header = parse_header(line, 1 if is_filedesc else version)
            length = header.pop("length") if header else 0
            block = read_block(stream, length)
        except BadGzipFile:
            yield {"archive": archive, "offset": offset, "problem": "bad_gzip"}
            is_resyncing = True
            continue
        was_resyncing = is_resyncing
        is_resyncing = header is None
        if is_resyncing:
            if not was_resyncing:
                yield {"archive": archive, "offset": offset, "problem": "bad_header"}
            continue
        record = header | {
            "archive": archive,
            "offset": offset,
            "record_id": uuid.uuid5(
                uuid.NAMESPACE_URL,
                f"{archive}#{offset} {header['url']} {header['date']}",
            ).urn,
            "date": header["date"] or filedesc.get("date", _DEFAULT_DATE),
            "problem": "truncated" if len(block) < length else None,
        }
        if is_filedesc:
            if block[:2] not in (b"1 ", b"2 "):
                yield {
                    "archive": archive,
                    "offset": offset,
                    "problem": "unknown_version",
                }
                return
            version, filedesc = int(block[:1]), record
            yield record | _build_warcinfo(header["url"], block) | {"version": version}
        else:
            file_metadata = {
                "version": version,
                "warcinfo_id": filedesc.get("record_id"),
            }
            yield record | _build_capture(record, block) | file_metadata


def parse_header(line: bytes, version: int) -> dict | None:
    """Parse the header fields needed for WARC. Returns None if the line is not a valid header for ``version``."""
    ip_date_match = _SCHEME_PATTERN.match(line) and _IP_AND_DATE_PATTERN.search(line)
    if not ip_date_match:
        return None
    n_fields = _FIELDS_AFTER_CONTENT_TYPE[version]
    content_type, *fields = (
        line[ip_date_match.end() - 1 :].rstrip().rsplit(b" ", n_fields)
    )
    if len(fields) < n_fields or not fields[-1].isdigit() or len(fields[-1]) > 18:
        return None
    content_type = quote_from_bytes(content_type.strip(), _PRINTABLE + b" ")
    return {
        "url": quote_from_bytes(line[: ip_date_match.start()], _PRINTABLE),
        "ip_address": (
            None
            if ip_date_match[1] in (b"-", b"0", b"0.0.0.0")
            else ip_date_match[1].decode()
        ),
        "date": _to_iso_timestamp(ip_date_match[2].decode()),
        "content_type": (
            "application/octet-stream" if "/" not in content_type else content_type
        ),
        "length": int(fields[-1]),
    }


def _to_iso_timestamp(digits: str) -> str | None:
    """Convert ``YYYYMMDDhhmmss`` to ISO 8601, zero-padding missing digits and dropping fractional seconds."""
    digits = digits.ljust(14, "0")
    try:
        return f"{datetime(int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))).isoformat()}Z"
    except ValueError:
        return None


def _build_capture(record: dict, block: bytes) -> dict:
    http_head, payload = split_http(block)
    is_response = http_head or record["url"].lower().startswith(_RESPONSE_SCHEMES)
    content_type = (
        "application/http;msgtype=response" if http_head else record["content_type"]
    )
    return _build_content_fields(
        "response" if is_response else "resource", content_type, http_head, payload
    )


def _build_warcinfo(url: str, block: bytes) -> dict:
    """Convert a ``filedesc`` block to warcinfo fields, including the operator and any metadata after the field list."""
    version_line, *remaining_lines = block.decode("utf-8", "replace").splitlines()
    version, _, origin = [*version_line.split(" ", 2), ""][:3]
    fields = [
        ("format", "WARC File Format 1.1"),
        ("operator", origin),
        ("arc-file", url),
        ("arc-version", version),
    ]
    fields += [("arc-metadata", line) for line in remaining_lines[1:] if line.strip()]
    payload = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return _build_content_fields(
        "warcinfo", "application/warc-fields", b"", payload
    ) | {"url": None, "ip_address": None}


def _build_content_fields(
    record_type: str, content_type: str, http_head: bytes, payload: bytes
) -> dict:
    return {
        "record_type": record_type,
        "content_type": content_type,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
