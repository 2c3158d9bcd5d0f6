"""Read and write WARC 1.1 files (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from gzip import BadGzipFile
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tickerfold.llm.archive_files import (
    read_block,
    read_records,
    split_http,
    write_records,
)
from tickerfold.operators.keys import first_per_key, match, union_all
from tickerfold.tables import columns

# Maps each column to its WARC header name and value template.
_FIELDS = {
    "record_type": ("WARC-Type", "{}"),
    "record_id": ("WARC-Record-ID", "<{}>"),
    "date": ("WARC-Date", "{}"),
    "url": ("WARC-Target-URI", "{}"),
    "ip_address": ("WARC-IP-Address", "{}"),
    "warcinfo_id": ("WARC-Warcinfo-ID", "<{}>"),
    "profile": ("WARC-Profile", "{}"),
    "refers_to": ("WARC-Refers-To", "<{}>"),
    "refers_to_url": ("WARC-Refers-To-Target-URI", "{}"),
    "refers_to_date": ("WARC-Refers-To-Date", "{}"),
    "truncated": ("WARC-Truncated", "{}"),
    "payload_digest": ("WARC-Payload-Digest", "sha256:{}"),
    "block_digest": ("WARC-Block-Digest", "sha256:{}"),
    "content_type": ("Content-Type", "{}"),
    "content_length": ("Content-Length", "{}"),
}
_COLUMN_OF_FIELD = {field.lower(): column for column, (field, _) in _FIELDS.items()}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

RECORD_COLUMNS = columns(
    string="""archive record_id record_type date url ip_address warcinfo_id content_type refers_to refers_to_url
    refers_to_date truncated payload_digest problem""",
    bigint="offset payload_bytes",
    binary="http_head payload",
)


def write_warc(df: DataFrame, path: str, level: int = 1) -> None:
    """Write ``df`` as ``.warc.gz`` to the new directory ``path``, one file per task and one gzip member per record.

    ``record_type``, ``record_id`` and ``date`` are required. The other `RECORD_COLUMNS` are optional.
    """
    write_records(
        df.select(*(name for name in df.columns if name in RECORD_COLUMNS)),
        render,
        path,
        "warc",
        level,
    )


def read_warc(
    spark: SparkSession, path: str, column_names: Sequence[str] = tuple(RECORD_COLUMNS)
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path``, one row per record.

    ``column_names`` selects which of the `RECORD_COLUMNS` to return.
    """
    return read_records(
        spark,
        path,
        "warc",
        parse_warc,
        {name: RECORD_COLUMNS[name] for name in column_names},
    )


def resolve_revisits(df: DataFrame, *column_names: str) -> DataFrame:
    """Add an ``original`` struct that holds, for each revisit, the given columns of the record it refers to."""
    non_revisits = df.filter("refers_to IS NULL")
    originals = non_revisits.selectExpr(
        "record_id AS refers_to", f"struct({', '.join(column_names)}) AS original"
    )
    deduplicated = first_per_key(originals, ["refers_to"], ["original"])
    return union_all(
        [
            match(df.filter("refers_to IS NOT NULL"), deduplicated, ["refers_to"]),
            non_revisits,
        ]
    )


def render(record: dict) -> bytes:
    """Serialise one record to bytes. Null fields are omitted, and a null HTTP head or payload is treated as empty."""
    block = (record.get("http_head") or b"") + (record.get("payload") or b"")
    values = record | {
        "profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record["record_type"] == "revisit" else None
        ),
        "block_digest": hashlib.sha256(block).hexdigest(),
        "content_length": len(block),
    }
    header_lines = [
        f"{field}: {template.format(value)}".replace("\r", "%0D").replace("\n", "%0A")
        for column, (field, template) in _FIELDS.items()
        if (value := values.get(column)) is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *header_lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def parse_warc(archive: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield one file's records, computing ``payload_bytes`` and the SHA-256 ``payload_digest`` from the bytes read.

    Revisits have no payload and keep their declared digest. Corrupt records have ``problem`` set to ``truncated`` or
    ``bad_digest``. ``bad_header`` and ``bad_gzip`` errors are emitted as separate rows, as in `arc.parse_arc`.
    """
    is_resyncing = False
    while True:
        start = stream.tell()
        try:
            if not (line := stream.readline()):
                return
            if line.isspace():
                continue
            record = {"archive": archive, "offset": start} | (
                _read_header_fields(stream) if line.startswith(b"WARC/") else {}
            )
            length = record.get("content_length", "")
            was_resyncing, is_resyncing = is_resyncing, not (
                length.isdecimal() and len(length) <= 18
            )
            if not is_resyncing:
                yield record | _add_payload_fields(
                    record, read_block(stream, int(length))
                )
            elif not was_resyncing:
                yield {"archive": archive, "offset": start, "problem": "bad_header"}
        except BadGzipFile:
            yield {"archive": archive, "offset": start, "problem": "bad_gzip"}
            is_resyncing = True


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read known header fields up to the next blank line. Names are case-insensitive, and folded lines are joined."""
    fields, column = {}, None
    while line := stream.readline().decode("utf-8", "replace").rstrip():
        if line[0] in " \t":
            value = f"{fields.get(column, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            column = _COLUMN_OF_FIELD.get(name.lower())
        if column:
            value = value.strip()
            fields[column] = value[1:-1] if value[:1] + value[-1:] == "<>" else value
    return fields


def _add_payload_fields(record: dict, block: bytes) -> dict:
    is_http = record.get("content_type", "").lower().startswith("application/http")
    head, payload = split_http(block) if is_http else (b"", block)
    is_truncated = len(block) < int(record["content_length"])
    is_valid = _matches_digest(block, record.get("block_digest", ""))
    fields = {
        "http_head": head,
        "problem": "truncated" if is_truncated else None if is_valid else "bad_digest",
    }
    if record.get("record_type") == "revisit":
        return fields | {
            "payload_digest": record.get("payload_digest", "").removeprefix("sha256:")
            or None
        }
    digest = hashlib.sha256(payload).hexdigest()
    return fields | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check ``block`` against a hex or Base32 digest. A missing digest or unknown algorithm always passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
