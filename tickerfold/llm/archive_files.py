"""Read and write web archive files: length-prefixed records, either uncompressed or with one gzip member per record.

All I/O uses Spark's built-in data sources, so any file system is supported and task retries leave no orphaned files.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerfold.llm.tasks import MAX_SLICE_BYTES, distribute_library
from tickerfold.sources.files import Folder
from tickerfold.tables import Columns, to_ddl

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, so this bounds the decompressed size of each chunk.
_COMPRESSED_CHUNK_BYTES = 8 << 10
_PADDING_PATTERN = re.compile(rb"\0*")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_RECORDS_PER_BATCH = 2000

Parser = Callable[[str, BinaryIO], Iterable[dict]]


def read_records(
    spark: SparkSession, folder: str, suffix: str, parse: Parser, columns: Columns
) -> DataFrame:
    """Parse each ``*.<suffix>[.gz]`` file under ``folder`` into records with the given ``columns``.

    ``parse`` receives the file path relative to the folder and a decompressed byte stream. Each task holds one raw file
    in memory, which Spark limits to 2 GB, plus a few megabytes of parsed records.
    """
    distribute_library(spark)
    root = Folder(spark, folder).uri
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def parse_files(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in files:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from parse(
                    path.removeprefix(f"{root}/"), unpacked(content.as_py())
                )

    files_df = spark.read.load(
        root,
        "binaryFile",
        pathGlobFilter=f"*.{{{suffix},{suffix}.gz}}",
        recursiveFileLookup=True,
    )
    return files_df.select("path", "content").mapInArrow(
        lambda files: _batches(parse_files(files), arrow_schema), schema
    )


def write_records(
    df: DataFrame,
    serialize: Callable[[dict], bytes],
    folder: str,
    suffix: str,
    level: int,
) -> None:
    """Serialize each row and write it as a gzip member to ``*.<suffix>.gz`` files in the new ``folder``.

    Spark's text sink writes bytes unchanged but appends a separator to each row. A gzip member ends with the high byte
    of its uncompressed size, normally zero, so that byte is dropped and the NUL separator restores it. If the byte is
    nonzero, an empty member is appended first.
    """
    distribute_library(df.sparkSession)

    def compress_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows_per_slice = max(
                1, len(batch) * MAX_SLICE_BYTES // max(1, batch.nbytes)
            )
            for start in range(0, len(batch), rows_per_slice):
                for row in batch.slice(start, rows_per_slice).to_pylist():
                    member = gzip.compress(serialize(row), level, mtime=0)
                    yield {
                        "member": (
                            member + gzip.compress(b"", mtime=0)
                            if member[-1]
                            else member
                        )[:-1]
                    }

    arrow_schema = pa.schema({"member": pa.binary()})
    compressed_df = df.mapInArrow(
        lambda batches: _batches(compress_rows(batches), arrow_schema), "member binary"
    )
    compressed_df.selectExpr("string(member)").write.text(
        folder, compression="none", lineSep="\0"
    )
    Folder(df.sparkSession, folder).change_suffix(".txt", f".{suffix}.gz")


def unpacked(content: bytes) -> BinaryIO:
    """Return a stream over ``content``, decompressing it lazily if it starts with the gzip magic number.

    A read that hits corrupt members raises ``BadGzipFile``, and the next read resumes at the following valid member.
    A member truncated by EOF yields its partial data. A corrupt member loses roughly its last `MAX_SLICE_BYTES`,
    which for a typical single-record member is all of its data.
    """
    return (
        io.BufferedReader(_GzipMemberStream(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, MAX_SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the trailing blank line) and payload. Non-HTTP input is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


class _GzipMemberStream(io.RawIOBase):
    """Readable stream over the output of `_decompress_members`."""

    def __init__(self, content: bytes) -> None:
        self._slices = (chunk for chunk in _decompress_members(content) if chunk != b"")
        self._rest, self._n_read = memoryview(b""), 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._n_read

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest:
            if (chunk := next(self._slices, b"")) is None:
                raise gzip.BadGzipFile(
                    f"Damaged member after {self._n_read} unpacked bytes"
                )
            self._rest = memoryview(chunk)
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        self._n_read += size
        return size


def _decompress_members(content: bytes) -> Iterator[bytearray | None]:
    """Yield decompressed chunks from all gzip members, and one None for each run of consecutive corrupt members."""
    start = 0
    while (start := _PADDING_PATTERN.match(content, start).end()) < len(content):
        buffer = bytearray()
        try:
            for data, end in _decompress_member(content, start):
                if len(buffer) >= MAX_SLICE_BYTES:
                    yield buffer
                    buffer = bytearray()
                buffer += data
            yield buffer
        except (EOFError, zlib.error) as error:
            end = _find_next_valid_member(content, start)
            if isinstance(error, EOFError) and end == len(content):
                yield buffer
            yield None
        start = end


def _decompress_member(content: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """Yield decompressed chunks of the gzip member at ``start``, each with the offset reached in ``content``."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := content[start : start + _COMPRESSED_CHUNK_BYTES]):
            raise EOFError
        data = decompressor.decompress(compressed)
        start += len(compressed) - len(decompressor.unused_data)
        yield data, start


def _find_next_valid_member(content: bytes, start: int) -> int:
    """Return the offset of the first member after ``start`` with a valid checksum, or ``len(content)`` if none."""
    while (start := content.find(_GZIP_MAGIC, start + 1)) >= 0:
        with suppress(EOFError, zlib.error):
            deque(_decompress_member(content, start), maxlen=0)
            return start
    return len(content)


def _batches(
    records: Iterable[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += sum(len(value) for value in record.values() if type(value) is bytes)
        if n_bytes >= MAX_SLICE_BYTES or len(buffer) >= _RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
