"""Utilities for running Python UDFs over a text column in size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerfold.llm.documents import text_or_empty, with_derived_columns
from tickerfold.session import new_scratch_path

MAX_SLICE_BYTES = 2 << 20

_ARCHIVE_NAME = "tickerfold-tasks.zip"
# Python's per-entry memory overhead for a dict of bytes, excluding the key and value contents.
_CACHE_ENTRY_BYTES = 140


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def with_text_columns(
    docs: DataFrame, compute_fn: Callable[[pa.StringArray], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` to ``docs`` using an Arrow UDF.

    ``compute_fn`` takes a slice of non-null texts and returns one array per output column. Only the text column is
    sent to Python, and no shuffle is required.
    """
    distribute_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                values = compute_fn(texts[row_slice].cast(pa.string()))
                arrays = [
                    pa.array(value, field.type)
                    for value, field in zip(values, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_struct = arrow_udf(process_batches, schema)(valid_utf8_text())
    return with_derived_columns(
        docs,
        result_struct,
        lambda result: {name: result[name] for name in schema.names},
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most `MAX_SLICE_BYTES`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    MAX_SLICE_BYTES + (end_offsets[start - 1] if start else 0),
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, along with its value offsets."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCache:
    """Caches the per-word results of ``compute_fn``. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 96 << 20,
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def look_up(self, distinct_words: pa.BinaryArray) -> list[bytes]:
        """Return the value for each word, computing and storing any cache misses."""
        if self._n_bytes > self._max_bytes:
            self._known, self._n_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices,
            self._compute([words[i] for i in miss_indices]) if miss_indices else (),
        ):
            values[i] = self._known[words[i]] = value
            self._n_bytes += _CACHE_ENTRY_BYTES + len(words[i]) + len(value)
        return values


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, unless it was already supplied via ``--py-files``."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    # In local mode, write under the SparkFiles root so the archive survives scratch directory cleanup between jobs.
    archive_dir = (
        f"file:{SparkFiles.getRootDirectory()}/own"
        if sc._jsc.isLocal()
        else new_scratch_path(spark, "code")
    )
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{archive_dir}/{_ARCHIVE_NAME}")
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path.toString())
