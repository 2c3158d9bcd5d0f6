"""Crash-safe storage for partitioned tables and file exports under one root directory.

Appends use Spark's append mode, and replacements use dynamic partition overwrite. An in-place overwrite deletes a
partition before moving the new data in, so a crash between the two steps would lose it. To avoid this, the innermost
partition column is ``generation``: an overwrite atomically creates the next generation, and readers use the highest.

Nothing is ever deleted: `Store.superseded` lists what a retention policy may remove. Each table supports one writer at
a time, and the file system must provide atomic directory renames.
"""

from __future__ import annotations

import random
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast

from tickerfold.functions.literals import is_in_null_safe, literal
from tickerfold.operators.conform import schema_cast_exprs, add_missing_columns
from tickerfold.operators.keys import (
    aggregate,
    first_per_key,
    match,
    get_new_rows,
    replace_groups,
)
from tickerfold.session import (
    fits_single_task,
    materialize,
    new_scratch_path,
    task_count,
)
from tickerfold.sources.files import FILE_COLUMNS, Folder, create_empty_df
from tickerfold.tables import (
    BUCKET_OF,
    KEY_YEAR,
    Table,
    get_arrival_order_columns,
    to_ddl,
)

_GENERATION_PREFIX = "/generation="
_PUBLISHED = "_PUBLISHED"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_BUCKETS = 4
_CLOCK_TOLERANCE_SECONDS = 24 * 3600

# Table partitions, each identified by its `Table.label`.
Partitions = Collection[str]


class Store:
    """Reads and writes the tables and exports under one root directory.

    A bucketed table keeps the ``n_buckets`` it was created with, which defaults to one per cluster core.
    """

    def __init__(
        self, spark: SparkSession, root: str, n_buckets: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._n_buckets = n_buckets or max(_MIN_BUCKETS, task_count(spark))
        if self._folder.glob("*/snapshot=*"):
            raise ValueError(
                f"{root} is a store of snapshot folders, which are no longer read. Load a new store."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def exists(self, table: Table) -> bool:
        """Return whether any row has ever been written to the table."""
        return bool(self._partition_folders(table))

    def read(self, table: Table, within: Partitions | None = None) -> DataFrame:
        """Read the current rows, optionally only from the ``within`` partitions. A missing table reads as empty."""
        df = _select_table_columns(table, self._scan(table, within))
        return (
            first_per_key(df, table.key, [f"{table.version} DESC"])
            if table.version
            else df
        )

    def read_near(self, table: Table, batch_df: DataFrame) -> DataFrame | None:
        """Read at least the year partitions covering the keys in ``batch_df``, using dynamic partition pruning.

        Returns None if the table does not exist, so an initial load can skip all checks against existing keys.
        """
        if not self.exists(table):
            return None
        df = self._scan(table)
        if KEY_YEAR in df.columns and not fits_single_task(df):
            # One row per year keeps the broadcast small. The filter is always true, but Spark needs one to prune.
            years_df = aggregate(
                batch_df, [f"{table.year} AS {KEY_YEAR}"], "count(*) AS n_rows"
            ).filter("n_rows > 0")
            df = df.join(broadcast(years_df), KEY_YEAR, "left_semi")
        return _select_table_columns(table, df)

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the labels of the partitions that the rows of ``df`` belong to."""
        return {
            label
            for (label,) in self._placed(table, df)
            .selectExpr(table.label)
            .distinct()
            .collect()
        }

    def append(
        self, table: Table, df: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Append ``df``, creating the table if needed. Return all rows written under ``load_id`` (new by default)."""
        load_id = load_id or uuid.uuid4().hex
        min_mtime = int(time.time()) - _CLOCK_TOLERANCE_SECONDS
        labels_by_generation = defaultdict(list)
        for label, folder in _get_latest_generations(
            table, self._folders(table)
        ).items():
            labels_by_generation[_parse_generation(folder)].append(label)
        when_clauses = [
            f"WHEN {is_in_null_safe(table.label, labels_by_generation[generation])} THEN {generation}"
            for generation in labels_by_generation
            if generation
        ]
        writer = self._writer(
            table,
            df,
            load_id,
            f"CASE {' '.join(when_clauses)} ELSE 0 END" if when_clauses else "0",
        )
        # Jobs with the same attempt ID share a staging directory and would commit files left there by a killed job.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().getrandbits(31),
        )
        writer.mode("append").save(self._path(table))
        is_new = f"load_id = {literal(load_id)} AND _metadata.file_modification_time > timestamp_seconds({min_mtime})"
        return _select_table_columns(table, self._scan(table, condition=is_new))

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Append the earliest-arriving row for each key not yet in the table, and return the appended rows."""
        incoming_df = add_missing_columns(
            df.coalesce(1) if fits_single_task(df) else df, table.columns
        )
        partition_exprs = (
            [*table.partition_by, table.year] if KEY_YEAR in table.levels else []
        )
        new_df = get_new_rows(
            incoming_df,
            self.read_near(table, incoming_df),
            table.key,
            get_arrival_order_columns(df.columns),
            partition_exprs,
        )
        return self.append(table.clustered if partition_exprs else table, new_df)

    def replace(
        self, table: Table, df: DataFrame, within: Partitions | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, or only the ``within`` partitions with the rows that belong to them."""
        folders = self._folders(table, within)
        generation = 1 + max(map(_parse_generation, folders), default=-1)
        writer = self._writer(table, df, None, str(generation), within).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self._path(table))
        for folder in self.current(table, within) if folders else ():
            if _parse_generation(folder) < generation:
                self._folder.touch(
                    f"{folder.rpartition(_GENERATION_PREFIX)[0]}{_GENERATION_PREFIX}{generation}/_EMPTY"
                )
        return self.read(table, within)

    def fill(self, table: Table, df: DataFrame) -> None:
        """Write only the partitions of ``df`` that have never existed in the table, leaving the others unchanged."""
        if not (
            existing_partitions := _get_latest_generations(table, self._folders(table))
        ):
            self.replace(table, df)
        elif missing_partitions := self.partitions_of(table, df) - set(
            existing_partitions
        ):
            self.replace(table, df, missing_partitions)

    def upsert(
        self, table: Table, updates_df: DataFrame, unless: str | None = None
    ) -> DataFrame:
        """Upsert ``updates_df`` by key, rewriting only the affected partitions.

        Returns the updates with ``stored``, a struct of the matching existing row's origin columns, or null if there
        is no match. An update is not applied if the ``unless`` condition is true for those returned columns.
        """
        origin_expr = f"struct({', '.join(get_arrival_order_columns(table.columns))})"
        if not self.exists(table):
            return self.replace(table, updates_df).selectExpr(
                "*", f"IF(false, {origin_expr}, NULL) AS stored"
            )
        updates_df = materialize(
            updates_df.selectExpr(*schema_cast_exprs(updates_df, table.columns))
        )
        existing_df = self.read(table, within := self.partitions_of(table, updates_df))
        joined_df = match(
            updates_df,
            existing_df.selectExpr(*table.key, f"{origin_expr} AS stored"),
            table.key,
        )
        if unless:
            updates_df = match(
                updates_df, joined_df.filter(unless), table.key, "left_anti"
            )
            existing_df = self.read(
                table, within := self.partitions_of(table, updates_df)
            )
        if within:
            self.replace(
                table,
                replace_groups(existing_df, updates_df, updates_df, table.key),
                within,
            )
        return joined_df

    def file_stream(self, tables: Iterable[Table]) -> DataFrame:
        """Stream the ``path`` of every file added to the Parquet ``tables``, without opening the files."""
        pattern = f"{self.root}/{{{','.join(table.folder for table in tables)}}}"
        reader = self.spark.readStream.format("binaryFile").options(
            recursiveFileLookup=True
        )
        return reader.schema(to_ddl(FILE_COLUMNS)).load(pattern).select("path")

    def read_appended(self, table: Table, paths: Iterable[str]) -> DataFrame | None:
        """Read appended (not rewritten) rows from the table's files in ``paths``. Return None if no file matches."""
        table_paths = [path for path in paths if f"/{table.folder}/" in path]
        return (
            _select_table_columns(
                table, self._load(table, table_paths).filter("load_id IS NOT NULL")
            )
            if table_paths
            else None
        )

    def current(self, table: Table, within: Partitions | None = None) -> list[str]:
        """List the latest generation directory of each partition, optionally limited to ``within``."""
        return sorted(
            _get_latest_generations(table, self._folders(table, within)).values()
        )

    def superseded(self, table: Table) -> list[str]:
        """List the generation directories that have been replaced and that new readers will not open."""
        folders = self._folders(table)
        return sorted(
            set(folders) - set(_get_latest_generations(table, folders).values())
        )

    @contextmanager
    def publishing(self, export_name: str) -> Iterator[str]:
        """Yield a new directory for an export. It supersedes the previous one if the block exits without error."""
        generations = map(
            _parse_generation, self._folder.glob(f"{export_name}{_GENERATION_PREFIX}*")
        )
        folder = f"{self.root}/{export_name}{_GENERATION_PREFIX}{1 + max(generations, default=-1)}"
        yield folder
        self._folder.touch(f"{folder}/{_PUBLISHED}")

    def published(self, export_name: str) -> str | None:
        """Return the directory of the export's latest published generation, or None if there is none."""
        markers = self._folder.glob(f"{export_name}{_GENERATION_PREFIX}*/{_PUBLISHED}")
        return max(
            (marker.rpartition("/")[0] for marker in markers),
            key=_parse_generation,
            default=None,
        )

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.folder}"

    def _partition_folders(self, table: Table) -> list[str]:
        return self._folder.glob(
            "/".join(
                [
                    table.folder,
                    *(f"{name}=*" for name in table.levels or ["generation"]),
                ]
            )
        )

    def _folders(self, table: Table, within: Partitions | None = None) -> list[str]:
        """List all generation directories, optionally limited to ``within``. Other years and buckets are not listed."""
        partition_globs = dict.fromkeys(table.levels, "*")
        if within is not None and (table.day or table.bucket_by):
            partition_globs[list(partition_globs)[-1]] = (
                "{" + ",".join({label.rpartition("/")[2] for label in within}) + "}"
            )
        folders = self._folder.glob(
            "/".join([table.folder, *map("=".join, partition_globs.items())])
            + f"{_GENERATION_PREFIX}*"
        )
        return [
            folder
            for folder in folders
            if within is None or _parse_partition_label(table, folder) in within
        ]

    def _scan(
        self,
        table: Table,
        within: Partitions | None = None,
        condition: str | None = None,
    ) -> DataFrame:
        folders = self._folders(table, within)
        if not (
            latest_folders := list(_get_latest_generations(table, folders).values())
        ):
            return create_empty_df(self.spark, table.columns)
        if within is None:
            df = self._load(
                table,
                (
                    [self._path(table)]
                    if len(latest_folders) == len(folders)
                    else latest_folders
                ),
            )
        else:
            df = self._load(table, latest_folders).filter(
                is_in_null_safe(table.label, within)
            )
        return df.filter(condition) if condition else df

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        schema = to_ddl(
            table.columns | {"load_id": "string"} | table.levels | {"generation": "int"}
        )
        return self.spark.read.load(
            paths, table.file_format, schema, basePath=self._path(table)
        )

    def _placed(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the derived year or bucket partition column to ``df``, if the table has one."""
        if not table.bucket_by:
            return (
                df.selectExpr("*", f"{table.year} AS {KEY_YEAR}") if table.day else df
            )
        bucket_counts = (
            int(folder.rpartition(BUCKET_OF)[2])
            for folder in self._partition_folders(table)
        )
        return df.selectExpr("*", table.bucket(next(bucket_counts, self._n_buckets)))

    def _writer(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None,
        generation_expr: str,
        within: Partitions | None = None,
    ) -> DataFrameWriter:
        """Build the writer. AQE splits and coalesces partitions, so file count depends on data size, not task count."""
        conformed_df = self._placed(
            table, df.selectExpr(*schema_cast_exprs(df, table.columns))
        )
        if within is not None:
            conformed_df = conformed_df.filter(is_in_null_safe(table.label, within))
        if table.levels and table.rebalance:
            conformed_df = conformed_df.hint("rebalance", *table.levels)
        output_df = conformed_df.selectExpr(
            "*",
            f"string({literal(load_id)}) AS load_id",
            f"{generation_expr} AS generation",
        )
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(
                *table.levels, "generation", *table.sort_by
            )
        writer = output_df.write.format(table.file_format).options(
            **table.write_options
        )
        return writer.partitionBy(*table.levels, "generation")


def _parse_generation(folder: str) -> int:
    return int(folder.rpartition(_GENERATION_PREFIX)[2])


def _parse_partition_label(table: Table, folder: str) -> str:
    segments = folder.split("/")[-1 - len(table.levels) : -1]
    return "/".join(
        unquote(segment.partition("=")[2]).removeprefix(_HIVE_DEFAULT_PARTITION)
        for segment in segments
    )


def _get_latest_generations(table: Table, folders: Iterable[str]) -> dict[str, str]:
    """Map each partition label to the directory of its highest generation."""
    return {
        _parse_partition_label(table, folder): folder
        for folder in sorted(folders, key=_parse_generation)
    }


def _select_table_columns(table: Table, scan_df: DataFrame) -> DataFrame:
    """Select the table's columns in schema order. Scans put partition columns last, as most schemas already do."""
    table_df = scan_df.drop(
        "load_id",
        "generation",
        *(name for name in table.levels if name not in table.columns),
    )
    is_in_order = (
        tuple(table.columns)[len(table.columns) - len(table.partition_by) :]
        == table.partition_by
    )
    return table_df if is_in_order else table_df.selectExpr(*table.columns)
