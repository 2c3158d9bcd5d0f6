"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerfold.functions.literals import literals
from tickerfold.tables import Columns

# The schema of Spark's binaryFile source.
FILE_COLUMNS: Columns = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

_URIS_PER_TASK = 5000


class Folder:
    """A folder on the session's Hadoop file system. Names and patterns are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._file_system.makeQualified(root).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the named file or folder exists."""
        return self._file_system.exists(self._path_class(self.uri, name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching ``pattern``, transferred as one string to avoid a Py4J call per path."""
        statuses = self._file_system.globStatus(self._path_class(self.uri, pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._file_system.create(self._path_class(self.uri, name), False).close()

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the suffix of the Spark part files in this folder."""
        for path in self.glob(f"part-*{old_suffix}"):
            if not self._file_system.rename(
                self._path_class(path),
                self._path_class(path.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"Could not rename {path}")


def get_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each file already listed for a scan, parallelized to keep the list out of the plan."""
    spark = scan_df.sparkSession
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toSeq()
    )
    uris = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava(
        input_files
    )
    uri_rdd = spark._jsc.parallelize(uris, uris.size() // _URIS_PER_TASK + 1).rdd()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, string_encoder), spark
    ).toDF("uri")


def create_literal_df(
    spark: SparkSession, schema: Columns, rows: Iterable[Sequence[str | int]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, avoiding Python workers."""
    values = ", ".join(f"({literals(row)})" for row in rows)
    casts = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(
        f"SELECT {casts} FROM VALUES {values} AS rows({', '.join(schema)})"
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_casts = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_casts} LIMIT 0")
