"""Path and file utilities backed by Spark's Hadoop file systems."""

from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from frostline.sources.tables import Table


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path, for use in Python tasks."""
    return FileSystem.from_uri(quote(uri, safe=punctuation))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI in the format of ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, including any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def finished_folders(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the matching directories that contain a ``_SUCCESS`` marker, in descending name order.

    Markers are checked lazily because each check is a separate storage request.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path) or ()
    for index in reversed(range(len(sorted_statuses))):
        folder = sorted_statuses[index].getPath()
        if fs.exists(folder.suffix("/_SUCCESS")):
            yield folder.toString()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def read_parquet(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Read ``paths`` with the table's declared schema, or return an empty relation if there are no paths."""
    if not paths:
        return create_empty_df(spark, table.schema)
    return spark.read.schema(table.schema).parquet(*paths)
