"""Explicit partitioning and join strategies for cases where data size is a poor estimate of processing cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from frostline.sources.files import get_file_size

BROADCAST_ROW_BYTES = 32 << 20
_BROADCAST_FILE_BYTES = 1 << 20
_NARROW_ROW_BYTES = "64"
_ROW_GROUP_BYTES = 128 << 20
_FIT_TASKS_PER_CORE = 4
_MAX_FILES_TO_STAT = 256


def _get_scan_size_bytes(rows: DataFrame) -> int:
    """Return the total size of a scan's input files, using Spark's existing file listing."""
    return rows._jdf.queryExecution().analyzed().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(scan: DataFrame) -> DataFrame:
    """Add a broadcast hint if the scan's input files are small enough; otherwise return it unchanged."""
    return (
        broadcast(scan) if _get_scan_size_bytes(scan) <= _BROADCAST_FILE_BYTES else scan
    )


def can_broadcast(table: DataFrame, row_bytes: str = _NARROW_ROW_BYTES) -> bool:
    """Return whether a checkpointed ``table`` is small enough to broadcast. ``row_bytes`` is SQL for a row's size."""
    return (
        table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        < BROADCAST_ROW_BYTES
    )


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed or stored ``table`` of narrow rows if its row count is low enough."""
    return broadcast(table) if can_broadcast(table) else table


def can_broadcast_row_count(row_count: int) -> bool:
    """Return whether a table of ``row_count`` narrow rows is small enough to broadcast."""
    return row_count * int(_NARROW_ROW_BYTES) < BROADCAST_ROW_BYTES


def skew_safe_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread: str,
    row_bytes: str = _NARROW_ROW_BYTES,
) -> DataFrame:
    """Left join ``rows``, whose keys may be skewed or null, to a checkpointed ``lookup`` table with no skewed keys.

    A small lookup table is broadcast. Otherwise ``rows`` is salted using ``spread``, an expression that varies within
    a key, and each lookup row is replicated only for the salt values that occur with its key.
    """
    if can_broadcast(lookup, row_bytes):
        return rows.join(broadcast(lookup), list(join_keys), "left")
    salted = rows.selectExpr(
        "*",
        f"pmod(xxhash64({spread}), {get_shuffle_partitions(rows.sparkSession)}) AS _salt",
    )
    salted_lookup = (
        salted.select(*join_keys, "_salt")
        .distinct()
        .join(lookup.hint("merge"), list(join_keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*join_keys, "_salt"], "left").drop(
        "_salt"
    )


def has_enough_scan_parallelism(scan: DataFrame) -> bool:
    """Return whether a plain file scan can use at least half the cores.

    Returns False without checking file sizes if there are more than ``_MAX_FILES_TO_STAT`` files.
    """
    spark = scan.sparkSession
    paths = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not cores <= 2 * len(paths) <= 2 * _MAX_FILES_TO_STAT:
        return False
    total_bytes = _get_scan_size_bytes(scan)
    return all(get_file_size(spark, path) * cores <= 2 * total_bytes for path in paths)


def repartition_for_parsing(scan: DataFrame, id_column: str) -> DataFrame:
    """Distribute scanned payloads across all cores for parsing.

    Parsing a payload costs far more than shuffling it, so inputs smaller than one Parquet row group per core are
    repartitioned. Larger inputs keep their scan partitioning.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if _get_scan_size_bytes(scan) >= cores * _ROW_GROUP_BYTES:
        return scan
    return scan.repartition(cores, expr(f"xxhash64({id_column})"))


def repartition_by_station(days: DataFrame) -> DataFrame:
    """Repartition by station using the full shuffle partition count, as each day expands into several wide samples."""
    return days.repartition(get_shuffle_partitions(days.sparkSession), "station_id")


def repartition_by_fit_key(samples: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition samples by model ``key`` into several tasks per core, as fitting costs far more than shuffling."""
    spark = samples.sparkSession
    num_partitions = max(
        _FIT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )
    return samples.repartition(num_partitions, *key)
