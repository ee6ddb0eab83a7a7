"""Row ordering and numbering helpers that stay distributed even when keys are heavily skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_NUM_ID_BUCKETS = 65536
_IDS_PER_STRETCH = 1 << 20


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def summarise(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)``, with both given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def find_differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, compared on the columns of ``old``."""
    combined = old.selectExpr("*", "-1 AS _side").union(
        new.selectExpr(*old.columns, "1")
    )
    return (
        summarise(combined, old.columns, "sum(_side) AS _side")
        .filter("_side != 0")
        .drop("_side")
    )


def with_pushdown_barrier(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from re-evaluating it.

    Catalyst pushes a filter through a projection by inlining the projected expression and its dependencies into the
    filter. It does not do this through a generator, so the value is exploded from a single-element array.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, count: int, rank_column: str
) -> DataFrame:
    """Return the first ``count`` rows per key, ranked from 1 in ``rank_column``. ``order_by`` must be a total order.

    Spark applies the limit in each task before the shuffle, so hot keys are reduced map-side.
    """
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_column}",
    )
    return ranked.filter(f"{rank_column} <= {count}")


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row of each. ``order_by`` must be a total order."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def with_previous(
    rows: DataFrame, keys: Sequence[str], time: str, tie: str, carried: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``carried`` columns from the key's prior row by ``time``, then ``tie``."""
    return _with_adjacent_row(
        rows, keys, time, tie, carried, name="previous", direction="ASC"
    )


def with_following(
    rows: DataFrame, keys: Sequence[str], time: str, tie: str, carried: Sequence[str]
) -> DataFrame:
    """Add ``following``, a struct of the ``carried`` columns from the key's next row by ``time``, then ``tie``."""
    return _with_adjacent_row(
        rows, keys, time, tie, carried, name="following", direction="DESC"
    )


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    tie: str,
    carried: Sequence[str],
    name: str,
    direction: str,
) -> DataFrame:
    """Compute a skew-safe ``lag`` in one scan, without sorting a whole key, or a burst of its rows, in one task.

    ``tie`` is a tiebreaker id, and ``time`` is a timestamp or that same id. The lag runs over progressively coarser
    window partitions: an id range within one timestamp, a minute, then the whole key. Only the first row of each
    partition has no predecessor, so only it moves to the next level, carrying the values of that partition's last row.
    All other rows stay in their finest-grained partition.
    """
    id_range = f"{tie} DIV {_IDS_PER_STRETCH}"
    is_timestamp = dict(rows.dtypes)[time] == "timestamp"
    partition_levels = (
        [[time, id_range], [f"unix_seconds({time}) DIV 60"], []]
        if is_timestamp
        else [[id_range], []]
    )
    order_by = ", ".join(
        f"{column} {direction}" for column in dict.fromkeys([time, tie])
    )
    resolved_partition = (
        f"if({name} IS NULL, NULL, struct({', '.join(partition_levels[0])}))"
    )
    value_struct = f"struct({', '.join(carried)})"
    paired = rows.selectExpr(
        "*", f"{value_struct} AS _last", f"if(false, {value_struct}, NULL) AS {name}"
    )
    for level in partition_levels:
        window = f"PARTITION BY {', '.join([*keys, *level, resolved_partition])} ORDER BY {order_by}"
        paired = paired.selectExpr(
            f"* EXCEPT (_last, {name})",
            f"last(_last) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _last",
            f"coalesce({name}, lag(_last) OVER ({window})) AS {name}",
        )
    return paired.drop("_last")


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Number each key's rows from 1, ordered by the unique ``id_column``.

    Rows are numbered within id ranges, then offset by the row count of the preceding ranges.
    """
    partition_by = ", ".join(keys)
    range_keys = [*keys, "_stretch"]
    with_id_range = rows.selectExpr(
        "*", f"{id_column} DIV {_IDS_PER_STRETCH} AS _stretch"
    )
    offsets = summarise(with_id_range, range_keys, "count(*) AS _rows").selectExpr(
        *range_keys,
        f"int(sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _stretch) - _rows) AS _earlier",
    )
    rank_in_range = f"row_number() OVER (PARTITION BY {partition_by}, _stretch ORDER BY {id_column})"
    return (
        with_id_range.join(offsets.filter("_earlier > 0"), range_keys, "left")
        .selectExpr("*", f"coalesce(_earlier, 0) + {rank_in_range} AS {name}")
        .drop("_stretch", "_earlier")
    )


def id_bucket_expr(key: Sequence[str]) -> str:
    """Return SQL for a key's hash bucket. Rows already partitioned by it are assigned ids without another shuffle."""
    return f"pmod(xxhash64({', '.join(key)}), {_NUM_ID_BUCKETS})"


def with_surrogate_ids(
    rows: DataFrame, name: str, key: Sequence[str], above: int
) -> DataFrame:
    """Assign distinct surrogate ids greater than ``above``. ``key`` must uniquely identify each row.

    Rows are numbered within hash buckets, and ids are interleaved across buckets. This avoids a global sort and is
    deterministic across task retries.
    """
    order_by = ", ".join(key)
    bucket = id_bucket_expr(key)
    rank_in_bucket = (
        f"CAST(row_number() OVER (PARTITION BY {bucket} ORDER BY {order_by}) AS bigint)"
    )
    return rows.selectExpr(
        "*",
        f"({rank_in_bucket} - 1) * {_NUM_ID_BUCKETS} + {bucket} + {above + 1} AS {name}",
    )
