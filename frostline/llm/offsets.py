"""Distributed prefix sums that tolerate skewed keys."""

from pyspark.sql import DataFrame

from frostline.operators.placement import get_shuffle_partitions
from frostline.operators.rows import summarise

_RANGES_PER_PARTITION = 4


def with_offsets(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    key_col: str,
    order_col: str,
    upper_bound: int,
    ties: str = "",
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_expr`` per ``key_col``.

    Rows are ordered by ``order_col``, with ``ties`` as the tie-breaker. ``order_col`` should be an integer uniformly
    distributed over ``[0, upper_bound)``. Rows are bucketed into ranges of it and summed within each bucket, then
    offset by the total of the preceding buckets. This avoids sorting all rows for a key in a single task.
    """
    bucket_width = (
        upper_bound // (_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    bucketed_df = df.selectExpr("*", f"{order_col} DIV {bucket_width} AS _range")
    bucket_offsets = summarise(
        bucketed_df, [key_col, "_range"], f"sum({value_expr}) AS _total"
    ).selectExpr(
        key_col,
        "_range",
        f"sum(_total) OVER (PARTITION BY {key_col} ORDER BY _range) - _total AS _base",
    )
    order_by = ", ".join(filter(None, (order_col, ties)))
    running_sum_expr = f"sum({value_expr}) OVER (PARTITION BY {key_col}, _range ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    offset_expr = f"_base + {running_sum_expr} - {value_expr} AS {output_col}"
    return (
        bucketed_df.join(bucket_offsets, [key_col, "_range"])
        .selectExpr("*", offset_expr)
        .drop("_range", "_base")
    )
