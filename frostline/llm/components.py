"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame

from frostline.operators.placement import skew_safe_left_join
from frostline.operators.rows import summarise
from frostline.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``one``, ``other``: bigint) with its ``component``, the id of a member node.

    Each iteration assigns every node to the leader of its neighbourhood and contracts the graph onto those leaders.
    Leaders are chosen by hash, so even a long chain shrinks by a constant fraction per iteration. High-degree nodes are
    partially aggregated before each shuffle. Nodes that have only self-loops are omitted.
    """
    edges = _deduplicate_edges(edges)
    assignments = None
    while not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(one, other)) AS node",
            "if(xxhash64(one) < xxhash64(other), one, other) AS candidate",
        )
        leaders = checkpoint(
            summarise(
                endpoints, ["node"], "min_by(candidate, xxhash64(candidate)) AS leader"
            )
        )
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, leaders, "one", "other"),
                leaders,
                "other",
                "one",
            )
        )
        if assignments is None:
            assignments = leaders.withColumnRenamed("leader", "component")
        else:
            assignments = checkpoint(
                _replace_with_leaders(assignments, leaders, "component", "node")
            )
    return (
        edges.toDF("node", "component")
        if assignments is None
        else assignments.select("node", "component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return checkpoint(ordered.filter("one != other").distinct())


def _replace_with_leaders(
    pairs: DataFrame, leaders: DataFrame, column: str, other_column: str
) -> DataFrame:
    """Replace each node in ``column`` of ``pairs`` with its leader, if it has one."""
    joined = skew_safe_left_join(
        pairs, leaders.withColumnRenamed("node", column), [column], spread=other_column
    )
    return joined.selectExpr(f"coalesce(leader, {column}) AS {column}", other_column)
