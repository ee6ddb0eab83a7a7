"""Audit the replicas of a WARC collection with Merkle trees.

A tree is built for each copy of a file. Its leaves are record digests, their parents cover fixed offset ranges, and
each higher level covers ``fanout`` times as much, up to a single root. Equal roots imply equal files. When roots
differ, only the mismatched branches are traversed, and only the records at their leaves are re-read.

If a file is absent or empty in a replica, all its records count as missing there. Listing rows containing nulls are
skipped, duplicates count once, and other columns are ignored. Records and files of any size are streamed. An empty
listing returns an empty audit. Corruption that is identical in all replicas causes no mismatch and isn't reported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from frostline.functions.literals import sql_literal_list
from frostline.llm.warc import hash_records, inspect_records
from frostline.operators.placement import skew_safe_left_join, get_shuffle_partitions
from frostline.operators.rows import first_per_key, summarise
from frostline.runtime import checkpoint

_FILE_ROW_BYTES = "64 + octet_length(file)"


@dataclass(frozen=True)
class AuditResult:
    """The result of a replica audit.

    ``copies`` has a row per file and replica: ``root`` (null if the copy is absent), ``records``, ``bytes``, and
    whether all replicas ``agree`` on the file. ``findings`` has a row per replica and mismatched record, with
    ``offset``, ``length``, ``digest``, ``record_id``, ``target_uri`` and one ``status``:

    - ``corrupt``: the record fails its own integrity checks;
    - ``missing``: the replica lacks a record that is intact at this offset in another replica;
    - ``diverged``: intact, but at least as many replicas have a different intact record at this offset;
    - ``moved``: all replicas contain the record, but at different offsets;
    - ``sound``: intact, and the source for repairing the other replicas.
    """

    copies: DataFrame
    findings: DataFrame

    def report(self) -> DataFrame:
        """Left-join each copy to its findings, with nulls if it has none."""
        return self.copies.join(self.findings, ["file", "replica"], "left")


def audit_replicas(
    listing: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 64 << 10,
    fanout: int = 16,
    split_bytes: int = 128 << 20,
) -> AuditResult:
    """Compare the given ``replicas`` of the files in ``listing``, which has the schema of ``warc.list_replicas``."""
    replicas = sorted(set(replicas))
    if len(replicas) < 2 or range_bytes < 1 or fanout < 2:
        raise ValueError(
            "an audit needs two replicas, ranges of at least a byte and a fanout of at least two"
        )
    valid_files = listing.select("replica", "file", "uri", "bytes").dropna()
    valid_files = valid_files.filter(
        f"bytes > 0 AND replica IN ({sql_literal_list(replicas)})"
    )
    listing = checkpoint(
        first_per_key(valid_files, ["replica", "file"], "uri, bytes DESC")
    )

    widths, covered_bytes = [range_bytes], range_bytes
    max_file_bytes = listing.selectExpr("coalesce(max(bytes), 0)").first()[0]
    while covered_bytes < max_file_bytes:
        widths = [*widths, fanout]
        covered_bytes = covered_bytes * fanout
    leaves = (
        hash_records(listing, split_bytes)
        .selectExpr("*", "1L AS records")
        .withColumnRenamed("offset", "node")
    )
    levels = [checkpoint(leaves)]
    for width in widths:
        levels.append(checkpoint(_hash_parent_level(levels[-1], width)))

    roots = levels.pop()
    disputed = disputed_files = _disputed(roots, len(replicas))
    for level, width in zip(reversed(levels), reversed(widths)):
        candidates = _filter_disputed_children(level, disputed, width)
        disputed = _disputed(candidates, len(replicas))
    records = (
        _filter_disputed_children(candidates, disputed, 1)
        .withColumnRenamed("node", "offset")
        .drop("records")
    )
    return AuditResult(
        _summarise_copies(roots, disputed_files, replicas),
        _classify_disputed_records(records, listing, replicas, split_bytes),
    )


def _hash_parent_level(nodes: DataFrame, width: int) -> DataFrame:
    """Build the parent level of ``nodes`` by hashing the ordered (index, digest) pairs in each range of ``width``.

    A node whose only child has index 0 inherits that child's digest, so the root doesn't depend on the tree's height.
    """
    sorted_children = "transform(sort_array(collect_list(struct(child, digest))), each -> concat(each.child, ':', each.digest))"
    return summarise(
        nodes.withColumnRenamed("node", "child"),
        ["replica", "file", f"child DIV {width} AS node"],
        f"if(max(child) = 0, max(digest), sha2(array_join({sorted_children}, ','), 256)) AS digest",
        "sum(records) AS records",
        "sum(length) AS length",
    )


def _disputed(nodes: DataFrame, replicas: int) -> DataFrame:
    """Return the ``file`` and ``node`` of each node that is missing from a replica or has mismatched digests."""
    compared = summarise(
        nodes,
        ["file", "node"],
        f"count(*) < {replicas} OR min(digest) != max(digest) AS disputed",
    )
    return checkpoint(compared.filter("disputed"))


def _filter_disputed_children(
    nodes: DataFrame, disputed: DataFrame, width: int
) -> DataFrame:
    """Return the ``nodes`` whose parent is disputed. Each parent covers ``width`` node indices."""
    children = nodes.selectExpr("*", f"node DIV {width} AS parent")
    parents = disputed.withColumnRenamed("node", "parent")
    joined = skew_safe_left_join(
        children,
        parents,
        ["file", "parent"],
        spread="replica",
        row_bytes=_FILE_ROW_BYTES,
    )
    return joined.filter("disputed").drop("parent", "disputed")


def _summarise_copies(
    roots: DataFrame, disputed: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    expected = (
        roots.select("file").distinct().join(disputed.drop("node"), "file", "left")
    )
    return (
        expected.selectExpr(
            "*", f"explode(array({sql_literal_list(replicas)})) AS replica"
        )
        .join(roots, ["file", "replica"], "left")
        .selectExpr(
            "file",
            "replica",
            "digest AS root",
            "coalesce(records, 0) AS records",
            "coalesce(length, 0) AS bytes",
            "disputed IS NULL AS agree",
        )
    )


def _classify_disputed_records(
    records: DataFrame, listing: DataFrame, replicas: Sequence[str], split_bytes: int
) -> DataFrame:
    """Classify disputed ``records`` by their integrity checks first, then by a vote among replicas if those pass."""
    row_bytes = f"{_FILE_ROW_BYTES} + octet_length(uri)"
    with_uri = skew_safe_left_join(
        records,
        listing.drop("bytes"),
        ["replica", "file"],
        spread="offset",
        row_bytes=row_bytes,
    )
    partitioned = with_uri.repartition(
        get_shuffle_partitions(records.sparkSession),
        "uri",
        expr(f"offset DIV {split_bytes}"),
    )
    inspected = checkpoint(
        inspect_records(partitioned.sortWithinPartitions("uri", "offset")).drop("uri")
    )

    def count_votes(digest: str) -> str:
        return f"size(filter(here, copy -> copy.digest = {digest}))"

    replicas_by_digest = summarise(
        inspected, ["file", "digest"], "collect_set(replica) AS holders"
    )
    is_moved = f"size(holders) = {len(replicas)}"
    copies_at_offset = f"collect_list(if({is_moved}, NULL, struct(replica, digest, intact))) OVER (PARTITION BY file, offset) AS here"
    is_diverged = f"rival -> rival.intact AND rival.digest != digest AND {count_votes('rival.digest')} >= {count_votes('digest')}"
    status = f"""CASE WHEN NOT intact THEN 'corrupt' WHEN {is_moved} THEN 'moved'
        WHEN exists(here, {is_diverged}) THEN 'diverged' ELSE 'sound' END AS status"""
    classified = (
        inspected.join(replicas_by_digest, ["file", "digest"])
        .selectExpr("*", copies_at_offset)
        .selectExpr("*", status)
    )

    record_columns = ("offset", "length", "digest", "record_id", "target_uri")
    missing_replicas = f"explode(array_except(array({sql_literal_list(replicas)}), concat(holders, here.replica))) AS replica"
    missing = (
        classified.filter("intact")
        .selectExpr("file", missing_replicas, "'missing' AS status", *record_columns)
        .distinct()
    )
    return classified.select("file", "replica", "status", *record_columns).unionByName(
        missing
    )
