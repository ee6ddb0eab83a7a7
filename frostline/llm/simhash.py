"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words is hashed with XXH64,
and a fingerprint bit is set if it is set in more than half of the hashes. A shorter text forms a single shingle. Null
and blank texts have fingerprint zero, which is matched like any other. Long texts are not truncated. Documents share
an edge if their fingerprints are within Hamming distance ``max_distance``, and each connected component is a group.

The document with the smallest ``doc_id`` (nulls last) is the group's representative. Duplicate rows belong to the same
group. Empty input returns an empty result.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from frostline.llm.bk_tree import BKTree
from frostline.llm.bloom import BloomFilter
from frostline.llm.components import connected_components
from frostline.llm.text import IDENTITY, TEXT
from frostline.operators.placement import (
    skew_safe_left_join,
    can_broadcast,
    get_shuffle_partitions,
)
from frostline.operators.rows import first_per_key, summarise, union_all
from frostline.runtime import checkpoint

_SEED = 42
_BYTES_PER_CHUNK = 1 << 20
_MAX_TABLES = 64
_GROUP_BYTES = 8 << 20
_MAX_GROUPS = 128
_REPRESENTATIVE_AGG = "min_by(keeper, struct(keeper.doc_id IS NULL, keeper)) AS keeper"
_EDGE_SCHEMA = "one bigint, other bigint"
_SHARD_SCHEMA = pa.schema(
    {
        "shelf": pa.int64(),
        "code": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "tree": pa.binary(),
    }
)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the hex ``fingerprint``, ``component_id`` and ``group_size`` for each row of ``docs``.

    Only ``doc_id`` and ``text`` are read. Other columns are ignored, regardless of their names.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "identity.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "coalesce(keeper, identity).doc_id AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, even with duplicate ids or rows. All columns are preserved."""
    members = checkpoint(
        _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
            "group_size > 1"
        )
    )
    rows = docs.selectExpr("struct(*) AS row", f"{IDENTITY} AS identity")
    singletons, candidates = BloomFilter.of(members, "identity").split(rows, "identity")
    duplicate_keys = members.filter("identity != keeper").select("identity").distinct()
    deduplicated = first_per_key(candidates, ["identity"], "identity").join(
        duplicate_keys, "identity", "left_anti"
    )
    return singletons.select("row").union(deduplicated.select("row")).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, plus ``keeper`` and ``group_size`` (null for singletons)."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be between 0 and 63 bits"
        )

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(expr(f"CAST({TEXT} AS binary)")).alias(
        "fingerprint"
    )
    fingerprints = checkpoint(
        docs.select(expr(f"{IDENTITY} AS identity"), fingerprint_col)
    )
    candidates = fingerprints.withColumnRenamed("identity", "keeper")
    distinct_fingerprints = checkpoint(
        summarise(
            candidates, ["fingerprint"], _REPRESENTATIVE_AGG, "count(*) AS copies"
        )
    )

    components = connected_components(
        link_fingerprints(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = checkpoint(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "fingerprint",
            "coalesce(component, fingerprint) AS component",
            "keeper",
            "copies",
        )
    )
    groups = checkpoint(
        summarise(
            members, ["component"], _REPRESENTATIVE_AGG, "sum(copies) AS group_size"
        )
    )
    assignments = skew_safe_left_join(
        members.select("fingerprint", "component"),
        groups,
        ["component"],
        spread="fingerprint",
    )
    return skew_safe_left_join(
        fingerprints,
        checkpoint(assignments.drop("component")),
        ["fingerprint"],
        spread="identity",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        # Unpack each bit into a byte, so one 64-bit addition counts eight bit positions. Safe for up to 255 hashes.
        unpacked_bits = (
            np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        partial_counts = np.add.reduceat(unpacked_bits, np.arange(0, len(hashes), 255))
        bit_counts += partial_counts.view(np.uint8).sum(axis=0, dtype=np.int64)
        num_hashes += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes).tobytes(), "big", signed=True
    )


def _shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one bounded-size chunk at a time."""
    words, partial_word, has_shingles = [], b"", False
    for start in range(0, len(text), _BYTES_PER_CHUNK):
        chunk = partial_word + text[start : start + _BYTES_PER_CHUNK].lower()
        words += chunk.split()
        ends_mid_word = (
            start + _BYTES_PER_CHUNK < len(text) and not chunk[-1:].isspace()
        )
        partial_word = words.pop() if ends_mid_word else b""
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            words, has_shingles = words[len(words) - width + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def link_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning exactly the components of distinct fingerprints within ``radius``.

    Each shard of about ``shard_size`` fingerprints is indexed in a BK-tree, which is probed by the shards that may
    contain a neighbour. The trees are broadcast to the probe side, one group at a time. Each search returns a spanning
    forest of its matches rather than all pairs.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialised_trees in zip(batch["tree"], batch["probes"]):
                tree, probe_tree = (
                    BKTree.from_bytes(blob.as_py()) for blob in serialised_trees
                )
                yield pa.record_batch(
                    list(tree.spanning_links(probe_tree, radius)), ["one", "other"]
                )

    shards = checkpoint(
        _build_shard_trees(
            _route_to_shards(distinct_fingerprints, radius, shard_size),
            2 * shard_size,
            radius,
        )
    )
    edge_dfs = []
    for group in _broadcast_groups(shards):
        trees = group.select("shelf", "code", "tree")
        trees = (
            broadcast(trees)
            if can_broadcast(trees, "length(tree)")
            else trees.hint("merge")
        )
        probes = group.selectExpr(
            "shelf", "explode(partners) AS code", "tree AS probes"
        )
        edge_dfs.append(
            checkpoint(
                probes.join(trees, ["shelf", "code"]).mapInArrow(search, _EDGE_SCHEMA)
            )
        )
    return union_all(edge_dfs)


def _route_to_shards(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to its shards, keyed by bucket (``shelf``) and sub-bucket (``code``).

    Fingerprints are bucketed by blocks of bits, so any two within the radius share a bucket. A normal bucket is one
    shard, and a skewed one is split into ``2 ** code_bits``. The code is the XOR-folded fingerprint. This distributes
    even near-duplicates evenly, and one flipped bit flips one code bit, so only shards with nearby codes are compared.
    """
    count = distinct_fingerprints.count()
    masks = _table_masks(count, radius, shard_size)
    block_hashes = ", ".join(
        f"xxhash64({table}, fingerprint & {mask}L)" for table, mask in enumerate(masks)
    )
    entries = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({block_hashes})) AS block"
    ).selectExpr(
        "fingerprint", f"pmod(block, {count * len(masks) // shard_size + 1}) AS shelf"
    )
    skewed_buckets = checkpoint(
        summarise(entries, ["shelf"], "count(*) AS entries")
        .filter(f"entries > {2 * shard_size}")
        .selectExpr("shelf", f"int(ceil(log2(entries / {shard_size}))) AS code_bits")
    )
    xor_fold = "aggregate(sequence(0, 63, code_bits), 0L, (code, by) -> code ^ shiftrightunsigned(fingerprint, by))"
    with_code_bits = skew_safe_left_join(
        entries, skewed_buckets, ["shelf"], spread="fingerprint"
    ).fillna(0, "code_bits")
    return with_code_bits.selectExpr(
        "*",
        f"if(code_bits = 0, 0, {xor_fold} & (shiftleft(1L, code_bits) - 1)) AS code",
    )


def _broadcast_groups(shards: DataFrame) -> list[DataFrame]:
    """Split shards by bucket into groups of a few megabytes. Above ``_MAX_GROUPS``, return a single group to join."""
    num_groups = (
        shards.selectExpr("coalesce(sum(length(tree)), 0)").first()[0] // _GROUP_BYTES
        + 1
    )
    if num_groups > _MAX_GROUPS:
        return [shards]
    return [
        shards.filter(f"shelf % {num_groups} = {group}") for group in range(num_groups)
    ]


def _table_masks(count: int, radius: int, shard_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    With the bits split into blocks, ``radius`` flips change at most ``radius`` blocks. More blocks mean more masks but
    longer keys, so the number of blocks grows with ``count`` until a typical bucket is well below ``shard_size``.
    """
    num_blocks = radius + 1
    while (
        count >> (64 * (num_blocks - radius) // num_blocks) > shard_size // 4
        and comb(num_blocks + 1, radius) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(entries: DataFrame, capacity: int, radius: int) -> DataFrame:
    """Build each shard's serialised ``tree`` and list the codes it probes (``partners``), including its own.

    A shard above ``capacity`` is split across rows, so a task buffers at most that many entries plus one Arrow batch.
    """

    def build_trees(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, code, code_bits = (part.as_py() for part in key)
        bit_masks = [1 << bit for bit in range(code_bits)]
        neighbour_codes = (
            code ^ sum(flipped)
            for flips in range(radius + 1)
            for flipped in combinations(bit_masks, flips)
        )
        probe_codes = [other for other in neighbour_codes if other >= code]

        def build_tree_batch(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
            tree = BKTree.grow(
                pa.Table.from_batches(buffered)["fingerprint"].to_numpy()
            )
            return pa.record_batch(
                [[bucket], [code], [probe_codes], [tree.to_bytes()]],
                schema=_SHARD_SCHEMA,
            )

        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) > capacity:
                yield build_tree_batch(buffered)
                buffered = []
        if buffered:
            yield build_tree_batch(buffered)

    # Searching costs far more than shuffling the entries, so small partitions must not be coalesced.
    key = ("shelf", "code", "code_bits")
    by_shard = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), *key
    ).groupBy(*key)
    return by_shard.applyInArrow(
        build_trees, "shelf bigint, code bigint, partners array<bigint>, tree binary"
    )
