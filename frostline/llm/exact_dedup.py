"""Exact deduplication by two-pass Bloom filtering.

The first pass builds a filter of the digests that may occur more than once. In the second, rows that miss the filter
are unique and skip the shuffle; only candidate duplicates are shuffled and compared by their full SHA-256.

Texts are duplicates if they are identical after lower-casing A-Z. A null text is treated as empty, and texts are never
truncated before hashing. The row with the largest ``doc_id`` in each group is kept, with null ids ranked last. Empty
input returns an empty result.
"""

from pyspark.sql import DataFrame

from frostline.llm.bloom import BloomFilter
from frostline.llm.text import TEXT, lower_ascii
from frostline.operators.placement import skew_safe_left_join
from frostline.operators.rows import first_per_key, summarise
from frostline.runtime import checkpoint

_DIGEST = f"unhex(sha2({lower_ascii(TEXT)}, 256)) AS digest"
_GROUP_ROW_BYTES = "96"


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    Duplicate rows each count towards ``group_size``, and all rows that tie for the largest id are marked ``kept``.
    Other columns are ignored regardless of name.
    """
    digests = checkpoint(docs.selectExpr("doc_id", _DIGEST))
    unique, candidates = BloomFilter.of_repeats(digests, "digest").split(
        digests, "digest"
    )
    groups = checkpoint(
        summarise(
            candidates, ["digest"], "max(doc_id) AS keep_id", "count(*) AS group_size"
        )
    )
    grouped = skew_safe_left_join(
        candidates, groups, ["digest"], spread="doc_id", row_bytes=_GROUP_ROW_BYTES
    )
    return grouped.unionByName(
        unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per text, even with tied ids or identical rows. All columns are preserved."""
    rows = docs.selectExpr("struct(*) AS row", _DIGEST)
    unique, candidates = BloomFilter.of_repeats(rows, "digest").split(rows, "digest")
    deduplicated = first_per_key(
        candidates, ["digest"], "row.doc_id DESC NULLS LAST, xxhash64(row.text)"
    )
    return unique.union(deduplicated).select("row.*")
