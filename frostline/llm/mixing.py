"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated until the source's target is reached, and split into
fixed-size blocks; only a source's last block may be shorter. Schedule slots are assigned to sources by mapping their
van der Corput points through the cumulative weights, so any contiguous range of slots approximates the overall mixture
proportions. A source's n-th slot is then joined to its n-th shuffled block.

Sizes are measured in words, delimited by ASCII whitespace. Null and blank texts have size 0 and contribute nothing;
long texts span multiple blocks. A null source is treated as a separate source and sorts last. Duplicate rows and rows
with null or duplicate ids count as separate documents. Empty input produces an empty mix, and extra columns are
ignored. The result depends only on the input rows and the seed, not on partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, expr

from frostline.functions.literals import sql_literal, sql_literal_list
from frostline.llm.offsets import with_offsets
from frostline.llm.text import IDENTITY, TEXT
from frostline.operators.placement import skew_safe_left_join, get_shuffle_partitions
from frostline.operators.rows import with_pushdown_barrier, first_per_key, summarise
from frostline.runtime import checkpoint

Weights = Mapping[str | None, float] | str

_SOURCE_KEY = "named_struct('name', source) AS source_key"
_SOURCE_ROW_BYTES = "128 + coalesce(octet_length(source_key.name), 0)"
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_GAP = _WORD + r"[\x20\x09-\x0D]*"
_RANDOM_BITS = 40
_COPIES_PER_BATCH = 1 << 16
_WEIGHTS_SCHEMA = pa.schema({"name": pa.string(), "given": pa.float64()})


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan describing which document segments are read and in what order.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``taken`` (words sampled, including repeats) and the sorted ``slots`` in which they are read. ``pieces`` has one row
    per document segment within a block: the block's ``slot``, the ``position`` in the block, ``identity``, ``source``,
    ``epoch``, ``first_word`` and ``words``.
    """

    documents: DataFrame
    pieces: DataFrame

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return ``pieces`` with each segment's ``doc_id`` and ``text``, extracted from the original ``docs``.

        Sort by ``slot`` and ``position`` to get the training stream. Each text is shuffled and tokenised only once.
        """
        columns = [name for name in self.pieces.columns if name != "identity"]
        segments_by_doc = summarise(
            self.pieces,
            ["identity"],
            f"collect_list(struct({', '.join(columns)})) AS cuts",
        )
        unique_docs = first_per_key(
            docs.selectExpr(f"{IDENTITY} AS identity", "text"), ["identity"], "identity"
        )
        tokens_expr = f"regexp_extract_all(text, {sql_literal(_WORD_AND_GAP)}, 0)"
        tokenised_docs = with_pushdown_barrier(
            unique_docs.join(segments_by_doc, "identity"), "tokens", tokens_expr
        )
        return tokenised_docs.selectExpr(
            "identity.doc_id", "tokens", "inline(cuts)"
        ).selectExpr(
            "doc_id",
            *columns,
            "array_join(slice(tokens, int(first_word) + 1, int(words)), '') AS text",
        )


def repeating_weights(*pattern: float) -> Weights:
    """Return a SQL expression that assigns the weights in ``pattern`` round-robin to the sorted sources."""
    return f"array({sql_literal_list(pattern)})[int(source_no % {len(pattern)})]"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a weighted mix of ``docs`` (``doc_id``, ``text``, ``source``) sized at ``share`` times their word count.

    ``weights`` is a mapping from source to weight, or a SQL expression over ``source``, ``source_size`` and
    ``source_no`` (a zero-based index in code point order). For example, ``pow(source_size, 0.3)`` gives temperature
    sampling. Weights are rounded to twelve decimal places, and sources without a weight are excluded. No source, and
    therefore no document, is read more than ``max_epochs`` times. Each source contributes its target rounded to the
    nearest word. There is no limit on the number of sources.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the share can't be negative, and epochs and block size must be at least 1"
        )
    size_expr = f"CAST(regexp_count({TEXT}, {sql_literal(_WORD)}) AS bigint) AS size"
    doc_sizes = docs.selectExpr(
        f"{IDENTITY} AS identity", "CAST(source AS string) AS source", size_expr
    )
    doc_sizes = checkpoint(
        summarise(doc_sizes, doc_sizes.columns, "count(*) AS copies")
    )
    quotas = _plan_source_quotas(doc_sizes, weights, share, max_epochs, block_words)

    sort_key_expr = f"if(copy_no = 0, {_seeded_hash('identity', seed)}, {_seeded_hash('identity, copy_no', seed)}) AS draw"
    keyed_docs = _explode_copies(doc_sizes).selectExpr(
        "identity", "source", "size", _SOURCE_KEY, sort_key_expr
    )
    keyed_docs = skew_safe_left_join(
        keyed_docs, quotas, ["source_key"], spread="draw", row_bytes=_SOURCE_ROW_BYTES
    ).drop("source_key")
    doc_offsets = with_offsets(
        keyed_docs,
        "offset",
        "size",
        "source_no",
        "draw",
        1 << _RANDOM_BITS,
        ties="identity",
    )
    doc_offsets = checkpoint(doc_offsets.drop("draw"))
    segments = _pieces(doc_offsets, block_words)
    segments = segments.join(
        _schedule_blocks(segments, max_epochs, seed), ["source_no", "block"]
    )

    join_keys = ["source_no", "offset", "size"]
    doc_usage = summarise(
        segments,
        join_keys,
        "sum(words) AS taken",
        "sort_array(collect_list(slot)) AS slots",
    )
    documents = (
        doc_offsets.join(doc_usage, join_keys, "left")
        .fillna(0, "taken")
        .selectExpr(
            "identity.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "coalesce(slots, array()) AS slots",
        )
    )
    return MixPlan(
        documents,
        segments.select(
            "slot", "position", "identity", "source", "epoch", "first_word", "words"
        ),
    )


def with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count to ``sources`` (``source_size``, ``weight``).

    A budget of ``share`` times the total word count is allocated by weight. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed until no source exceeds its cap. Each iteration runs one
    aggregation and caps all over-allocated sources at once.
    """
    cap_expr = f"{max_epochs} * source_size"
    allocation_expr = "0D"
    previous_weight = inf
    while True:
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({allocation_expr} > {cap_expr}, {cap_expr}, 0))",
            f"sum(if({allocation_expr} > {cap_expr}, 0, weight))",
        ).first()
        if not uncapped_weight or uncapped_weight >= previous_weight:
            return sources.selectExpr(
                "*", f"least({allocation_expr}, {cap_expr}) AS target"
            )
        allocation_expr = (
            f"{share * total_words - capped_words}D * weight / {uncapped_weight}D"
        )
        previous_weight = uncapped_weight


def van_der_corput_ranks(slots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the rank of each slot's base-2 van der Corput point among the first ``num_slots`` points.

    Ranking maps the points onto a uniform grid, so any fraction of the grid gets exactly that fraction of the slots.
    For each set bit of a slot, the slots with the same lower bits and a 0 at that bit have smaller points.
    """
    ranks = np.zeros_like(slots)
    for bit in range(num_slots.bit_length()):
        lower_bits = slots & ((1 << bit) - 1)
        ranks += (slots >> bit & 1) * -((lower_bits - num_slots) // (2 << bit))
    return ranks


def _seeded_hash(key_expr: str, seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({key_expr}, {seed}), {64 - _RANDOM_BITS})"


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding ``copy_no``. Large counts are batched and repartitioned first."""
    single_batch_df = df.filter(f"copies <= {_COPIES_PER_BATCH}").selectExpr(
        "*", "0L AS first"
    )
    multi_batch_df = df.filter(f"copies > {_COPIES_PER_BATCH}").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_BATCH}L)) AS first"
    )
    batches = single_batch_df.union(
        multi_batch_df.repartition(
            get_shuffle_partitions(df.sparkSession), "identity", "first"
        )
    )
    return batches.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_PER_BATCH}, copies) - 1)) copy_no",
    )


def _plan_source_quotas(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return each source's ``target``, ``quota`` (the rounded target) and global block offset, ``blocks_before``."""
    spark = doc_sizes.sparkSession

    def with_prefix_sum(df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        return with_offsets(
            df,
            output_col,
            value_expr,
            "mix",
            "part",
            get_shuffle_partitions(spark),
            ties="source NULLS LAST",
        )

    source_sizes = summarise(doc_sizes, ["source"], "sum(size * copies) AS source_size")
    partitioned_sources = source_sizes.repartitionByRange(asc_nulls_last("source"))
    sources = checkpoint(
        partitioned_sources.selectExpr("*", "0 AS mix", "spark_partition_id() AS part")
    )
    sources = with_prefix_sum(sources, "source_no", "1L")
    if isinstance(weights, Mapping):
        weights_table = pa.table(
            [list(weights), list(weights.values())], schema=_WEIGHTS_SCHEMA
        )
        sources = sources.join(
            spark.createDataFrame(weights_table), expr("source <=> name"), "left"
        )
        weights = "given"
    sources = checkpoint(
        sources.selectExpr(
            "*", f"CAST(coalesce({weights}, 0) AS decimal(28, 12)) AS weight"
        )
    )
    if not sources.filter("weight < 0").isEmpty():
        raise ValueError("weights can't be negative")

    quotas = with_targets(sources, share, max_epochs).selectExpr(
        "*", "bigint(bround(target)) AS quota"
    )
    source_plan = with_prefix_sum(
        quotas, "blocks_before", f"((quota + {block_words - 1}) DIV {block_words})"
    )
    return checkpoint(
        source_plan.selectExpr(
            _SOURCE_KEY, "source_no", "source_size", "target", "quota", "blocks_before"
        )
    )


def _schedule_blocks(segments: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source, shuffling a source's blocks within each epoch.

    Cumulative block counts act as cumulative weights: each slot goes to the source whose range contains its point.
    """
    sort_key_expr = f"shiftleft(epoch, {_RANDOM_BITS}) + {_seeded_hash('source, block', seed)} AS draw"
    block_starts = segments.filter("position = 0")
    blocks = checkpoint(
        block_starts.selectExpr(
            "source_no", "block", "blocks_before + block AS point", sort_key_expr
        )
    )
    num_blocks = blocks.count()

    @arrow_udf("bigint")
    def compute_points(slots: pa.Array) -> pa.Array:
        return pa.array(van_der_corput_ranks(slots.to_numpy(), num_blocks))

    points = (
        segments.sparkSession.range(num_blocks)
        .toDF("slot")
        .select("slot", compute_points("slot").alias("point"))
    )
    assigned_slots = checkpoint(
        points.join(blocks, "point").select("slot", "source_no")
    )
    ranked_slots = with_offsets(
        assigned_slots, "rank", "1L", "source_no", "slot", num_blocks
    )
    ranked_blocks = with_offsets(
        blocks, "rank", "1L", "source_no", "draw", max_epochs << _RANDOM_BITS, "block"
    )
    return ranked_slots.join(ranked_blocks, ["source_no", "rank"]).select(
        "slot", "source_no", "block"
    )


def _pieces(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Repeat documents once per epoch up to their source's quota, and split them into segments at block boundaries."""
    doc_epochs = doc_offsets.filter("size > 0 AND offset < quota").selectExpr(
        "*", "explode(sequence(0, (quota - 1 - offset) DIV source_size)) AS epoch"
    )
    doc_spans = doc_epochs.selectExpr(
        "*",
        "epoch * source_size + offset AS begins",
        "least(begins + size, quota) AS ends",
    )
    blocks_expr = f"explode(sequence(begins DIV {block_words}, (ends - 1) DIV {block_words})) AS block"
    start_expr = f"greatest(begins, block * {block_words})"
    return doc_spans.selectExpr("*", blocks_expr).selectExpr(
        "*",
        f"{start_expr} - block * {block_words} AS position",
        f"{start_expr} - begins AS first_word",
        f"least(ends, (block + 1) * {block_words}) - {start_expr} AS words",
    )
