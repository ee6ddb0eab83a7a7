"""Measure vocabulary divergence between the sources of a corpus, and find the terms that drive it.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased. Terms are counted per shard by sorting
pointers to them: each run of equal terms gives the document frequency and the count per source. Each language's
vocabulary is limited to terms with a minimum document frequency. Smoothed term probabilities (shares) are computed for
each source and for the whole language, as integer billionths, and compared with the triangular discrimination,
``(p - q)^2 DIV (p + q)``. All arithmetic is exact, so results don't depend on partitioning.

A null text, language or source is treated as empty, and long texts are never truncated. A source without terms gets a
uniform distribution. Every row counts as a document, including duplicates. Ties are broken by the item's UTF-8 bytes.
Other columns are ignored regardless of name, and empty input returns an empty report.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from frostline.llm.buffers import byte_class, find_words, shards
from frostline.llm.pointer_sort import sort_words
from frostline.llm.text import TEXT
from frostline.operators.placement import skew_safe_left_join
from frostline.operators.rows import summarise, top_n_per_key
from frostline.runtime import as_parquet, checkpoint

_SCALE = 10**9
_TERM_BYTES = byte_class([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CELLS_PER_BLOCK = 1 << 20
_GROUP_KEYS = ["lang", "source_no"]
_ORDER_BY_VALUE = "value DESC, item"


@dataclass(frozen=True)
class SourceProfiles:
    """Term distributions per source. Each language numbers its sources from 0 and indexes its arrays by that number.

    ``languages`` has ``lang``, its vocabulary size ``terms``, its ``sources``, and their ``floors``: the smoothed share
    of a term unseen in that source. ``shares`` has one row per vocabulary ``term`` and ``lang``, with the ``overall``
    share and ``used``, the ``source_no`` and ``share`` of each source that contains the term.
    """

    languages: DataFrame
    shares: DataFrame

    def distances(self) -> DataFrame:
        """For each ``lang`` and ``source``, rank every other source (``item``) by total divergence (``value``).

        Terms unseen in both sources all contribute the same amount. The sum therefore starts from a baseline where all
        terms are unseen, and tasks add the deltas for their terms as one row per source. This avoids generating source
        pairs for each term.
        """
        source_floors = self.languages.selectExpr(
            "*", "posexplode(floors) AS (source_no, p)"
        )
        baseline = source_floors.selectExpr(
            *_GROUP_KEYS, "terms", "p", "sources", "posexplode(floors) AS (other_no, q)"
        ).selectExpr(
            *_GROUP_KEYS,
            "other_no",
            "sources[source_no] AS source",
            "sources[other_no] AS item",
            f"terms * {_divergence_term('p', 'q')} AS value",
        )
        deltas = (
            self.shares.selectExpr(
                "lang", "floors", "used.source_no AS source_nos", "used.share AS shares"
            )
            .mapInArrow(
                _sum_distance_deltas, "lang string, one int, changes array<bigint>"
            )
            .selectExpr("lang", "one", "posexplode(changes) AS (other, value)")
            .selectExpr(
                "lang",
                "value",
                "stack(2, one, other, other, one) AS (source_no, other_no)",
            )
        )
        pair_distances = summarise(
            baseline.unionByName(deltas, allowMissingColumns=True).filter(
                "source_no != other_no"
            ),
            [*_GROUP_KEYS, "other_no"],
            "max(source) AS source",
            "max(item) AS item",
            "sum(value) AS value",
        )
        rank = f"row_number() OVER (PARTITION BY lang, source ORDER BY {_ORDER_BY_VALUE}) AS rank"
        return pair_distances.selectExpr("lang", "source", "item", "value", rank)

    def typical_terms(self, count: int = 10) -> DataFrame:
        """Return each source's ``count`` most overrepresented terms relative to its language.

        The output has the same columns as ``distances``.
        """
        overrepresented = (
            self.shares.selectExpr(
                "lang", "sources", "term AS item", "overall", "inline(used)"
            )
            .filter("share > overall")
            .selectExpr(
                "lang",
                "sources[source_no] AS source",
                "item",
                f"{_divergence_term('share', 'overall')} AS value",
            )
        )
        return top_n_per_key(
            overrepresented, ["lang", "source"], _ORDER_BY_VALUE, count, "rank"
        )


def profile_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    shard_bytes: int = 16 << 20,
) -> SourceProfiles:
    """Compute the term distribution of each source in ``docs`` (``text``, ``lang``, ``source``).

    A term must occur in at least ``min_documents`` documents of a language. ``smoothing`` is added to the count of every
    retained term (additive smoothing). Each task sorts ``shard_bytes`` of text at a time.
    """
    if min_documents < 1 or smoothing < 1 or shard_bytes < 1:
        raise ValueError("min_documents, smoothing and shard_bytes must be positive")
    normalised = docs.selectExpr(
        f"{TEXT} AS text",
        "coalesce(lang, '') AS lang",
        "coalesce(source, '') AS source",
    )
    source_no_expr = (
        "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS source_no"
    )
    sources = checkpoint(
        normalised.select("lang", "source").distinct().selectExpr("*", source_no_expr)
    )
    indexed_docs = skew_safe_left_join(
        normalised,
        sources,
        ["lang", "source"],
        "text",
        row_bytes="64 + octet_length(concat(lang, source))",
    )
    vocabulary = as_parquet(
        _count_terms(indexed_docs, shard_bytes).filter(f"documents >= {min_documents}"),
        "terms",
    )

    def share_expr(count: str, total: str) -> str:
        smoothed_total = f"greatest({total} + {smoothing} * terms, 1)"
        return f"1 + CAST({count} + {smoothing} AS decimal(20)) * {_SCALE} DIV {smoothed_total}"

    languages = checkpoint(
        _language_totals(sources, vocabulary).selectExpr(
            "*", f"transform(totals, total -> {share_expr('0', 'total')}) AS floors"
        )
    )
    row_bytes = "64 + 40 * size(sources) + octet_length(concat_ws('', lang, sources))"
    source_share = f"named_struct('source_no', use.source_no, 'share', {share_expr('use.count', 'totals[use.source_no]')})"
    shares = skew_safe_left_join(
        vocabulary, languages, ["lang"], "term", row_bytes
    ).selectExpr(
        "lang",
        "term",
        "sources",
        "floors",
        f"{share_expr('count', 'grand_total')} AS overall",
        f"transform(uses, use -> {source_share}) AS used",
    )
    return SourceProfiles(languages, shares)


def _divergence_term(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _count_terms(indexed_docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Compute ``documents``, total ``count`` and per-source counts (``uses``) for each ``term`` and ``lang``.

    Each shard emits only one row per distinct term, regardless of term frequency or source size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            for lang_batch in _split_by_language(shard):
                yield from _count_language_terms(
                    lang_batch.sort_by("source_no")
                ).to_batches(1 << 15)

    schema = "lang string, term string, documents int, source_nos array<int>, counts array<int>"
    partial_counts = (
        indexed_docs.select("text", *_GROUP_KEYS)
        .mapInArrow(count_partition, schema)
        .repartition("lang", "term")
    )
    by_source = summarise(
        partial_counts.selectExpr("*", "posexplode(source_nos) AS (place, source_no)"),
        [*_GROUP_KEYS, "term"],
        "sum(counts[place]) AS count",
        "sum(if(place = 0, documents, 0)) AS documents",
    )
    return summarise(
        by_source,
        ["term", "lang"],
        "sum(documents) AS documents",
        "sum(count) AS count",
        "collect_list(struct(source_no, count)) AS uses",
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    codes = pc.dictionary_encode(batch["lang"]).indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return (
        batch.take(indices)
        for indices in np.split(order, np.cumsum(np.bincount(codes)))[:-1]
    )


def _count_language_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count terms in a single-language ``batch``. It must be sorted by source so that each term's pointers are too."""
    words = find_words(batch["text"], _TERM_BYTES)
    data = _LOWER_CASE[words.data]
    order, is_new_term = sort_words(data, words.starts, words.ends)
    doc_indices = words.owners[order]
    sources = batch["source_no"].to_numpy()[doc_indices]

    def find_boundaries(is_run_start: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.append(is_run_start, True))

    term_bounds = find_boundaries(is_new_term)
    doc_bounds, source_bounds = (
        find_boundaries(is_new_term | (np.diff(values, prepend=-1) != 0))
        for values in (doc_indices, sources)
    )
    first_indices = order[term_bounds[:-1]]
    string_offsets = np.append(
        np.column_stack([words.starts, words.ends]), np.int32(len(data))
    )
    buffers = [None, pa.py_buffer(string_offsets), pa.py_buffer(data)]
    list_offsets = pa.array(np.searchsorted(source_bounds, term_bounds), pa.int32())
    return pa.table(
        {
            "lang": pa.repeat(batch["lang"][0], len(first_indices)),
            "term": pa.Array.from_buffers(pa.string(), 2 * len(order), buffers).take(
                2 * first_indices
            ),
            "documents": pa.array(
                np.diff(np.searchsorted(doc_bounds, term_bounds)), pa.int32()
            ),
            "source_nos": pa.ListArray.from_arrays(
                list_offsets, sources[source_bounds[:-1]]
            ),
            "counts": pa.ListArray.from_arrays(
                list_offsets, np.diff(source_bounds).astype(np.int32)
            ),
        }
    )


def _language_totals(sources: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each language's vocabulary size (``terms``), ``sources``, per-source ``totals`` and ``grand_total``."""
    totals = summarise(
        vocabulary.selectExpr("lang", "inline(uses)"),
        _GROUP_KEYS,
        "sum(count) AS total",
    )
    by_language = summarise(
        sources.join(totals, _GROUP_KEYS, "left").fillna(0, "total"),
        ["lang"],
        "sort_array(collect_list(struct(source_no, source, total))) AS members",
        "sum(total) AS grand_total",
    )
    return by_language.join(
        summarise(vocabulary, ["lang"], "count(*) AS terms"), "lang", "left"
    ).selectExpr(
        "lang",
        "coalesce(terms, 0) AS terms",
        "members.source AS sources",
        "members.total AS totals",
        "grand_total",
    )


def _sum_distance_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for terms in (terms for batch in batches for terms in _split_by_language(batch)):
        floors = terms["floors"][0].values.to_numpy()
        block_rows = _CELLS_PER_BLOCK // len(floors) + 1
        for block in (
            terms.slice(start, block_rows) for start in range(0, len(terms), block_rows)
        ):
            for source_no, deltas in _distance_deltas_by_source(block, floors):
                columns = [
                    block["lang"].slice(0, 1),
                    pa.array([source_no], pa.int32()),
                    pa.array([deltas]),
                ]
                yield pa.record_batch(columns, ["lang", "one", "changes"])


def _distance_deltas_by_source(
    block: pa.RecordBatch, floors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each source's distance deltas to all others. A pair's shared terms count only for the lower source number."""
    cells = (
        pc.list_parent_indices(block["source_nos"]).to_numpy(),
        block["source_nos"].flatten().to_numpy(),
    )
    shares = np.tile(floors, (len(block), 1))
    is_used = np.zeros((len(block), len(floors)), bool)
    shares[cells], is_used[cells] = block["shares"].flatten().to_numpy(), True

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for source_no in np.flatnonzero(is_used.any(axis=0)).tolist():
        rows = np.flatnonzero(is_used[:, source_no])
        deltas = divergence(shares[rows, source_no, None], shares[rows]) - divergence(
            floors[source_no], floors
        )
        deltas[:, :source_no][is_used[rows, :source_no]] = 0
        yield source_no, deltas.sum(axis=0)
