"""Detect and collapse periodic word repetitions, as produced by degenerate model output and broken templates.

Words are case-sensitive and delimited by ASCII whitespace. A *run* is a maximal repetition: a word sequence that cannot
be extended in either direction while keeping its smallest period. A run is reported if it has at least ``min_words``
words and repeats its period at least ``min_repeats`` times.

When shifted by its period, such a run overlaps itself by a known minimum number of words, which allows a
seed-and-extend search. Word k-grams of that length are indexed, two occurrences in one document form a seed, and the
seed is extended along its diagonal. Tracking coverage per lag ensures that each run is extended only once. Longer
periods guarantee longer overlaps and are searched with longer k-grams, which always span a full period. Only
consecutive occurrences therefore need to be paired, and even a single repeated word takes about ``n log n`` steps.

Null and blank texts have no words or runs. Long texts are searched in full, with no limit on the period. Runs may
overlap or nest. Rows are processed independently without a shuffle, so null ids and duplicate rows are preserved.
Empty input produces an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from frostline.llm.buffers import Words, byte_class, find_words, shards
from frostline.llm.text import TEXT

_WORD_BYTES = byte_class(b"\t\n\v\f\r")
_SHARD_BYTES = 1 << 20
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "shortened": pa.binary(),
    }
)

Run = tuple[int, int, int]


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Return ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` text per row of ``docs`` (``doc_id``, ``text``).

    Each run has a ``start``, ``length`` and ``period`` in words. Runs are sorted by start, then period. Words after
    the first period of any run are dropped along with their leading whitespace. Extra columns are ignored.
    """
    return docs.select(
        "doc_id", "text", _detect_runs(min_words, min_repeats).alias("found")
    ).selectExpr(
        "doc_id",
        "found.n_words",
        "found.runs",
        "found.n_dropped",
        "coalesce(CAST(found.shortened AS string), text) AS collapsed",
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, leaving null texts and all other columns unchanged."""
    return docs.withColumn(
        "text",
        coalesce(
            _detect_runs(min_words, min_repeats)["shortened"].cast("string"),
            col("text"),
        ),
    )


def _detect_runs(min_words: int, min_repeats: int) -> Column:
    if min_repeats < 3:
        raise ValueError("a run must hold its period at least three times")

    @arrow_udf(
        """struct<n_words: bigint, n_dropped: bigint,
        runs: array<struct<start: bigint, length: bigint, period: bigint>>, shortened: binary>"""
    )
    def search_batch(texts: pa.Array) -> pa.Array:
        results = []
        for shard in shards([pa.record_batch([texts], ["text"])], _SHARD_BYTES):
            words = find_words(shard["text"], _WORD_BYTES)
            runs_by_text = _runs_by_text(words, min_words, min_repeats)
            results += [
                _build_result(words, text_idx, runs_by_text.get(text_idx, []))
                for text_idx in range(len(shard))
            ]
        return pa.array(results, _RESULT_TYPE)

    return search_batch(expr(f"CAST({TEXT} AS binary)"))


def _runs_by_text(
    words: Words, min_words: int, min_repeats: int
) -> dict[int, list[Run]]:
    word_ids = _word_ids(words)
    text_indices = words.owners
    runs, covered_until = {}, {}
    for kgram_size, positions, lags in _find_seed_matches(
        word_ids, text_indices, min_words, min_repeats
    ):
        # Seeds are sorted by position, so the first seed on a diagonal marks the start of its run.
        for position, lag in zip(positions.tolist(), lags.tolist()):
            if position >= covered_until.get(lag, 0):
                text_idx = int(text_indices[position])
                text_start, text_end = words.first_words[
                    text_idx : text_idx + 2
                ].tolist()
                run_end = _extend_match(
                    word_ids, position + lag + kgram_size, lag, text_end
                )
                covered_until[lag] = run_end - lag
                if run_end - position >= max(min_words, min_repeats * lag):
                    runs.setdefault(text_idx, []).append(
                        (position - text_start, run_end - position, lag)
                    )
    return runs


def _word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode the words, so that two words share an id if and only if they are equal."""
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(words.data[_WORD_BYTES[words.data]]),
    ]
    return pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)
    ).indices.to_numpy()


def _find_seed_matches(
    word_ids: np.ndarray, text_indices: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the k-gram size, seed positions and lags for each range of periods.

    A lag is the distance to a k-gram's next occurrence in the same text. Each k-gram gets a collision-free id derived
    from the ids of two shorter k-grams that cover it. K-grams that occur only once are pruned from the index.
    """
    num_words = len(word_ids)
    kgram_size = 1
    min_period = 1
    positions, kgram_ids = _group_repeated_keys(
        np.arange(num_words), text_indices.astype(np.int64) * num_words + word_ids
    )
    while len(positions):
        periods = range(min_period, max(min_period, min_words) + 1)
        min_overlap = min(
            max(min_words, min_repeats * period) - period for period in periods
        )
        while kgram_size < min_overlap:
            step = min(kgram_size, min_overlap - kgram_size)
            id_by_position = np.full(num_words + step, -1)
            id_by_position[positions] = kgram_ids
            positions = np.flatnonzero(
                (id_by_position[:num_words] >= 0) & (id_by_position[step:] >= 0)
            )
            positions, kgram_ids = _group_repeated_keys(
                positions,
                id_by_position[positions] * num_words
                + id_by_position[positions + step],
            )
            kgram_size += step
        lags = np.diff(positions)
        seeds = np.flatnonzero(
            (np.diff(kgram_ids) == 0) & (lags >= min_period) & (lags <= kgram_size)
        )
        seeds = seeds[np.argsort(positions[seeds])]
        yield kgram_size, positions[seeds], lags[seeds]
        min_period = kgram_size + 1


def _group_repeated_keys(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions with duplicate keys, sorted by key and then position, along with their group ids.

    ``positions`` must be in ascending order.
    """
    order = np.argsort(keys, kind="stable")
    is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
    return positions[order[is_duplicate]], np.cumsum(is_boundary[:-1][is_duplicate])


def _extend_match(word_ids: np.ndarray, end: int, lag: int, limit: int) -> int:
    """Return the first index from ``end`` whose word differs from the one ``lag`` earlier, or ``limit`` if none does.

    Words are compared in chunks that double in size.
    """
    chunk_size = 64
    while end < limit:
        chunk_end = min(end + chunk_size, limit)
        mismatches = word_ids[end:chunk_end] != word_ids[end - lag : chunk_end - lag]
        if mismatches.any():
            return end + int(mismatches.argmax())
        end, chunk_size = chunk_end, 2 * chunk_size
    return limit


def _build_result(
    words: Words, text_idx: int, runs: list[Run]
) -> tuple[int, int, list[Run], bytes | None]:
    text_start, text_end = words.first_words[text_idx : text_idx + 2].tolist()
    if not runs:
        return text_end - text_start, 0, runs, None
    segments = []
    byte_offset = words.text_starts[text_idx]
    word_offset = text_start
    num_dropped = 0
    for drop_start, drop_end in sorted(
        (text_start + start + period, text_start + start + length)
        for start, length, period in runs
    ):
        if drop_end > word_offset:
            segments.append(words.data[byte_offset : words.ends[drop_start - 1]])
            byte_offset, word_offset, num_dropped = (
                words.ends[drop_end - 1],
                drop_end,
                num_dropped + drop_end - max(drop_start, word_offset),
            )
    segments.append(words.data[byte_offset : words.text_starts[text_idx + 1] - 1])
    return (
        text_end - text_start,
        num_dropped,
        sorted(runs, key=lambda run: (run[0], run[2])),
        b"".join(segments),
    )
