"""Tokenize Arrow batches into byte offsets, to avoid creating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """A byte buffer of space-terminated texts, with the offsets of every word in ``starts`` and ``ends``.

    Text ``n`` begins at byte ``text_starts[n]`` and spans the word indices ``first_words[n]:first_words[n + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.first_words) - 1, dtype=np.int32),
            np.diff(self.first_words),
        )


def byte_class(delimiters: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table of word bytes: every byte except ``delimiters`` and the space."""
    return ~np.isin(np.arange(256), [*delimiters, ord(" ")])


def find_words(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    """Tokenize ``texts`` into runs of word bytes. ``texts`` must not contain nulls."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, space
    )
    _, offsets_buffer, data_buffer = padded_texts.buffers()
    text_starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        .reshape(-1, 2)
        .T.astype(np.int32, "C")
    )
    return Words(data, starts, ends, text_starts, np.searchsorted(starts, text_starts))


def shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``text`` per batch, without splitting any text."""
    pending, capacity = [], target_bytes
    for batch in batches:
        offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        while len(offsets) and offsets[-1] >= capacity:
            split = np.searchsorted(offsets, capacity) + 1
            yield pa.concat_batches([*pending, batch.slice(0, split)])
            pending = []
            capacity = target_bytes
            batch = batch.slice(split)
            offsets = offsets[split:] - offsets[split - 1]
        if len(offsets):
            pending.append(batch)
            capacity -= offsets[-1]
    if pending:
        yield pa.concat_batches(pending)
