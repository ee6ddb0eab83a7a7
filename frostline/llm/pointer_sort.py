"""Multikey quicksort of word pointers (Bentley and Sedgewick, 1997), comparing eight bytes at a time.

All unsorted slices at a recursion level are partitioned together, so each level takes only a few NumPy passes.
"""

from itertools import pairwise

import numpy as np

_KEY_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_KEY_BYTES + 1)], np.uint64
)
_SMALL_SORT_THRESHOLD = 48


def sort_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words ``data[start:end]`` bytewise, and a mask of where equal-word runs start.

    The sort is stable. Words must not contain a zero byte, which is reserved as the terminator.
    """
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, ">u8", padded, strides=1)

    def read_keys(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return (
            uint64_view[offsets]
            & _PREFIX_MASKS[np.minimum(limits - offsets, _KEY_BYTES)]
        )

    order = np.empty(len(starts), np.int32)
    is_run_start = np.zeros(len(starts), bool)
    cursors = starts.copy()
    rng = np.random.default_rng(0)
    # Unsorted slices are stored contiguously in ``word_indices``. Each has a size and an offset in the sorted output.
    word_indices, keys = np.arange(len(starts), dtype=np.int32), read_keys(starts, ends)
    sizes = np.array([len(starts)])
    output_offsets = np.array([0])

    while len(word_indices) > _SMALL_SORT_THRESHOLD:
        slice_starts = np.cumsum(sizes) - sizes
        pivots = np.sort(
            keys[slice_starts + (rng.random((3, len(sizes))) * sizes).astype(np.int64)],
            axis=0,
        )[1]
        word_pivots = np.repeat(pivots, sizes)
        below, equal, above = (
            keys < word_pivots,
            keys == word_pivots,
            keys > word_pivots,
        )
        n_below, n_equal = (
            np.add.reduceat(mask, slice_starts, dtype=np.int32)
            for mask in (below, equal)
        )

        # The partition equal to the pivot is fully sorted if its words end within this key or it has only one word.
        slice_done = (pivots & np.uint64(0xFF) == 0) | (n_equal == 1)
        equal_words = word_indices[np.flatnonzero(equal)]
        word_done = np.repeat(slice_done, n_equal)
        order[
            _slice_indices((output_offsets + n_below)[slice_done], n_equal[slice_done])
        ] = equal_words[word_done]
        is_run_start[(output_offsets + n_below)[slice_done]] = True

        tied_words = equal_words[~word_done]
        unequal_positions = np.concatenate(
            [np.flatnonzero(below), np.flatnonzero(above)]
        )
        cursors[tied_words] += _KEY_BYTES
        word_indices = np.concatenate([word_indices[unequal_positions], tied_words])
        keys = np.concatenate(
            [keys[unequal_positions], read_keys(cursors[tied_words], ends[tied_words])]
        )
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + n_below + n_equal,
                output_offsets + n_below,
            ]
        )
        sizes = np.concatenate(
            [n_below, sizes - n_below - n_equal, np.where(slice_done, 0, n_equal)]
        )
        output_offsets = output_offsets[sizes > 0]
        sizes = sizes[sizes > 0]

    # Compare the remaining words in full, so duplicates of a very long word don't cost one iteration per key.
    remaining = sorted(
        (data[starts[word_idx] : ends[word_idx]].tobytes(), word_idx)
        for word_idx in word_indices.tolist()
    )
    positions = np.sort(_slice_indices(output_offsets, sizes))
    order[positions] = [word_idx for _, word_idx in remaining]
    is_run_start[positions] = [
        previous != current
        for (previous, _), (current, _) in pairwise([(None, None), *remaining])
    ]
    return order, is_run_start


def _slice_indices(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the slices defined by ``offsets`` and ``sizes``."""
    return np.repeat(offsets - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
