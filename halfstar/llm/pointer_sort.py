"""Indirect sort of the words in a batch of texts using multikey quicksort (Bentley and Sedgewick, 1997).

Sorts pointers to the word starts in the text buffer, leaving the words in place. Each slice of pointers is
partitioned three ways by the key at its depth, and only the equal partition advances to the next key. Keys
are eight bytes, and all slices are processed together, so each step takes a few vectorized NumPy passes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from halfstar.llm.batches import sizes_to_offsets, expand_ranges
from halfstar.llm.words import Words

KEY_BYTES = 8
# Words with a common prefix this long are compared in full, so very long words don't need one step per key.
MAX_KEY_DEPTH = 64

_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (KEY_BYTES - n)) for n in range(KEY_BYTES + 1)], np.uint64
)


class _Slices(NamedTuple):
    """Concatenated unsorted slices, each with its start position in the output and its depth in bytes."""

    pointers: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    depths: np.ndarray

    @classmethod
    def joined(cls, *parts: "_Slices") -> "_Slices":
        pointers, keys, sizes, starts, depths = map(np.concatenate, zip(*parts))
        nonempty = np.flatnonzero(sizes)
        return cls(pointers, keys, sizes[nonempty], starts[nonempty], depths[nonempty])


class _SortKeys:
    """Extracts sort keys that preserve byte order. A key ends in a zero byte once its word is exhausted."""

    def __init__(self, words: Words) -> None:
        padded = np.append(words.data, np.zeros(KEY_BYTES, np.uint8))
        self._words = words
        self._at = np.ndarray(len(words.data) + 1, ">u8", padded, strides=(1,))

    def __call__(self, pointers: np.ndarray, depths: np.ndarray) -> np.ndarray:
        starts = self._words.starts[pointers] + depths
        keys = (
            self._at[starts]
            & _HIGH_BYTE_MASKS[
                np.minimum(self._words.ends[pointers] - starts, KEY_BYTES)
            ]
        )
        if len(at_max_depth := np.flatnonzero(depths >= MAX_KEY_DEPTH)):
            keys[at_max_depth] = (
                pc.rank(
                    self._words.values(pointers[at_max_depth]), tiebreaker="dense"
                ).to_numpy()
                << 8
            )
        return keys


def _choose_pivots(
    slices: _Slices, starts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the median of three random keys per slice, which tends to resolve frequent words early."""
    a, b, c = slices.keys[
        starts + (rng.random((3, len(starts))) * slices.sizes).astype(np.int64)
    ]
    return np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))


def sort_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indexes sorted in byte order, and a mask marking the start of each run of equal words.

    The sort is stable. Words must not contain a zero byte.
    """
    count = len(words.starts)
    get_keys = _SortKeys(words)
    rng = np.random.default_rng(0)
    order = np.arange(count)
    is_run_start = np.zeros(count, bool)
    zero = np.zeros(1, np.int64)
    slices = _Slices.joined(
        _Slices(order, get_keys(order, zero), zero + count, zero, zero)
    )
    while len(slices.sizes):
        pointers, keys, sizes, starts, depths = slices
        offsets = sizes_to_offsets(sizes)
        pivots = _choose_pivots(slices, offsets[:-1], rng)
        pivot_per_key = np.repeat(pivots, sizes)
        less, equal, greater = (
            np.flatnonzero(op(keys, pivot_per_key))
            for op in (np.less, np.equal, np.greater)
        )
        n_less, n_equal = (
            np.diff(np.searchsorted(partition, offsets)) for partition in (less, equal)
        )
        equal_starts = starts + n_less
        slice_ids, targets = expand_ranges(equal_starts, equal_starts + n_equal)
        order[targets], is_run_start[equal_starts] = pointers[equal], True
        has_ties = (n_equal > 1) & (pivots & 0xFF != 0)
        tied = np.flatnonzero(has_ties[slice_ids])
        pending = pointers[equal[tied]]
        next_depths = depths + KEY_BYTES
        slices = _Slices.joined(
            _Slices(pointers[less], keys[less], n_less, starts, depths),
            _Slices(
                pending,
                get_keys(pending, next_depths[slice_ids[tied]]),
                n_equal * has_ties,
                equal_starts,
                next_depths,
            ),
            _Slices(
                pointers[greater],
                keys[greater],
                sizes - n_less - n_equal,
                equal_starts + n_equal,
                depths,
            ),
        )
    return order, is_run_start
