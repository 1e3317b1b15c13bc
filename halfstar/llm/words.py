"""Vectorised word tokenisation for batches of texts, with words represented as byte offsets."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.batches import sizes_to_offsets, expand_ranges, pack, unpack

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `members`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in members for code in range(256))), bool
    )


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes * _MIX_MULTIPLIERS[0] + values) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span's length and its first and last eight bytes. Equal hashes don't guarantee equal spans."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    mask = _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    head = uint64_windows[starts] & mask
    tail = uint64_windows[np.maximum(starts, ends - 8)] & mask
    return _mix_hashes(_mix_hashes((ends - starts).view(np.uint64), head), tail)


class Words:
    """A batch of texts split into words on the `separators` bytes, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` covers the word indices from `bounds[t]` up to
    `bounds[t + 1]` (exclusive). With `fold_case`, A to Z are lower-cased; other letters are unchanged.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes, fold_case: bool = False
    ) -> None:
        data, self.byte_bounds = unpack(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if fold_case else data
        )
        in_word = np.concatenate([[False], ~bytes_isin(data, separators), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def values(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at `indices`, or of all words by default."""
        words_and_gaps = pack(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Join the words in each half-open index range with single spaces."""
        words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(end_indices - start_indices),
            self.values(expand_ranges(start_indices, end_indices)[1]),
        )
        return pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed with `span_hashes`."""
        return span_hashes(self.data, self.starts, self.ends)

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Hash every shingle of `size` words, indexed by its first word.

        Use `within_text` to exclude shingles that cross a text boundary.
        """
        n_shingles = max(len(self.starts) - size + 1, 0)
        hashes = self.hashes[:n_shingles]
        for offset in range(1, size):
            hashes = _mix_hashes(hashes, self.hashes[offset : offset + n_shingles])
        return hashes

    def within_text(self, start_indices: np.ndarray, size: int) -> np.ndarray:
        """Return the `start_indices` whose shingle of `size` words lies within a single text."""
        return start_indices[
            start_indices + size
            <= self.bounds[np.searchsorted(self.bounds, start_indices, "right")]
        ]
