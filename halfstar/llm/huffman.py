"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property
from typing import Self

import numpy as np

from halfstar.llm.batches import sizes_to_offsets, expand_ranges, segment_sums

MAX_BITS = 20
BLOCK_IDS = 256
# The decoder reads byte-aligned 32-bit windows, and up to seven of those bits precede the current code.
_MAX_SUPPORTED_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Compute optimal prefix code lengths up to `max_bits` using package-merge (Larmore and Hirschberg, 1990)."""
    if not 1 <= max_bits <= _MAX_SUPPORTED_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"Codes of {max_bits} bits can't be used for {len(counts)} different ids."
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.append(counts[order], weights[:-1:2] + weights[1::2])
        merge_order = np.argsort(weights, kind="stable")
        weights = weights[merge_order]
        leaf_masks.append(merge_order < len(counts))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def split_into_blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into blocks of `BLOCK_IDS`, returning each block's sequence index and offset within it."""
    sequence_indices, block_indices = expand_ranges(
        np.zeros(len(sizes), np.int64), -(-sizes // BLOCK_IDS)
    )
    return sequence_indices, block_indices * BLOCK_IDS


class HuffmanCode:
    """A canonical Huffman code with the given `lengths`. Codes are assigned in ascending order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort([ids, lengths])
        self.ids = ids[order].astype(np.int64)
        self.lengths = lengths[order].astype(np.int64)
        self._longest = int(self.lengths.max(initial=1))

    @classmethod
    def from_counts(
        cls, ids: np.ndarray, counts: np.ndarray, max_bits: int = MAX_BITS
    ) -> Self:
        """Build the optimal code for `counts`. When counts tie, a smaller id never gets the shorter code."""
        order = np.argsort(ids)
        return cls(ids[order], code_lengths(counts[order], max_bits))

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables indexed by id: the code, left-aligned in a 64-bit word, and its length."""
        codes, lengths = np.zeros((2, self.ids.max(initial=0) + 1), np.int64)
        codes[self.ids], lengths[self.ids] = (
            sizes_to_offsets(1 << 32 - self.lengths)[:-1] << 32,
            self.lengths,
        )
        return codes.view(np.uint64), lengths

    @cached_property
    def _by_prefix(self) -> np.ndarray:
        """Decoding table indexed by the next `_longest` bits. Each entry packs an id above a five-bit code length."""
        entries = np.repeat(
            (self.ids << 5 | self.lengths).astype(np.uint32),
            1 << self._longest - self.lengths,
        )
        return np.pad(entries, (0, (1 << self._longest) - len(entries)))

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each sequence of `ids`, starting on a byte boundary, most significant bit first.

        Returns the encoded bytes, the byte bounds of the sequences, and each block's bit offset within its sequence.
        """
        codes, lengths = self._by_id
        unpadded_offsets = sizes_to_offsets(lengths[ids])
        byte_bounds = sizes_to_offsets(np.diff(unpadded_offsets[bounds]) + 7 >> 3)
        offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_bounds - unpadded_offsets[bounds])[:-1], np.diff(bounds)
        )
        # A code spans at most two adjacent 32-bit words. Codes don't overlap, so summing them is a bitwise OR.
        shifted = codes[ids] >> (offsets & 31).view(np.uint64)
        word_pairs = segment_sums(
            shifted,
            sizes_to_offsets(np.bincount(offsets >> 5, None, byte_bounds[-1] // 4 + 1)),
            np.uint64,
        )
        words = (word_pairs >> 32).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)
        sequence_indices, starts = split_into_blocks(np.diff(bounds))
        block_offsets = (
            offsets[bounds[sequence_indices] + starts]
            - 8 * byte_bounds[sequence_indices]
        )
        return (
            words.astype(">u4").view(np.uint8)[: byte_bounds[-1]],
            byte_bounds,
            block_offsets,
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets in `data`, vectorised across blocks with one lookup per id."""
        padded = data + bytes(4 * BLOCK_IDS + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        offsets = block_offsets.astype(np.int64)
        ids = np.empty((block_sizes.max(initial=0), len(block_offsets)), "<u4")
        for step_ids in ids:
            entries = self._by_prefix[
                windows[offsets >> 3]
                << (offsets & 7).astype(np.uint32)
                >> 32 - self._longest
            ]
            step_ids[:] = entries >> 5
            offsets += entries & 31
        return ids.T[np.arange(len(ids)) < block_sizes[:, None]]
