"""Segmentation lattices over a subword vocabulary, with forward-backward marginalization.

`Lattice` materializes all edges for a batch of short words. `LongWordLattice` processes one long word,
such as an unsplittable run of spaces, window by window, so lattice memory is independent of word length.
"""

from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from halfstar.llm.batches import unpack

BLOCK_BYTES = 128
WINDOW_BYTES = 1 << 15
COLUMNS_PER_BATCH = 4


class PieceTrie:
    """A trie of vocabulary pieces. The vocabulary must include every single byte so any word can be segmented."""

    def __init__(self, pieces: list[bytes]) -> None:
        children, node_to_piece = {}, {}
        for index, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece[node] = index
        self.longest = max(map(len, pieces))
        self._children = pd.Index(list(children))
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(children) + 1)]
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, size and index of each piece in `data` that ends at or before `limits[start]`."""
        matches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for size in count(1):
            nodes = self._children.get_indexer(nodes << 8 | data[starts + size - 1]) + 1
            terminal = np.flatnonzero(self._piece_at[nodes] >= 0)
            matches.append(
                (
                    starts[terminal],
                    np.full(len(terminal), size),
                    self._piece_at[nodes[terminal]],
                )
            )
            active = np.flatnonzero((nodes > 0) & (starts + size < limits[starts]))
            if not len(active):
                return tuple(map(np.concatenate, zip(*matches)))
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """A graph with a node at each byte boundary of each word, including both ends, and an edge per piece match."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = unpack(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, sizes, self.pieces = trie.occurrences(data, offsets[1:][byte_to_word])
        self.words = byte_to_word[starts]
        self._sources = starts + self.words
        self._targets = self._sources + sizes
        self._node_bounds = offsets + np.arange(len(offsets))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Propagate log `scores` from nodes with no incoming path. All words advance one byte per step."""
        order = np.argsort(steps * len(scores) + targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_offsets[:-1]]
        node_steps = steps[order[edge_offsets[:-1]]]
        for start, end in pairwise(
            np.flatnonzero(np.diff(node_steps, prepend=-1, append=-1)).tolist()
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_scores = scores.take(sources[edges], axis=0) + weights[edges]
            incoming_scores = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:end] - edges.start
            )
            scores[nodes[start:end]] = np.maximum(
                scores.take(nodes[start:end], axis=0), incoming_scores
            )
        return scores

    def _starting_at(self, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scores = np.full((self._node_bounds[-1], *weights.shape[1:]), -np.inf)
        scores[nodes] = 0
        return scores

    def _forward(self, weights: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources,
            self._targets,
            self._targets - self._node_bounds[self.words],
            weights,
            scores,
        )

    def _backward(self, weights: np.ndarray, scores: np.ndarray) -> np.ndarray:
        steps = self._node_bounds[self.words + 1] - self._sources
        return self._sweep(self._targets, self._sources, steps, weights, scores)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, for each column of log edge `weights`."""
        return self._forward(
            weights, self._starting_at(self._node_bounds[:-1], weights)
        )[self._node_bounds[1:] - 1]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        log_alpha = self._forward(
            weights, self._starting_at(self._node_bounds[:-1], weights)
        )
        log_beta = self._backward(
            weights, self._starting_at(self._node_bounds[1:] - 1, weights)
        )
        log_likelihood = log_alpha[self._node_bounds[self.words + 1] - 1]
        return np.exp(
            log_alpha[self._sources]
            + weights
            + log_beta[self._targets]
            - log_likelihood
        )


def _log_vecmat(entries: np.ndarray, transfer: np.ndarray) -> np.ndarray:
    """Compute a vector-matrix product in log space."""
    return np.logaddexp.reduce(entries[:, None] + transfer, axis=0)


def _resize_states(states: np.ndarray, size: int) -> np.ndarray:
    """Resize the log scores to `size` states, truncating or padding with -inf."""
    return np.concatenate([states, np.full((size, *states.shape[1:]), -np.inf)])[:size]


class _Window(Lattice):
    """A window of a long word, split into blocks that are deduplicated and processed as one batch.

    A block contains the pieces that start in it. A segmentation enters the block in one of `n_states` states:
    the number of its bytes already covered by earlier pieces. The exit state is the next block's entry state.
    """

    def __init__(
        self, trie: PieceTrie, word: bytes, start: int, n_entries: int
    ) -> None:
        starts = np.arange(start, min(start + WINDOW_BYTES, len(word)), BLOCK_BYTES)
        spans = pa.array(
            [word[pos : pos + BLOCK_BYTES + trie.longest - 1] for pos in starts]
        ).dictionary_encode()
        super().__init__(trie, spans.dictionary)
        self.blocks, self._entries = spans.indices.to_numpy(), self._node_bounds[:-1]
        self._exits = np.minimum(self._entries + BLOCK_BYTES, self._node_bounds[1:] - 1)
        block_edges = np.flatnonzero(self._sources < self._exits[self.words])
        self.pieces, self.words = self.pieces[block_edges], self.words[block_edges]
        self._sources, self._targets = (
            self._sources[block_edges],
            self._targets[block_edges],
        )
        self.n_exits = max(
            int((self._targets - self._exits[self.words]).max()) + 1,
            n_entries - WINDOW_BYTES,
        )
        self.n_states = max(self.n_exits, n_entries)

    def _nodes(self, base_nodes: np.ndarray) -> np.ndarray:
        """Return the node for each block and state. States past the end of a block map to a trailing sentinel node."""
        nodes = base_nodes[:, None] + np.arange(self.n_states)
        return np.where(
            nodes < self._node_bounds[1:, None], nodes, self._node_bounds[-1]
        )

    def from_entries(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return forward log scores by node and entry state, and each block's entry-to-exit transfer matrix."""
        log_alpha = np.full(
            (self._node_bounds[-1] + 1, self.n_states, *weights.shape[1:]), -np.inf
        )
        log_alpha[self._nodes(self._entries), np.arange(self.n_states)] = 0
        log_alpha[-1] = -np.inf
        log_alpha = self._forward(weights[:, None], log_alpha)
        return log_alpha, log_alpha[self._nodes(self._exits)].swapaxes(1, 2)

    def uses(
        self, weights: np.ndarray, log_alpha: np.ndarray, outside: np.ndarray
    ) -> np.ndarray:
        """Return each edge's expected count, given each block's `outside` log weights by exit and entry state."""
        log_beta = np.full_like(log_alpha, -np.inf)
        log_beta[self._nodes(self._exits)] = outside
        log_beta = self._backward(weights[:, None], log_beta)
        by_state = zip(log_alpha.T, log_beta.T, strict=True)
        return sum(
            np.exp(alpha[self._sources] + weights + beta[self._targets])
            for alpha, beta in by_state
        )


class LongWordLattice:
    """Computes the same marginals as `Lattice` for one word of any length, from per-piece log probabilities."""

    def __init__(self, trie: PieceTrie, word: bytes) -> None:
        self._trie = trie
        self._word = word
        self._starts = range(0, len(word), WINDOW_BYTES)

    def _checkpoints(self, log_probabilities: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the forward log scores by state at the start of each window and at the end of the word."""
        yield (states := np.zeros((1, *log_probabilities.shape[1:])))
        for start in self._starts:
            window = _Window(self._trie, self._word, start, len(states))
            transfers = window.from_entries(log_probabilities[window.pieces])[1]
            states = _resize_states(states, window.n_states)
            for block in window.blocks:
                states = _log_vecmat(states, transfers[block])
            yield (states := states[: window.n_exits])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the word's log-likelihood over all segmentations, for each column of `log_probabilities`."""
        parts = np.split(
            log_probabilities,
            range(COLUMNS_PER_BATCH, log_probabilities.shape[1], COLUMNS_PER_BATCH),
            1,
        )
        return np.concatenate([list(self._checkpoints(part))[-1][0] for part in parts])

    def expected_uses(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each piece's expected count in the word's segmentation. The backward pass recomputes each window."""
        *checkpoints, (log_likelihood, *_) = self._checkpoints(log_probabilities)
        counts = np.zeros(len(log_probabilities))
        beta = np.zeros(1)
        for start, states in zip(
            reversed(self._starts), reversed(checkpoints), strict=True
        ):
            window = _Window(self._trie, self._word, start, len(states))
            log_alpha, transfers = window.from_entries(
                weights := log_probabilities[window.pieces]
            )
            matrices = transfers[window.blocks]
            *entry_scores, _ = accumulate(
                matrices, _log_vecmat, initial=_resize_states(states, window.n_states)
            )
            *exit_scores, beta = accumulate(
                matrices.mT[::-1],
                _log_vecmat,
                initial=_resize_states(beta, window.n_states),
            )
            outside = np.full_like(transfers, -np.inf)
            context_scores = (
                np.array(exit_scores)[::-1, :, None] + np.array(entry_scores)[:, None]
            )
            np.logaddexp.at(outside, window.blocks, context_scores - log_likelihood)
            counts += np.bincount(
                window.pieces, window.uses(weights, log_alpha, outside), len(counts)
            )
        return counts
