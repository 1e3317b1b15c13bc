"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair encodes to
itself (Berglund and van der Merwe, 2023). This defines a nondeterministic transducer that picks a
candidate start for the current token and validates it against the previous token. This module
determinises it lazily. Each state holds the bytes read but not yet emitted, with all remaining
candidates, and each arc emits the tokens common to those candidates. No candidate is longer than
the longest token, so the lookahead depends on the vocabulary and not on the input length.
"""

import math
from array import array
from itertools import pairwise

# The arc and token-pair caches are cleared at this combined size, which bounds memory use on any input.
MAX_ARCS = 750_000


class Transducer:
    """BPE encoder built from the `ranks` of a byte-level vocabulary in which every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._forget()

    def _forget(self) -> None:
        self._neighbours: dict[bytes, bool] = {}
        self._states: dict[bytes, int] = {}
        # Indexed by state: the pending bytes, and the size of the last token in the encoding of each prefix.
        self._pending: list[bytes] = []
        self._sizes: list[tuple[int, ...]] = []
        self._final_outputs: list[bytes] = []
        self._arcs: dict[int, int] = {}
        self._targets, self._outputs = array("q"), []
        # Intern outputs and size tuples so that duplicates are stored only once.
        self._shared: dict = {}
        self._state(b"", ())

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any compiled state."""
        return max(map(len, self._pending))

    def encode(self, data: bytes) -> bytes:
        """Encode one split-pattern match as little-endian 32-bit token ids."""
        if token_id := self._ids.get(data):
            return token_id
        state, output = 0, []
        for byte in data:
            arc = self._arcs.get(state << 8 | byte)
            if arc is None:
                arc = self._compile_arc(state, byte)
            output.append(self._outputs[arc])
            state = self._targets[arc]
        output.append(self._final_outputs[state])
        return b"".join(output)

    def _state(self, pending: bytes, token_sizes: tuple[int, ...]) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            self._sizes.append(self._shared.setdefault(token_sizes, token_sizes))
            self._final_outputs.append(self._tokens(pending, token_sizes, len(pending)))
        return state

    def _tokens(self, pending: bytes, token_sizes: tuple[int, ...], end: int) -> bytes:
        """Return the packed token ids of `pending[:end]`."""
        ids = b""
        while end:
            start = end - token_sizes[end - 1]
            ids = self._ids[pending[start:end]] + ids
            end = start
        return self._shared.setdefault(ids, ids)

    def _compile_arc(self, state: int, byte: int) -> int:
        prefix = self._pending[state]
        token_sizes = self._sizes[state]
        if len(self._arcs) + len(self._neighbours) >= self._max_arcs:
            self._forget()
            state = self._state(prefix, token_sizes)
        pending = prefix + byte.to_bytes()
        token_sizes += (self._last_token_size(pending, token_sizes),)
        candidate_starts = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(candidate_starts) > 1:
            last_start = max(candidate_starts)
            candidate_starts.remove(last_start)
            candidate_starts.add(last_start - token_sizes[last_start - 1])
        common_boundary = candidate_starts.pop()
        self._arcs[state << 8 | byte] = len(self._outputs)
        self._outputs.append(self._tokens(pending, token_sizes, common_boundary))
        self._targets.append(
            self._state(pending[common_boundary:], token_sizes[common_boundary:])
        )
        return len(self._outputs) - 1

    def _last_token_size(self, pending: bytes, token_sizes: tuple[int, ...]) -> int:
        """Return the size of the unique suffix token of `pending` that can follow the preceding bytes' encoding."""
        for start in range(len(pending) - 1):
            if (token := pending[start:]) in self._ids:
                previous = (
                    pending[start - token_sizes[start - 1] : start] if start else b""
                )
                if self._may_follow(previous, token):
                    return len(token)
        return 1

    def _may_follow(self, previous: bytes, token: bytes) -> bool:
        """Return whether merging the bytes of two tokens, lowest rank first, reproduces the same tokens."""
        pair = self._ids.get(previous, b"") + self._ids[token]
        if (cached := self._neighbours.get(pair)) is not None:
            return cached
        parts = [byte.to_bytes() for byte in previous + token]
        while ranks := [
            self._ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self._neighbours[pair] = parts[-1] == token
        return parts[-1] == token
