"""Pre-tokenization: split texts into short pieces that tokenize independently, and process each distinct piece once."""

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from halfstar.llm.batches import pack, unpack
from halfstar.llm.words import WHITESPACE, bytes_isin, span_hashes

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"

PIECE_CHUNK_BYTES = 2 << 20
CACHE_BYTES = 48 << 20
CACHE_BYTES_PER_SLOT = 12

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_LAST_BYTES_OF_SPACES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)

# Returns a boolean mask of piece starts, covering every byte except the first.
SplitRule = Callable[[np.ndarray], np.ndarray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def normal_piece_ids(model: sentencepiece.SentencePieceProcessor) -> dict[bytes, int]:
    """Map pieces to ids, excluding control, unknown and byte pieces and replacing `SPACE_MARK` with a space."""
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
        for piece_id in ids
    }


def between_matches(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points that preserve `SPLIT_PATTERN` matches regardless of context.

    A match always ends where whitespace begins, where punctuation follows a letter or digit, and
    after a single line feed. Only boundaries that can be confirmed from the bytes are marked, so a
    piece may still contain several matches.
    """
    ends_word = ~bytes_isin(data, _LAST_BYTES_OF_SPACES)
    is_alphanumeric = bytes_isin(data, _ALPHANUMERIC)
    ends_word[1:] |= (data[:-1] >= 0xC3) & (data[1:] >= 0x80)
    is_split = ends_word[:-1] & bytes_isin(data, WHITESPACE)[1:]
    is_split[1:] |= (
        is_split[:-1]
        & (data[1:-1] == ord("\n"))
        & (is_alphanumeric[2:] | (data[2:] == 0xC3))
    )
    return is_split | (
        is_alphanumeric[:-1] & bytes_isin(data, string.punctuation.encode())[1:]
    )


def build_split_rule(vocabulary: Iterable[bytes]) -> SplitRule:
    """Build a rule that splits at character boundaries whose adjacent byte pair occurs in no token.

    No token can span such a boundary. This also splits scripts written without spaces into short, recurring pieces.
    """
    starts_character = np.arange(256) & 0xC0 != 0x80
    can_split = np.tile(starts_character, 256)
    can_split[
        list(
            {
                token[i - 1] << 8 | token[i]
                for token in vocabulary
                for i in range(1, len(token))
            }
        )
    ] = False
    return lambda data: can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def cut(texts: pa.Array, rule: SplitRule) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split `texts` and return the distinct pieces, each piece's dictionary index, and per-text piece offsets."""
    data, byte_offsets = unpack(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = rule(data)
    is_start[byte_offsets] = True
    starts = np.flatnonzero(is_start)
    pieces = pack(data, starts).dictionary_encode()
    return (
        pieces.dictionary,
        pieces.indices.to_numpy(),
        np.searchsorted(starts, byte_offsets),
    )


class _BinaryArrayBuffer:
    """A growable binary array that supports truncation and appends."""

    def __init__(self) -> None:
        self._data = np.empty(0, np.uint8)
        self.bounds = np.zeros(2, np.int64)

    def put(self, count: int, values: pa.Array) -> None:
        """Write `values` after the first `count` entries, overwriting any existing data there."""
        (data, offsets), start = unpack(values), self.bounds[count]
        if start + len(data) > len(self._data):
            self._data = np.pad(self._data, (0, len(data) + start // 2))
        if count + len(offsets) > len(self.bounds):
            self.bounds = np.pad(self.bounds, (0, len(offsets) + count // 2))
        (
            self._data[start : start + len(data)],
            self.bounds[count : count + len(offsets)],
        ) = (data, start + offsets)

    def take(self, count: int, indexes: np.ndarray) -> pa.Array:
        return pack(self._data, self.bounds[: count + 1]).take(indexes)


class PieceCache:
    """Caches the bytes returned by `compute` for each piece, within a memory budget. Does not affect results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        # Each slot holds the index of the last entry that hashed to it. Entry 0 is empty, so it matches no piece.
        self._slots = np.zeros(max_bytes // CACHE_BYTES_PER_SLOT, np.int32)
        self._pieces = _BinaryArrayBuffer()
        self._results = _BinaryArrayBuffer()
        self._count = 1

    def __call__(self, distinct_pieces: pa.Array) -> pa.Array:
        # Evict the newest entries first, since frequent pieces tend to appear early.
        while (
            self._pieces.bounds[self._count]
            + self._results.bounds[self._count]
            + 16 * self._count
            > self._max_bytes
        ):
            self._count = self._count * 3 // 4
        data, offsets = unpack(distinct_pieces)
        slots = (span_hashes(data, offsets[:-1], offsets[1:]) % len(self._slots)).view(
            np.int64
        )
        entries = np.minimum(self._slots[slots], self._count - 1)
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(self._count, entries), distinct_pieces)
        )
        if len(misses):
            self._results.put(
                self._count, self._compute(new_pieces := distinct_pieces.take(misses))
            )
            self._pieces.put(self._count, new_pieces)
            entries[misses] = self._slots[slots[misses]] = self._count + np.arange(
                len(misses)
            )
            self._count += len(misses)
        return self._results.take(self._count, entries)


def encode_by_pieces(
    texts: pa.Array, rule: SplitRule, cache: PieceCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets. `cache` supplies each piece's ids as little-endian int32."""
    distinct_pieces, piece_indexes, text_offsets = cut(texts, rule)
    ids, piece_offsets = unpack(cache(distinct_pieces).take(piece_indexes), "<i4")
    return ids, piece_offsets[text_offsets]
