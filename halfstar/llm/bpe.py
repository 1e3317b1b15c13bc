"""Byte-level BPE encoding and decoding of text columns."""

import base64
from collections.abc import Iterable, Iterator
from itertools import filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    pack,
    broadcast_with_cache,
    to_struct_array,
    unpack,
)
from halfstar.llm.pieces import (
    CACHE_BYTES,
    SPLIT_PATTERN,
    PieceCache,
    between_matches,
    encode_by_pieces,
)
from halfstar.llm.transducer import Transducer

DECODE_BLOCK_IDS = 4096
REPLACEMENT_BYTES = "\ufffd".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, where each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(byte.to_bytes() not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} isn't a byte-level vocabulary: some byte has no token."
        )
    return ranks


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder for bytes split at arbitrary positions, such as token boundaries.

    A trailing incomplete character is buffered between calls. Malformed bytes become U+FFFD, just as if
    the whole stream had been decoded at once.
    """

    # Number of continuation bytes expected after each lead byte.
    _NEEDS = bytes(0xC2 * [0] + 30 * [1] + 16 * [2] + 5 * [3] + 11 * [0])

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by `data`, buffering any trailing incomplete character."""
        data = self._unfinished + data
        n_remaining = n_buffered = 0
        # Any lead byte resets the state machine, so the final state depends only on the last three bytes.
        for byte in data[-3:]:
            n_remaining, n_buffered = (
                (n_remaining - 1, n_buffered + 1)
                if n_remaining and 0x80 <= byte < 0xC0
                else (self._NEEDS[byte], 1)
            )
        n_complete = len(data) - n_buffered if n_remaining else len(data)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder. An incomplete character is treated as malformed."""
        buffered, self._unfinished = self._unfinished, b""
        return buffered.decode(errors="replace")


class Decoder:
    """Decodes token ids to text. Null and out-of-vocabulary ids decode to U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, REPLACEMENT_BYTES) for rank in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def _bytes(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        data, offsets = unpack(
            self._tokens.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        return data.tobytes(), offsets

    def stream(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode one sequence of token ids block by block, yielding characters as soon as they are complete."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in blocks:
            yield utf8_decoder.feed(self._bytes(np.asarray(ids, np.int64))[0])
        yield utf8_decoder.finish()

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. A null list decodes to null."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        texts = []
        for sequence_start, end in pairwise(
            sizes_to_offsets(
                pc.list_value_length(sequences).fill_null(0).to_numpy()
            ).tolist()
        ):
            block_starts = range(sequence_start, end, DECODE_BLOCK_IDS)
            texts.append(
                "".join(
                    self.stream(
                        ids[start : min(start + DECODE_BLOCK_IDS, end)]
                        for start in block_starts
                    )
                )
            )
        return pa.array(
            texts, pa.string(), mask=sequences.is_null().to_numpy(zero_copy_only=False)
        )


def _new_unicode_substitutes() -> dict[int, str]:
    """Map letters and digits newer than tiktoken's Unicode tables to a placeholder symbol for pre-tokenisation."""
    alnum_pattern = r"[\p{L}\p{N}]"
    byte_ranks = {byte.to_bytes(): byte for byte in range(256)}
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", errors="ignore")
    )
    candidates = "".join(
        filterfalse(str.isalnum, regex.findall(alnum_pattern, all_chars))
    )
    probe_encoding = tiktoken.Encoding(
        "sieve", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return dict.fromkeys(
        map(
            ord,
            set(candidates)
            - set(probe_encoding.decode(probe_encoding.encode_ordinary(candidates))),
        ),
        "#",
    )


def _build_piece_encoder(
    ranks: dict[bytes, int], substitutes: dict[int, str]
) -> PieceCache:
    transducer = Transducer(ranks)
    find_matches = regex.compile(SPLIT_PATTERN).finditer

    def encode(piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            return transducer.encode(piece)
        spans = (match.span() for match in find_matches(text.translate(substitutes)))
        return b"".join(
            transducer.encode(text[start:end].encode()) for start, end in spans
        )

    def encode_batch(pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(encode, pieces.to_numpy(zero_copy_only=False)), pa.large_binary()
        )

    # The transducer's tables use the other half of the per-worker cache budget.
    return PieceCache(encode_batch, CACHE_BYTES // 2)


class ByteBpe:
    """Byte-level BPE tokeniser, loaded from a rank file and exposed as column functions.

    All methods are row-wise with no shuffle, so duplicate rows, empty tables and other columns need no special handling.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        ranks = read_ranks(ranks_path)
        self._encoder = broadcast_with_cache(
            spark,
            (ranks, _new_unicode_substitutes()),
            lambda data: _build_piece_encoder(*data),
        )
        self._decoder = broadcast_with_cache(spark, ranks, Decoder)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text gives an empty array.

        Each match of `SPLIT_PATTERN` is encoded independently. There are no special tokens.
        """
        get_encoder = self._encoder

        def encode(texts: pa.Array) -> pa.Array:
            return to_list_array(
                *encode_by_pieces(texts, between_matches, get_encoder())
            )

        return map_texts(text, encode, "ARRAY<INT>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, or null for a null array. Unknown ids and malformed bytes become U+FFFD."""
        get_decoder = self._decoder

        def decode(sequences: pa.Array) -> pa.Array:
            return get_decoder().decode(sequences)

        return F.arrow_udf(decode, "STRING")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token `ids` (little-endian 32-bit integers) and their `decoded` text.

        This runs `encode` and `decode` in one Python worker instead of two.
        """
        get_encoder = self._encoder
        get_decoder = self._decoder

        def round_trip(texts: pa.Array) -> pa.Array:
            ids, offsets = encode_by_pieces(texts, between_matches, get_encoder())
            return to_struct_array(
                ids=pack(ids, offsets).cast(pa.binary()),
                decoded=get_decoder().decode(to_list_array(ids, offsets)),
            )

        return map_texts(text, round_trip, "ids BINARY, decoded STRING")
