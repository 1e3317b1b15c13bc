"""Wrappers for `tokenizers` and `sentencepiece` that tokenise the distinct pieces of a batch of texts."""

import codecs
import json
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession

from halfstar.llm.batches import (
    sizes_to_offsets,
    map_texts,
    pack,
    broadcast_with_cache,
    unpack,
)
from halfstar.llm.pieces import (
    CACHE_BYTES,
    PIECE_CHUNK_BYTES,
    SPACE_MARK,
    PieceCache,
    between_matches,
    encode_by_pieces,
    normal_piece_ids,
    build_split_rule,
)

WORDS_PER_CALL = 64
# This byte never occurs in valid UTF-8, so no vocabulary has a merge rule for it.
SEPARATOR = 0xC0


def _byte_level_alphabet() -> str:
    """Return the byte-level alphabet indexed by byte. Printable bytes map to themselves, others to placeholders."""
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    placeholders = (character for character in alphabet if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    )


def _is_plain_byte_level(config: dict, alphabet: str) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
    ]
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True), model["type"])
        == ("ByteLevel", True, "BPE")
        and not any(unsupported_options)
        and [token for token in model["vocab"] if alphabet[SEPARATOR] in token]
        == [alphabet[SEPARATOR]]
    )


class ByteLevelTokenizer:
    """Wrapper for a byte-level `tokenizers` model. Special token strings in the input are encoded as special tokens.

    Raises `ValueError` if the model might not tokenise pieces independently.
    """

    def __init__(self, model_bytes: bytes) -> None:
        config = json.loads(model_bytes)
        self._characters = _byte_level_alphabet()
        if not _is_plain_byte_level(config, self._characters):
            raise ValueError(
                "Only byte-level BPE that neither normalises nor adds or strips spaces is supported."
            )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        self._merger = tokenizers.Tokenizer(self._model.model)

    def vocabulary(self) -> list[bytes]:
        """Return the vocabulary tokens that are valid UTF-8."""
        codepoint_to_byte = {
            ord(character): byte for byte, character in enumerate(self._characters)
        }
        tokens = (
            token.translate(codepoint_to_byte).encode("latin-1", "ignore")
            for token in self._merger.get_vocab()
        )
        return [
            token for token in tokens if token.decode(errors="ignore").encode() == token
        ]

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged, as this model needs no normalisation before splitting."""
        return texts

    def cut_rule(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points between split-pattern matches, excluding those inside special tokens."""
        split_mask = between_matches(data)
        raw_bytes = data.tobytes()
        for token in self._added:
            start = -1
            while (start := raw_bytes.find(token, start + 1)) >= 0:
                split_mask[start : start + len(token) - 1] = False
        return split_mask

    def _encode(self, text: bytes) -> list[int]:
        return self._model.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited batches. Each is one split-pattern match, so only BPE merges apply."""
        data, offsets = unpack(words)
        text, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], SEPARATOR), "strict", self._characters
        )
        batch_ranges = pairwise(
            [*(offsets + np.arange(len(offsets)))[::WORDS_PER_CALL], len(text)]
        )
        batch_ids = (
            self._merger.encode_batch_fast([text[start:end]])[0].ids
            for start, end in batch_ranges
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), "<i4")
        word_ends = np.flatnonzero(
            ids == self._merger.token_to_id(self._characters[SEPARATOR])
        )
        return pack(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as little-endian 32-bit integers."""
        is_word = np.asarray(
            pc.match_substring_regex(pieces.view(pa.large_string()), r"^ ?\pL+$")
        )
        for token in self._added:
            is_word = is_word & ~np.asarray(pc.match_substring(pieces, token))
        non_word_ids = [
            np.array(self._encode(piece), "<i4").tobytes()
            for piece in pieces.filter(~is_word).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                self._encode_words(pieces.filter(is_word)),
                pa.array(non_word_ids, pa.large_binary()),
            ]
        )
        return ids.take(
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )

    def count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return np.diff(unpack(self.encode_pieces(pieces), "<i4")[1])


class SentencePieceTokenizer:
    """Wrapper for a `sentencepiece` model with byte fallback whose only normalisation is adding a prefix space.

    Raises `ValueError` for other models, which might not tokenise pieces independently.
    """

    def __init__(self, model_bytes: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self._vocabulary = list(normal_piece_ids(self._model))
        self.cut_rule = build_split_rule(self._vocabulary)
        probe = "  " + "".join(map(chr, range(1, 0xD800))) + "  "
        if (
            self._model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or self._model.unk_id() in self._model.encode(probe)
            or any(b"\n" in token for token in self._vocabulary if len(token) > 1)
        ):
            raise ValueError(
                "Only SentencePiece models with byte fallback that leave text as it is are supported."
            )

    def vocabulary(self) -> list[bytes]:
        """Return the vocabulary tokens, excluding special tokens."""
        return self._vocabulary

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Replace space marks with spaces and add a prefix space to non-empty texts, ready for splitting."""
        data, offsets = unpack(pc.replace_substring(texts, SPACE_MARK, " "))
        is_non_empty = np.diff(offsets) > 0
        return pack(
            np.insert(data, offsets[:-1][is_non_empty], ord(" ")),
            offsets + sizes_to_offsets(is_non_empty),
        )

    def count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count per piece. A prepended newline never merges, isolating the library's prefix space."""
        texts = [
            "\n" + piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        return np.fromiter(
            map(len, self._model.encode(texts, num_threads=1)), int
        ) - len(self._model.encode("\n"))


def get_tokenizer_class(path: str) -> type[ByteLevelTokenizer | SentencePieceTokenizer]:
    """Return the tokenizer class for a model file: byte-level for .json files, SentencePiece otherwise."""
    return ByteLevelTokenizer if path.endswith(".json") else SentencePieceTokenizer


def packed_token_ids(
    spark: SparkSession, text: Column | str, model_path: str, end_id: int | None = None
) -> Column:
    """Tokenise `text` with a `tokenizers` model into a binary column of little-endian 32-bit token ids.

    No tokens are added except `end_id`, if given. A null or empty text then encodes to just `end_id`.
    """

    def load_tokenizer(model_bytes: bytes) -> tuple[ByteLevelTokenizer, PieceCache]:
        tokenizer = ByteLevelTokenizer(model_bytes)
        return tokenizer, PieceCache(tokenizer.encode_pieces, 2 * CACHE_BYTES)

    get_worker_state = broadcast_with_cache(
        spark, Path(model_path).read_bytes(), load_tokenizer
    )

    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, cache = get_worker_state()
        ids, offsets = encode_by_pieces(texts, tokenizer.cut_rule, cache)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pack(ids, offsets).cast(pa.binary())

    return map_texts(text, encode, "BINARY", PIECE_CHUNK_BYTES)
