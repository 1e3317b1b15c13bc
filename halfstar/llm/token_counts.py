"""Count tokens without materialising token ids, skipping merges for known single-token strings."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from halfstar.llm.batches import (
    map_texts,
    pack,
    broadcast_with_cache,
    segment_sums,
    unpack,
)
from halfstar.llm.pieces import PIECE_CHUNK_BYTES, PieceCache, cut
from halfstar.llm.tokenising import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    get_tokenizer_class,
)


def single_token_strings(
    tokenizer: ByteLevelTokenizer | SentencePieceTokenizer,
) -> list[bytes]:
    """Return the vocabulary strings that encode to a single token. Some entries may be unreachable by merges."""
    strings = pa.array(filter(None, tokenizer.vocabulary()), pa.large_binary())
    return strings.filter(tokenizer.count_pieces(strings) == 1).to_pylist()


class _TokenCounter:
    def __init__(
        self,
        tokenizer: ByteLevelTokenizer | SentencePieceTokenizer,
        single_tokens: list[bytes],
    ) -> None:
        self._tokenizer = tokenizer
        self._whole = pa.array(single_tokens, pa.large_binary())
        self._merged = PieceCache(
            lambda pieces: pack(
                tokenizer.count_pieces(pieces), np.arange(len(pieces) + 1)
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        distinct_pieces, piece_indexes, bounds = cut(
            self._tokenizer.normalise(texts), self._tokenizer.cut_rule
        )
        indexes_to_merge = np.flatnonzero(
            ~pc.is_in(distinct_pieces, self._whole).to_numpy(zero_copy_only=False)
        )
        counts = np.ones(len(distinct_pieces), np.int64)
        counts[indexes_to_merge] = unpack(
            self._merged(distinct_pieces.take(indexes_to_merge)), np.int64
        )[0]
        return pa.array(segment_sums(counts[piece_indexes], bounds))


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Return a text's token count, matching the model's own tokenizer library and excluding BOS/EOS tokens.

    Texts are split into pre-tokens at boundaries that no token can cross. Pre-tokens in `single_token_strings`,
    which is computed once before the job, count as one token; only the rest go through merging. Null or empty
    text has zero tokens, and nothing is truncated. Rows are counted independently without a shuffle, so
    duplicate rows, empty tables and extra columns need no special handling.
    """
    tokenizer_cls = get_tokenizer_class(model_path)
    model = Path(model_path).read_bytes()
    get_counter = broadcast_with_cache(
        spark,
        (model, single_token_strings(tokenizer_cls(model))),
        lambda data: _TokenCounter(tokenizer_cls(data[0]), data[1]),
    )
    return map_texts(
        text, lambda texts: get_counter().count(texts), "BIGINT", PIECE_CHUNK_BYTES
    )
