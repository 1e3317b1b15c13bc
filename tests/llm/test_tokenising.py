"""Tests for BPE encoding, decoding and token counts against the reference libraries."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.bpe import ByteBpe, Decoder, Utf8StreamDecoder, read_ranks
from halfstar.llm.pieces import SPLIT_PATTERN, PieceCache, vocabulary_path
from halfstar.llm.queries import BYTE_MODEL, BYTE_RANKS, PIECE_MODEL
from halfstar.llm.token_counts import token_count, single_token_strings
from halfstar.llm.tokenising import ByteLevelTokenizer, packed_token_ids
from halfstar.llm.transducer import Transducer
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import (
    CYRILLIC,
    IDEOGRAPHS,
    KANA,
    THAI,
    make_edge_case_rows,
    documents,
    prose,
    make_unspaced_text,
)

FRAGMENTS = [
    *"   \n\n\t\r'''sstdaeé灯🎬1٢.,<|▁\u00a0\u2003\u0085\x1c×",
    "re",
    "ll",
    "the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    unicode_texts = [
        " a".join(map(chr, range(start, start + 64))) + "'s"
        for start in range(0, 0x800, 64)
    ]
    unicode_texts += [
        "".join(f"a{chr(code_point)}'s " for code_point in range(0x10000, 0x40000, 7))
    ]
    unicode_texts += [
        make_unspaced_text(1, 5000, alphabet)
        for alphabet in (IDEOGRAPHS, KANA, THAI, CYRILLIC, range(0x20, 0x2700))
    ]
    return documents(
        spark,
        make_edge_case_rows(
            [prose(1, 300, "de"), prose(2, 300, "fr"), *random_texts, *unicode_texts]
        ),
    )


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_matches_tiktoken_and_round_trips(spark, texts, name):
    codec = ByteBpe(spark, vocabulary_path(name))
    reference = make_tiktoken_encoding(read_ranks(vocabulary_path(name)))
    encoded_df = texts.select("text", codec.encode("text").alias("ids"))
    for text, ids, decoded in encoded_df.select("*", codec.decode("ids")).collect():
        assert (ids, decoded) == (reference.encode_ordinary(text or ""), text or "")
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), max_size=40, unique=True),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=12),
    st.sampled_from([5, 10_000]),
)
def test_transducer_matches_tiktoken_for_any_ranks_despite_cache_eviction(
    merged_tokens, words, max_arcs
):
    tokens = [
        *(byte.to_bytes() for byte in range(256)),
        *map(str.encode, merged_tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_arcs)
    reference = make_tiktoken_encoding(ranks, ".+")
    for word in words:
        assert np.frombuffer(
            transducer.encode(word.encode()), "<u4"
        ).tolist() == reference.encode_ordinary(word)


def test_lookahead_does_not_grow_with_input():
    transducer = Transducer(read_ranks(vocabulary_path(BYTE_RANKS)))
    transducer.encode(b"a" * 20_000)
    transducer.encode("".join(filter(str.isalpha, prose(3, 4000))).encode())
    assert transducer.lookahead < 32


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x8e", b"\xac", b"\xe2\x82", b"\xed"])
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = Decoder({byte.to_bytes(): byte for byte in range(256)})
    assert list(decoder.stream([byte] for byte in "a🎬é".encode()[:-1])) == [
        "a",
        "",
        "",
        "",
        "🎬",
        "",
        "\ufffd",
    ]


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([64, None, -5, 50256, 10**9, 65],)], "ids ARRAY<INT>"
    )
    decoded = ids_df.select(
        ByteBpe(spark, vocabulary_path(BYTE_RANKS)).decode("ids")
    ).collect()
    assert [text for (text,) in decoded] == [None, "", "a" + 4 * "\ufffd" + "b"]


def test_token_counts_and_packed_ids_match_reference_tokenizers(spark, texts):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(PIECE_MODEL)
    )
    byte_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(BYTE_MODEL))
    count_cols = [
        token_count(spark, "text", vocabulary_path(name))
        for name in (PIECE_MODEL, BYTE_MODEL)
    ]
    packed_ids_col = packed_token_ids(
        spark, "text", vocabulary_path(BYTE_MODEL), end_id=2
    )
    for text, n_pieces, n_tokens, ids in texts.select(
        "text", *count_cols, packed_ids_col
    ).collect():
        expected = byte_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (text, n_pieces, n_tokens) == (
            text,
            len(sp_tokenizer.encode(text or "")),
            len(expected),
        )
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, 2]
    assert documents(spark, []).select(*count_cols).collect() == []


def test_single_token_strings_excludes_multi_token_encodings():
    vocabulary = [*tokenizers.pre_tokenizers.ByteLevel.alphabet(), "ab", "abc"]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(
            {token: i for i, token in enumerate(vocabulary)}, [("a", "b")]
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    actual = single_token_strings(ByteLevelTokenizer(tokenizer.to_str().encode()))
    assert set(actual) == {b"ab", *(byte.to_bytes() for byte in range(128))}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(Path(vocabulary_path("word_bpe_49k.json")).read_bytes())


@pytest.mark.parametrize(("max_bytes", "most_computed"), [(100, 4000), (1 << 20, 1000)])
def test_cache_preserves_results_when_full_or_hashes_collide(max_bytes, most_computed):
    rng, cache_misses = random.Random(1), []
    pieces = (
        [b"%d" % n for n in range(300)]
        + [b"same head %d and same tail" % n for n in range(9)]
        + [b"e" * 999]
    )

    def reverse_pieces(batch):
        cache_misses.extend(batch)
        return pa.array([piece[::-1] for piece in batch.to_pylist()])

    cache = PieceCache(reverse_pieces, max_bytes)
    for _ in range(100):
        batch = rng.sample(pieces, 40)
        assert cache(pa.array(batch)).to_pylist() == [piece[::-1] for piece in batch]
    assert len(cache_misses) <= most_computed
