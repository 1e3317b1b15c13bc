import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from halfstar.llm.language import LanguageModel, _LanguageScorer, read_pieces
from halfstar.llm.lattice import Lattice, LongWordLattice, PieceTrie
from halfstar.llm.pieces import cut, build_split_rule, vocabulary_path
from halfstar.llm.queries import PIECE_MODEL
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import (
    IDEOGRAPHS,
    KANA,
    SYLLABLES,
    THAI,
    make_edge_case_rows,
    documents,
    prose,
    make_unspaced_text,
)

VOCABULARY = [b"a", b"b", b" ", b",", b"ab", b"ba", b"aba", b"abab", b" a", b"bbbb"]


def segmentations(data):
    if not data:
        yield []
    for index, piece in enumerate(VOCABULARY):
        if data.startswith(piece):
            yield from ([index, *rest] for rest in segmentations(data[len(piece) :]))


def expected_uses(data, log_probabilities):
    paths = list(segmentations(data))
    weights = np.exp([log_probabilities[path].sum() for path in paths])
    return (
        sum(
            weight * np.bincount(path, minlength=len(VOCABULARY))
            for path, weight in zip(paths, weights)
        )
        / weights.sum()
    )


def labelled(spark, rows):
    return create_small_df(spark, rows, "text STRING, lang STRING").selectExpr(
        "*", "1 AS word", "2 AS language"
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"ababab", b"a", b" abbbbba", b"bb"]
    weights = np.log(np.random.default_rng(1).random((len(VOCABULARY), 2)))
    lattice = Lattice(PieceTrie(VOCABULARY), pa.array(words))
    expected = [
        np.logaddexp.reduce([weights[path].sum(axis=0) for path in segmentations(word)])
        for word in words
    ]
    np.testing.assert_allclose(
        lattice.log_likelihoods(weights[lattice.pieces]), expected
    )
    piece_counts = np.bincount(
        lattice.pieces, lattice.posteriors(weights[lattice.pieces, 0]), len(VOCABULARY)
    )
    np.testing.assert_allclose(
        piece_counts, sum(expected_uses(word, weights[:, 0]) for word in words)
    )


def test_fitting_and_scoring_match_brute_force_on_full_texts(spark):
    rows = [("abab aba, a", "x"), ("ab ab", "x"), ("ab ab", "x"), ("bbbb ba,b", "y")]
    model = LanguageModel.fit(
        labelled(spark, [*rows, (None, "z"), ("", "z"), ("bbbb", None)]), VOCABULARY
    )
    expected = np.full((len(VOCABULARY), 2), -np.log(len(VOCABULARY)))
    for _ in range(2):
        for column, language in enumerate("xy"):
            piece_counts = sum(
                expected_uses(text.encode(), expected[:, column])
                for text, lang in rows
                if lang == language
            )
            expected[:, column] = np.log(
                (piece_counts + 0.1) / (piece_counts + 0.1).sum()
            )
    assert model.languages == ["x", "y"]
    np.testing.assert_allclose(model.log_probabilities, expected, rtol=1e-5)

    docs_df = documents(spark, [(1, "b a,ba"), (2, "aba b")])
    for text, (language, score) in docs_df.select(
        "text", model.identify(spark, "text")
    ).collect():
        odds = sum(
            np.exp(expected[path].sum(axis=0)) for path in segmentations(text.encode())
        ) * [3, 1]
        assert (language, score) == (
            "xy"[odds.argmax()],
            pytest.approx(odds.max() / odds.sum(), rel=1e-4),
        )


def test_identify_handles_unseen_texts_and_edge_cases(spark):
    rows = [
        (prose(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(15)
    ]
    model = LanguageModel.fit(
        labelled(spark, rows), read_pieces(vocabulary_path(PIECE_MODEL))
    )
    unseen = {
        prose(seed, 5, language): language
        for language in SYLLABLES
        for seed in range(100, 150)
    }
    predictions = (
        documents(spark, make_edge_case_rows(list(unseen)))
        .select("text", model.identify(spark, "text"))
        .collect()
    )
    assert Counter(
        pred.language == unseen[text] for text, pred in predictions if text in unseen
    ) == {True: 152}
    for text, (language, score) in predictions:
        if regex.search(r"\p{L}", text or ""):
            assert language in SYLLABLES
            assert 0.33 < score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert documents(spark, []).select(model.identify(spark, "text")).collect() == []


@pytest.mark.parametrize(
    ("rows", "guess"), [([], ("und", 0)), ([("ab", "y"), ("ab", "x")], ("x", 0.5))]
)
def test_identify_handles_empty_training_set_and_ties(spark, rows, guess):
    model = LanguageModel.fit(labelled(spark, rows), VOCABULARY, iterations=1)
    assert (
        documents(spark, [(1, "ab")]).select(model.identify(spark, "text")).first()[0]
        == guess
    )


@pytest.mark.parametrize("alphabet", [IDEOGRAPHS, KANA, THAI])
def test_splitting_unspaced_text_deduplicates_words_and_preserves_likelihood(alphabet):
    pieces = read_pieces(vocabulary_path(PIECE_MODEL))
    text = pa.array([make_unspaced_text(1, 10_000, alphabet).encode()])
    words, occurrences, _ = cut(text, build_split_rule(pieces))
    assert sum(map(len, words.to_pylist())) < len(text[0].as_py()) / 5
    trie = PieceTrie(pieces)
    weights = np.log(np.random.default_rng(1).random(len(pieces)))
    text_lattice = Lattice(trie, text)
    word_lattice = Lattice(trie, words)
    log_likelihood = word_lattice.log_likelihoods(weights[word_lattice.pieces])[
        occurrences
    ].sum()
    assert log_likelihood == pytest.approx(
        text_lattice.log_likelihoods(weights[text_lattice.pieces])[0]
    )


@pytest.mark.parametrize(
    ("block_bytes", "window_bytes"), [(1, 1), (2, 6), (3, 3), (5, 20), (128, 256)]
)
def test_long_word_lattice_matches_brute_force_with_small_blocks(
    monkeypatch, block_bytes, window_bytes
):
    monkeypatch.setattr("halfstar.llm.lattice.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("halfstar.llm.lattice.WINDOW_BYTES", window_bytes)
    trie = PieceTrie(VOCABULARY)
    weights = np.log(np.random.default_rng(1).random((len(VOCABULARY), 6)))
    random_words = [
        bytes(random.Random(size).choices(b"abb", k=size)) for size in range(1, 19)
    ]
    for word in [b"ab" * 7, b"b" * 21, b"abab, abbbbb,a", *random_words]:
        expected = np.logaddexp.reduce(
            [weights[path].sum(axis=0) for path in segmentations(word)]
        )
        np.testing.assert_allclose(
            LongWordLattice(trie, word).log_likelihoods(weights), expected
        )
        piece_counts = LongWordLattice(trie, word).expected_uses(weights[:, 0])
        np.testing.assert_allclose(piece_counts, expected_uses(word, weights[:, 0]))


def test_fitting_and_scoring_long_words_match_full_lattice(spark):
    texts = {
        "x": "ab" * 20_000 + " a",
        "y": "".join(random.Random(1).choices("abb", k=35_000)),
    }
    model = LanguageModel.fit(
        labelled(spark, [(text, lang) for lang, text in texts.items()] * 2),
        VOCABULARY,
        iterations=1,
    )
    lattice = Lattice(
        PieceTrie(VOCABULARY),
        data := pa.array([text.encode() for text in texts.values()]),
    )
    piece_counts = np.full((len(VOCABULARY), 2), 0.1)
    np.add.at(
        piece_counts,
        (lattice.pieces, lattice.words),
        2 * lattice.posteriors(np.full(len(lattice.pieces), -np.log(10))),
    )
    np.testing.assert_allclose(
        model.log_probabilities,
        np.log(piece_counts / piece_counts.sum(axis=0)),
        rtol=1e-5,
    )
    expected = lattice.log_likelihoods(model.log_probabilities[lattice.pieces])
    np.testing.assert_allclose(
        _LanguageScorer(VOCABULARY, model.log_probabilities).score(data),
        expected,
        rtol=1e-6,
    )


@pytest.mark.parametrize("unit", [b" ", b"=", b"ab"])
def test_multi_megabyte_word_uses_bounded_memory(unit):
    pieces = read_pieces(vocabulary_path(PIECE_MODEL))
    long_word = unit * (2_000_000 // len(unit))
    weights = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T, dtype=np.float32
    )
    scorer = _LanguageScorer(pieces, weights)
    lattice = LongWordLattice(PieceTrie(pieces), long_word)
    tracemalloc.start()
    scores = scorer.score(pa.array([long_word]))
    piece_counts = lattice.expected_uses(weights[:, 0])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 60 << 20
    assert np.isfinite(scores).all()
    assert piece_counts @ list(map(len, pieces)) == pytest.approx(len(long_word))


def test_unknown_languages_score_low_with_unknown_language_prior(spark):
    rows = [
        (prose(seed, 300, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    model = LanguageModel.fit(
        labelled(spark, rows), read_pieces(vocabulary_path(PIECE_MODEL))
    )
    texts = [prose(100, 20, language) for language in SYLLABLES] + [
        make_unspaced_text(1, 40, script) for script in (KANA, THAI)
    ]
    predictions = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.identify(spark, "text", 0.01))
        .collect()
    )
    assert [round(pred.score, 2) for _, pred in sorted(predictions)] == [1, 1, 1, 0, 0]
    assert all(pred.language in SYLLABLES for _, pred in predictions)
