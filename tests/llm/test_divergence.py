"""Test the pointer sort against Python's built-in sort, and the source audit against exact integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import divergence, queries
from halfstar.llm.divergence import NOT_LETTERS, audit_sources, term_counts
from halfstar.llm.pointer_sort import sort_words
from halfstar.llm.words import Words
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_TEXTS, sort_rows, prose

SCHEMA = "text STRING, lang STRING, source STRING"
CONFLICTING_COLUMNS = "term n n_docs p q value rank item number".split()


def tokenise(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_reference_audit(docs, top_terms=200):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = []
    for text, lang, source in docs:
        term_freqs[lang or ""][source or ""].update(tokenise(text))
        doc_freqs[lang or ""].update(set(tokenise(text)))
    for lang, sources in term_freqs.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]

        def compute_smoothed_distribution(counts):
            total = sum(counts[term] for term in vocabulary) + len(vocabulary)
            return [1 + 10**9 * (counts[term] + 1) // total for term in vocabulary]

        overall_dist, source_dists = compute_smoothed_distribution(
            sum(sources.values(), Counter())
        ), {name: compute_smoothed_distribution(sources[name]) for name in sources}
        for source, counts in sources.items():
            other_sources = source_dists.keys() - {source}
            pair_scores = {
                name.encode(): sum(
                    (p - q) ** 2 // q
                    for p, q in zip(source_dists[source], source_dists[name])
                )
                for name in other_sources
            }
            term_probs = zip(vocabulary, source_dists[source], overall_dist)
            term_scores = {
                term: (p - q) ** 2 // q
                for term, p, q in term_probs
                if counts[term] and p > q
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = enumerate(
                    sorted(scores, key=lambda item: (-scores[item], item))[:limit], 1
                )
                rows += [
                    (lang, source, part, item.decode(), scores[item], rank)
                    for rank, item in ranked
                ]
    return sort_rows(rows)


def run_audit(spark, docs, **options):
    docs_df = create_small_df(spark, docs, SCHEMA).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
    parts = zip(("pair", "term"), audit_sources(docs_df.repartition(3), **options))
    return sort_rows(
        (lang, source, part, *rest)
        for part, df in parts
        for lang, source, *rest in df.collect()
    )


def assert_sorts(texts):
    words = Words(pa.array(texts, pa.string()), NOT_LETTERS)
    values, (order, run_starts) = words.values().to_pylist(), sort_words(words)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert [values[index] for index in order[run_starts]] == sorted(set(values))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "aaaaaaa", "é", "a" * 32, " ", "\x00"])
        ).map("".join)
    )
)
def test_words_with_long_common_prefixes_sort_stably(texts):
    assert_sorts(texts)


def test_prose_and_very_long_words_sort_stably():
    assert_sorts(
        [
            prose(1, 20_000),
            "x" * 1_000_000,
            "x" * 1_000_000 + "y",
            "x" * 1_000_000,
            *filter(None, EDGE_CASE_TEXTS),
        ]
    )


def test_term_counts_returns_term_and_document_frequencies(spark):
    docs = [
        ("Up up, down", "en", "a"),
        ("up", "en", "b"),
        ("UP2up É", "en", "a"),
        ("up", None, None),
    ]
    assert sort_rows(
        term_counts(create_small_df(spark, docs, SCHEMA)).collect()
    ) == sort_rows(
        [
            ("en", b"up", "a", 4, 2),
            ("en", b"down", "a", 1, 1),
            ("en", "É".encode(), "a", 1, 1),
        ]
        + [("en", b"up", "b", 1, 1), ("", b"up", "", 1, 1)]
    )


def test_document_spanning_multiple_shards_is_counted_once(monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 50)
    texts = [
        prose(1, 400, "de"),
        "é" * 99,
        " " * 200,
        f"{'x' * 70} y {'x' * 70}",
        "short y",
        "",
    ]
    docs = pa.record_batch(
        {
            "lang": ["de"] * 6,
            "source": ["a"] * 6,
            "text": [text.encode() for text in texts],
        }
    )
    term_freqs, doc_freqs = Counter(), Counter()
    for row in pa.Table.from_batches(
        divergence._count_partition_terms([docs[:2], docs[2:]])
    ).to_pylist():
        term_freqs[row["term"]] += row["n"]
        doc_freqs[row["term"]] += row["n_docs"]
    assert term_freqs == Counter(term for text in texts for term in tokenise(text))
    assert doc_freqs == Counter(term for text in texts for term in set(tokenise(text)))


def test_edge_case_documents_across_many_tiles_match_reference(
    either_spark, monkeypatch
):
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", 100)
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 3)
    rng = random.Random(0)
    sources = ["hot"] * 4 + [None, "", "é", "z", "Z", "🎬", "\uffff"]
    docs = [
        (prose(seed, 150, lang), lang, rng.choice(sources))
        for seed, lang in enumerate(["en", "de", "en"] * 30)
    ]
    docs += [
        (text, rng.choice([None, "", "en"]), rng.choice(sources))
        for text in [*EDGE_CASE_TEXTS * 3, LONG_TEXT]
    ]
    docs += [docs[0]] * 3 + [
        (None, "en", "silent"),
        ("12", "en", "digits"),
        ("one", "alone", "only"),
    ]
    docs += [
        ("too rare", "wordless", "a"),
        (None, "wordless", "b"),
        ("", "wordless", "c"),
    ]
    assert run_audit(either_spark, docs, top_terms=40) == compute_reference_audit(
        docs, 40
    )


def test_empty_input_returns_no_rows(spark):
    assert run_audit(spark, []) == []


@pytest.mark.parametrize("count", [0, 9_223_372_035, 9_223_372_036, 10**15])
def test_smoothed_frequency_is_exact_for_counts_of_any_size(spark, count):
    df = create_small_df(
        spark, [(count, 3 * count + 1, 7)], "n BIGINT, total BIGINT, n_terms BIGINT"
    )
    assert df.selectExpr(divergence._smoothed_frequency("n", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 1) // (3 * count + 8)


def test_source_divergence_query_audits_all_documents(spark, medium_data):
    docs = pq.read_table(
        f"{medium_data}/documents.parquet", columns=["text", "lang", "source"]
    )
    expected = compute_reference_audit(zip(*docs.to_pydict().values()))
    assert (
        sort_rows(queries.source_divergence(spark, medium_data).collect()) == expected
    )
