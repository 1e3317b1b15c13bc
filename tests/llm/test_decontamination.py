import random
import re
from fractions import Fraction

import numpy as np
import pytest

from halfstar.llm import decontamination
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.decontamination import Benchmark
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import (
    LONG_TEXT,
    make_edge_case_rows,
    documents,
    sort_rows,
    prose,
)

PASSAGE = " ".join(f"w{n}" for n in range(30))


def make_items_df(spark, items):
    return create_small_df(spark, items, "item_id BIGINT, text STRING").selectExpr(
        "*", "1 AS window", "2 AS size"
    )


def tokenise(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def containment(window, span):
    size = min(len(window), 3)
    matches = [
        window[i : i + size] == span[i : i + size]
        for i in range(len(window) - size + 1)
    ]
    return Fraction(sum(matches), len(matches))


def brute_force_contamination(text, items, window_words=13, threshold=1):
    words = tokenise(text)
    hits = set()
    matched_ids = set()
    window_index = {}
    for item_id, item in items:
        size = min(len(item := tokenise(item)), window_words)
        for i in range(len(item) - size + 1 if size else 0):
            window_index.setdefault(size, {}).setdefault(item[i : i + size], set()).add(
                item_id
            )
    for size, windows in window_index.items():
        for i in range(len(words) - size + 1):
            span = words[i : i + size]
            for window in windows if threshold < 1 else windows.keys() & {span}:
                if containment(window, span) >= threshold:
                    hits.update(range(i, i + size))
                    matched_ids.update(windows[window])
    return (
        len(words),
        len(hits),
        sorted(hits),
        sorted(matched_ids - {None}),
        bool(hits) and 20 * len(hits) >= len(words),
    )


def assert_matches_reference(spark, rows, items, *settings):
    results = (
        Benchmark(make_items_df(spark, items), *settings)
        .find(documents(spark, rows))
        .collect()
    )
    actual = [
        (*row[:3], [i for span in row.spans for i in range(*span)], *row[4:])
        for row in results
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items, *settings))
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_edge_case_documents_and_items_match_reference(either_spark):
    words = PASSAGE.split()
    near_duplicate = "abcdefgh{}stuvwxyz and so on"
    items = [
        (10, PASSAGE),
        (9, PASSAGE.upper()),
        (9, "two words"),
        (3, "ONE"),
        (None, "same line same line same"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, near_duplicate.format(1)),
        (7, LONG_TEXT[-200:]),
        *[(8, "École ſ")] * 2,
    ]
    texts = [
        f"{prose(1, 9)} {PASSAGE}",
        "-".join(words[:12]),
        " ".join(words[12:24]),
        ", ".join(words[5:18] * 2),
    ]
    texts += [
        near_duplicate.format(1),
        near_duplicate.format(2),
        PASSAGE.replace("w15", "other"),
    ]
    assert_matches_reference(either_spark, make_edge_case_rows(texts), items)


@pytest.mark.parametrize(("window_words", "threshold"), [(5, 1), (2, 1), (8, 0.5)])
def test_candidate_filters_have_no_false_negatives(spark, window_words, threshold):
    rng = random.Random(window_words)
    items = [
        (n, " ".join(rng.choices("abcde", k=size)))
        for n, size in enumerate([2, 3, 4, 7, 9, 15, 15])
    ]
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(50)))) for n in range(120)
    ]
    assert_matches_reference(spark, rows + items, items, window_words, threshold)


def test_filter_drops_only_documents_at_least_five_percent_contaminated(either_spark):
    window = " ".join(PASSAGE.split()[:13])
    clean = [
        (1, f"{window} {prose(1, 248)}"),
        (2, None),
        (None, prose(2, 30)),
        *[(3, prose(3, 30))] * 2,
    ]
    contaminated = [
        (4, f"{window} {prose(1, 247)}"),
        (None, PASSAGE),
        *[(3, PASSAGE)] * 2,
    ]
    filtered_df = Benchmark(make_items_df(either_spark, [(1, PASSAGE)])).filter(
        documents(either_spark, clean + contaminated)
    )
    assert filtered_df.columns == documents(either_spark, clean).columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        documents(either_spark, clean).collect()
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, PASSAGE)]), ([(1, PASSAGE)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_matches_reference(spark, rows, items)


@pytest.mark.parametrize(("max_words", "most_others"), [(1 << 22, 5), (1 << 10, 2000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr("halfstar.llm.bloom.MAX_WORDS", max_words)
    hashes = spark.range(100_000).selectExpr("id", "xxhash64(id) AS hash")
    probes = hashes.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    candidates = BloomFilter(hashes.filter("id < 5000"), "hash").candidates(probes)
    assert candidates[:5000].tolist() == list(range(5000))
    assert len(candidates) <= 5000 + most_others


@pytest.mark.parametrize(
    ("window_words", "threshold"), [(13, 1), (13, 0.875), (24, 0.9375), (24, 0.875)]
)
def test_long_shingles_find_all_fuzzy_matches(spark, window_words, threshold):
    rng = random.Random(window_words)
    items = [
        (n, " ".join(rng.choices("abcdefgh", k=size)))
        for n, size in enumerate([5, 7, 8, 12, 13, 20, 24, 30])
    ]

    def perturb(text):
        return " ".join(
            "z" if rng.random() < 0.06 else word for word in f"y {text} y".split()
        )

    assert (
        decontamination._prefix_filter_params(window_words, Fraction(threshold))[1] > 3
    )
    assert_matches_reference(
        spark,
        [(n, perturb(rng.choice(items)[1])) for n in range(200)],
        items,
        window_words,
        threshold,
    )


def digits(draw):
    return " ".join(draw.choices("0123456789", k=60))


def sums(draw):
    return "Question: what is the sum of {} and {} when both are taken modulo {}? Answer with one number.".format(
        *draw.choices(range(30), k=3)
    )


@pytest.mark.parametrize(("make", "gain"), [(digits, 100), (sums, 1)])
def test_long_shingles_reduce_candidates_for_numeric_and_templated_text(
    spark_at_scale, monkeypatch, make, gain
):
    rng = random.Random(1)
    candidate_counts = []
    verify = decontamination._occurrences
    items = [(n, make(rng)) for n in range(500)]
    rows = [(n, make(rng)) for n in range(500)] + items[:3]

    def count_and_verify_once(candidates):
        candidate_counts.append(candidates.count())
        return verify(candidates if len(candidate_counts) == 1 else candidates.limit(0))

    monkeypatch.setattr(decontamination, "_occurrences", count_and_verify_once)
    assert_matches_reference(spark_at_scale, rows, items)
    monkeypatch.setattr(decontamination, "JOIN_SHINGLE_WORDS", ())
    Benchmark(make_items_df(spark_at_scale, items)).find(
        documents(spark_at_scale, rows)
    )
    assert gain * candidate_counts[0] < candidate_counts[1]
