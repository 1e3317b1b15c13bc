"""Tests for document statistics, boosted trees, the quality rules and the rule ensemble."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.quality_classifier import RuleEnsemble, lasso_logistic
from halfstar.llm.quality_rules import MONOTONIC_CONSTRAINTS, QualityRules
from halfstar.llm.statistics import (
    COUNTS,
    FEATURES,
    compute_statistics,
    text_statistics,
    training_sample,
)
from halfstar.llm.trees import BoostingConfig, sigmoid
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import make_edge_case_rows, documents, sort_rows, junk, prose
from tests.support import get_physical_plan

HIGH_QUALITY_TEXTS = [prose(seed, 30 + seed) for seed in range(200)]
LOW_QUALITY_TEXTS = [junk(seed, 30 + seed) for seed in range(90)]


def compute_reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_features(texts):
    statistics = compute_statistics(pa.array(texts, pa.string()))
    return np.column_stack([statistics[name] for name in FEATURES])


@pytest.fixture(scope="module")
def examples():
    return extract_features(
        HIGH_QUALITY_TEXTS[::2] + LOW_QUALITY_TEXTS[::2]
    ), np.repeat(
        [1.0, 0.0], [len(HIGH_QUALITY_TEXTS) // 2, len(LOW_QUALITY_TEXTS) // 2]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "é ", "a\n", "#", "\r", " \n"]),
            max_size=60,
        ),
        max_size=5,
    )
)
def test_batch_counts_match_per_text_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = compute_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name] for name in COUNTS))) == [
        compute_reference_counts(text) for text in texts
    ]


def test_statistics_handle_edge_case_and_long_texts(spark):
    rows = make_edge_case_rows([HIGH_QUALITY_TEXTS[0] * 3, LOW_QUALITY_TEXTS[0]])
    actual = (
        documents(spark, rows)
        .select("doc_id", text_statistics("text").alias("of"))
        .collect()
    )
    counts = [(doc_id, *stats[: len(COUNTS)]) for doc_id, stats in actual]
    assert sort_rows(counts) == sort_rows(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert np.isfinite([stats for _, stats in actual]).all()


def test_forest_margin_matches_per_tree_traversal():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 3))
    forest = BoostingConfig(n_trees=12).fit(
        x, (x[:, 0] * x[:, 1] + x[:, 2] > 0).astype(float)
    )

    def traverse(node, row):
        while forest.left[node] != node:
            node = (
                forest.left
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right
            )[node]
        return forest.value[node]

    np.testing.assert_allclose(
        forest.margin(x),
        [forest.base + sum(traverse(n, row) for n in forest.roots) for row in x],
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(2)
    x = rng.uniform(-2, 2, size=(3000, 3))
    labels = (
        rng.random(3000)
        < sigmoid(direction * x[:, 0] + 2 * np.sin(4 * x[:, 0]) * x[:, 1])
    ).astype(float)

    def compute_slopes(forest):
        margins = [
            forest.margin(np.column_stack([np.full(99, value), x[:99, 1:]]))
            for value in np.linspace(-2, 2, 60)
        ]
        return direction * np.diff(margins, axis=0)

    constrained = compute_slopes(BoostingConfig().fit(x, labels, [direction, 0, 0]))
    assert constrained.min() > -1e-12 < 0.05 < constrained.max()
    assert compute_slopes(BoostingConfig().fit(x, labels)).min() < -0.05


def test_quality_rules_are_monotonic_in_constrained_features(examples):
    forest = QualityRules.fit(*examples).forest
    for name, direction in MONOTONIC_CONSTRAINTS.items():
        perturbed = examples[0] + 0.2 * (np.array(FEATURES) == name)
        assert (
            direction * (forest.margin(perturbed) - forest.margin(examples[0])) > -1e-12
        ).all()
    with pytest.raises(ValueError, match="colour"):
        QualityRules.fit(*examples, monotonic={"colour": 1})


def test_base_rule_thresholds_at_boundary_values(spark):
    def make_text(n_repeated, n_unique):
        block = [f"r{n}" for n in range(n_repeated)]
        return " ".join([*block, *(f"s{n}" for n in range(n_unique)), *block])

    texts = [
        make_text(0, 19),
        make_text(0, 20),
        make_text(15, 70),
        make_text(15, 69),
        None,
    ]
    untrained = QualityRules.fit(np.zeros((0, len(FEATURES))), np.zeros(0))
    actual = (
        documents(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(untrained.verdict("text"))
        .collect()
    )
    assert [
        (result.base_failed, result.kept, result.score) for (result,) in actual
    ] == [(failed, not failed, 0.5) for failed in (True, False, False, True, True)]


@pytest.mark.parametrize("model", [QualityRules, RuleEnsemble])
def test_filter_preserves_unseen_high_quality_rows_and_drops_low_quality_rows(
    spark, examples, model
):
    good_rows = [
        *enumerate(HIGH_QUALITY_TEXTS[1::2]),
        (None, HIGH_QUALITY_TEXTS[1]),
        (0, HIGH_QUALITY_TEXTS[1]),
    ]
    bad_rows = [(-1, text) for text in LOW_QUALITY_TEXTS[1::2]]
    fitted = model.fit(*examples)
    filtered_df = fitted.filter(documents(spark, good_rows + bad_rows))
    assert filtered_df.columns == documents(spark, good_rows).columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        documents(spark, good_rows).collect()
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert fitted.filter(documents(spark, [])).count() == 0


def test_lasso_weights_satisfy_kkt_conditions():
    rng = np.random.default_rng(3)
    design = rng.random((4000, 12)) < np.linspace(0.05, 0.6, 12)
    labels = (
        rng.random(4000) < sigmoid(design[:, :3] @ [3.0, -2.0, 1.5] - 0.5)
    ).astype(float)
    intercept, weights = lasso_logistic(design, labels, penalty=0.01)
    residuals = labels - sigmoid(design @ weights + intercept)
    gradient = residuals @ design / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    np.testing.assert_allclose(
        [residuals.mean(), *gradient[:3]], [0, *0.01 * np.sign(weights[:3])], atol=1e-5
    )
    assert np.abs(gradient[3:]).max() <= 0.01


def test_compiled_rule_scores_match_python_evaluation(spark, examples):
    model = RuleEnsemble.fit(*examples)
    assert 0 < len(model.rules) < 20
    assert " if " in str(model.rules[0])
    rows = make_edge_case_rows(HIGH_QUALITY_TEXTS[:5] + LOW_QUALITY_TEXTS[:6])
    stats_df = documents(spark, rows).select(text_statistics("text").alias("of"))
    for stats, score in stats_df.select("of", model.score(F.col("of"))).collect():
        matched = [
            all(low < stats[FEATURES[i]] <= high for i, low, high in rule.conditions)
            for rule in model.rules
        ]
        assert score == pytest.approx(
            sigmoid(model.intercept + np.dot(matched, [r.weight for r in model.rules]))
        )


@pytest.mark.parametrize(("n_good", "score"), [(0, 0.5), (98, 0.99)])
def test_empty_or_single_class_sample_gives_constant_score(n_good, score):
    model = RuleEnsemble.fit(
        extract_features(HIGH_QUALITY_TEXTS[:n_good]), np.ones(n_good)
    )
    assert (model.rules, sigmoid(model.intercept)) == ((), pytest.approx(score))


def test_training_sample_is_bounded_deterministic_and_excludes_invalid_rows(
    either_spark,
):
    docs_df = documents(
        either_spark,
        [
            *enumerate(HIGH_QUALITY_TEXTS[:30]),
            (0, HIGH_QUALITY_TEXTS[0]),
            (30, None),
            (None, HIGH_QUALITY_TEXTS[40]),
        ],
    )
    label_rows = [
        *((n, 1) for n in range(3, 31)),
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 0),
    ]
    labels_df = create_small_df(either_spark, label_rows, "doc_id BIGINT, quality INT")
    features, labels = training_sample(docs_df, labels_df)
    assert sorted(zip(features[:, 0], labels)) == [
        (0, 1),
        (30, 0),
        *((30 + n, 1) for n in range(3, 30)),
    ]
    samples = [
        training_sample(df, labels_df, max_rows=7)[0]
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert len(samples[0]) == 7
    np.testing.assert_array_equal(*samples)
