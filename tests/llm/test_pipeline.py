"""Tests for the corpus pipeline stages on edge-case rows. All texts and labels are synthetic."""

import random
import re
import string

import pytest

import corpus_pipeline
from halfstar.llm import queries
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import LONG_TEXT, documents, sort_rows, junk, prose


def gibberish(seed):
    """Generate prose with a letter substitution applied, so only its spelling differs from clean text."""
    letters = "".join(random.Random(seed).sample("bcdfgjkmpqvwxz", 14))
    mapping = dict(zip("aeiouhnrstldgw", letters))
    mapping |= dict(
        zip(
            sorted({*string.ascii_lowercase} - mapping.keys()),
            sorted({*string.ascii_lowercase} - {*letters}),
        )
    )
    return re.sub("[a-z]", lambda match: mapping[match[0]], prose(seed, 120))


PASSAGE = prose(700, 40)
CLEAN = [
    (1001, prose(801, 120)),
    (1002, prose(802, 120)),
    (None, prose(803, 120)),
    (1002, prose(804, 120)),
]
DUPLICATES = [CLEAN[0], (1003, CLEAN[0][1]), (None, CLEAN[1][1])]
BLANK = [(1004, None), (1005, "")]
JUNK = (1006, junk(805, 120))
GIBBERISH = (1007, gibberish(806))
LEAKED = (1008, f"{prose(807, 80)} {PASSAGE}")
LONG = (1009, LONG_TEXT)
ROWS = [*CLEAN, *DUPLICATES, *BLANK, JUNK, GIBBERISH, LEAKED, LONG]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    generators = (lambda n: prose(n, 120), lambda n: junk(n, 120), gibberish)
    train_rows = [
        (generators[kind](seed), int(not kind))
        for seed in range(60)
        for kind in (0, 0, 0, 1, 2)
    ]
    train_rows += [(prose(seed, 30_000), 1) for seed in range(8)] + [("", 0)] * 40
    tables = {
        "documents": documents(
            spark, [*enumerate(text for text, _ in train_rows), *ROWS]
        ),
        "labels": create_small_df(
            spark,
            [*enumerate(label for _, label in train_rows)],
            "doc_id BIGINT, quality INT",
        ),
        "benchmark": create_small_df(
            spark, [(1, PASSAGE), (None, None)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [*BLANK, JUNK]),
        ("quality_classifier", [*BLANK, JUNK, GIBBERISH]),
        ("near_duplicates", [*DUPLICATES, BLANK[1]]),
        ("decontamination", [LEAKED]),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_columns(
    spark, folder, name, dropped
):
    expected = list(ROWS)
    for row in dropped:
        expected.remove(row)
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, ROWS), folder
    )
    assert filtered_df.columns == documents(spark, []).columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        documents(spark, expected).collect()
    )


def test_tokenisation_round_trips_every_row(spark, folder):
    encoded_df = corpus_pipeline.tokenise(spark, documents(spark, ROWS), folder)
    actual = encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trips").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, bool(text), True) for doc_id, text in ROWS
    )


def test_run_samples_training_data_once_and_cleans_up_intermediate_tables(
    spark, folder, tmp_path, monkeypatch
):
    calls = []
    original_sample = queries.training_sample
    monkeypatch.setattr(
        queries,
        "training_sample",
        lambda *tables: calls.append(1) or original_sample(*tables),
    )
    monkeypatch.setattr(
        "halfstar.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    result_df = corpus_pipeline.run(spark, folder).filter(
        "doc_id IS NULL OR doc_id > 1000"
    )
    assert sort_rows(result_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in [*CLEAN, LONG]
    )
    assert len(calls) == 1
    assert [
        table.name.split("-")[0] for table in (tmp_path / "halfstar").iterdir()
    ] == ["byte_bpe"]
