"""Save/load round-trip tests for fitted models."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.language import LanguageModel
from halfstar.llm.quality_classifier import RuleEnsemble
from halfstar.llm.quality_rules import QualityRules
from halfstar.llm.statistics import FEATURES, compute_statistics
from tests.llm.made_up import junk, prose


@pytest.fixture(params=[0, 40])
def examples(request):
    texts = [
        make_text(seed, 50)
        for make_text in (prose, junk)
        for seed in range(request.param)
    ]
    statistics = compute_statistics(pa.array(texts, pa.string()))
    return np.column_stack([statistics[name] for name in FEATURES]), np.repeat(
        [1.0, 0.0], request.param
    )


def test_quality_models_round_trip(spark, tmp_path, examples):
    rules = replace(QualityRules.fit(*examples), min_words=7)
    ensemble = RuleEnsemble.fit(*examples)
    rules.save(spark, f"{tmp_path}/rules.json")
    ensemble.save(spark, f"{tmp_path}/ensemble.json")
    loaded = QualityRules.load(spark, f"{tmp_path}/rules.json")
    assert replace(loaded, forest=None) == replace(rules, forest=None)
    np.testing.assert_array_equal(
        loaded.forest.margin(examples[0]), rules.forest.margin(examples[0])
    )
    assert RuleEnsemble.load(spark, f"{tmp_path}/ensemble.json") == ensemble


def test_save_rejects_existing_file_and_load_rejects_incompatible_model(
    spark, tmp_path
):
    model_path = tmp_path / "model.json"
    RuleEnsemble(0.0, ()).save(spark, str(model_path))
    with pytest.raises(FileExistsError):
        RuleEnsemble(1.0, ()).save(spark, str(model_path))
    with pytest.raises(ValueError, match="No QualityRules"):
        QualityRules.load(spark, str(model_path))
    (tmp_path / "older.json").write_text(
        model_path.read_text().replace("digit_share", "vowel_share")
    )
    with pytest.raises(ValueError, match="other features"):
        RuleEnsemble.load(spark, f"{tmp_path}/older.json")


@pytest.mark.parametrize("languages", [[], ["z", "x", "y"]])
def test_language_model_round_trips(spark, tmp_path, languages):
    rng = np.random.default_rng(1)
    pieces = [b"b", b"\xff", b"a", b"ab"]
    model = LanguageModel(
        languages,
        -rng.random(len(languages)),
        pieces,
        -rng.random((4, len(languages)), "f4"),
    )
    model.save(spark, str(tmp_path))
    np.testing.assert_equal(vars(LanguageModel.load(spark, str(tmp_path))), vars(model))
