"""Quality rules: two fixed thresholds, then monotonic boosted trees over document layout statistics."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.llm.batches import map_texts, to_struct_array
from halfstar.llm.model_files import read_model_fields, write_model
from halfstar.llm.rows import filter_by_result
from halfstar.llm.statistics import (
    LAYOUT_FEATURES,
    LAYOUT_FIELDS,
    STATISTICS_CHUNK_BYTES,
    compute_statistics,
)
from halfstar.llm.trees import BoostingConfig, Forest, sigmoid

# All else being equal, the score is non-decreasing (1) or non-increasing (-1) in these features.
MONOTONIC_CONSTRAINTS = {
    "symbol_share": -1,
    "punctuation_share": -1,
    "upper_share": -1,
    "digit_share": -1,
    "top_word_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 1,
}


@dataclass(frozen=True)
class QualityRules:
    """Keeps texts that pass the length and repetition thresholds and get at least `min_score` from the trees."""

    forest: Forest
    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Fit the trees to a `training_sample`. If it is empty, all scores are 0.5 and only the thresholds apply."""
        if unknown := set(monotonic) - set(LAYOUT_FEATURES):
            raise ValueError(f"No such features: {sorted(unknown)}")
        constraints = [monotonic.get(name, 0) for name in LAYOUT_FEATURES]
        return cls(boosting.fit(features[:, : len(constraints)], labels, constraints))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and thresholds to a new JSON file."""
        write_model(spark, self, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load rules written by `save`."""
        fields = read_model_fields(spark, cls, path)
        node_arrays = {
            name: np.array(values)
            for name, values in fields["forest"].items()
            if isinstance(values, list)
        }
        return cls(**fields | {"forest": Forest(**fields["forest"] | node_arrays)})

    def _judge(self, texts: pa.Array) -> pa.Array:
        statistics = compute_statistics(texts, with_spelling=False)
        n_words = statistics["n_words"]
        n_repeats = statistics["n_repeat_words"]
        failed = (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )
        scores = sigmoid(
            self.forest.margin(
                np.column_stack([statistics[name] for name in LAYOUT_FEATURES])
            )
        )
        return to_struct_array(
            **statistics,
            base_failed=failed,
            score=scores,
            kept=~failed & (scores >= self.min_score),
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the `LAYOUT_FIELDS`, `base_failed` (a fixed threshold is violated), `score` and `kept`.

        Each row is evaluated independently on its full text, so duplicates get the same result. A null
        or empty text has no words and fails. The thresholds and `min_score` are inclusive.
        """
        schema = f"{LAYOUT_FIELDS}, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"
        return map_texts(text, self._judge, schema, STATISTICS_CHUNK_BYTES)

    def filter(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that pass the rules, with all columns unchanged. Empty input gives no rows."""
        return filter_by_result(
            docs, self.verdict(text_column), lambda result: result["kept"]
        )
