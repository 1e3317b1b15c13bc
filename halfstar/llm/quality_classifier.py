"""Quality classifier: a sparse ensemble of interpretable rules, based on RuleFit (Friedman and Popescu, 2008).

The decision paths of boosted trees are the candidate rules. A lasso logistic regression selects a few
of them, which are compiled into one Spark expression over the document statistics.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.model_files import read_model_fields, write_model
from halfstar.llm.rows import filter_by_result
from halfstar.llm.statistics import FEATURES, text_statistics
from halfstar.llm.trees import BoostingConfig, Condition, prior_log_odds, sigmoid

RULE_BOOSTING_CONFIG = BoostingConfig(n_trees=40, depth=3, feature_share=0.6)
TOLERANCE = 1e-6


def _matches_conditions(
    conditions: tuple[Condition, ...], features: np.ndarray
) -> np.ndarray:
    return np.all(
        [
            (low < features[:, index]) & (features[:, index] <= high)
            for index, low, high in conditions
        ],
        0,
    )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimise mean log loss + `penalty` * sum of |weights|, for binary features.

    Duplicate rows are merged, then the problem is solved by accelerated proximal gradient descent with restarts.
    """
    if not design.size or labels.min() == labels.max():
        return prior_log_odds(labels), np.zeros(design.shape[1])
    _, unique_indices, group_ids = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    means = sample_weights @ design[unique_indices]
    # Standardised columns converge faster. The penalties are scaled to match, so the minimum is the same.
    scales = np.sqrt(np.maximum(means * (1 - means), 1 / len(labels)))
    scaled_design = np.column_stack(
        [np.ones(len(unique_indices)), (design[unique_indices] - means) / scales]
    )
    step_size = (
        4
        / np.linalg.eigvalsh(
            scaled_design.T @ (scaled_design * sample_weights[:, None])
        )[-1]
    )
    shrinkage = step_size * np.append(0, penalty / scales)
    coefs = lookahead = np.append(prior_log_odds(labels), np.zeros(design.shape[1]))
    momentum_steps = 0
    while True:
        updated = (
            lookahead
            - step_size
            * (sample_weights * sigmoid(scaled_design @ lookahead) - positive_weights)
            @ scaled_design
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(coefs - lookahead).max() < TOLERANCE * step_size:
            return float(coefs[0] - coefs[1:] / scales @ means), coefs[1:] / scales
        momentum_steps = (
            0 if (lookahead - coefs) @ (coefs - prev_coefs) > 0 else momentum_steps + 1
        )
        lookahead = coefs + momentum_steps / (momentum_steps + 3) * (coefs - prev_coefs)


@dataclass(frozen=True)
class Rule:
    """Adds `weight` to the log-odds of a text that meets all the `conditions`."""

    conditions: tuple[Condition, ...]
    weight: float

    def term(self, statistics: Column) -> Column:
        """Return the rule's contribution to the log-odds, given a `text_statistics` column."""
        matches = F.lit(True)
        for index, low, high in self.conditions:
            value = statistics[FEATURES[index]]
            matches = matches & (value > low) if math.isfinite(low) else matches
            matches = matches & (value <= high) if math.isfinite(high) else matches
        return matches.cast("double") * self.weight

    def __str__(self) -> str:
        clauses = (
            f"{FEATURES[index]} in ({low:.4g}, {high:.4g}]"
            for index, low, high in self.conditions
        )
        return f"{self.weight:+.3f} if {' and '.join(clauses)}"


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the `intercept` plus the weights of the matching `rules`."""

    intercept: float
    rules: tuple[Rule, ...]
    min_score: float = 0.3

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float = 1e-3,
        boosting: BoostingConfig = RULE_BOOSTING_CONFIG,
    ) -> Self:
        """Fit the ensemble to a `training_sample`. A higher `penalty` selects fewer rules.

        A single-class sample gives a constant score near that label, and an empty sample gives 0.5.
        """
        if penalty <= 0:
            raise ValueError("The penalty must be positive.")
        candidates = sorted(
            set(boosting.fit(features, labels).paths()),
            key=lambda path: (len(path), path),
        )
        # Deduplicate rules that split the sample identically, keeping the shortest.
        path_by_split = {}
        for path in candidates:
            matches = _matches_conditions(path, features)
            path_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), path)
        paths = list(path_by_split.values())
        design = (
            np.array([_matches_conditions(path, features) for path in paths], bool)
            .reshape(len(paths), len(labels))
            .T
        )
        intercept, weights = lasso_logistic(design, labels, penalty)
        rules = [
            Rule(path, float(weight))
            for path, weight in zip(paths, weights, strict=True)
            if weight
        ]
        return cls(intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a new JSON file. An unbounded end of a condition is written as `Infinity`."""
        write_model(spark, self, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an ensemble written by `save`."""
        fields = read_model_fields(spark, cls, path)
        rules = tuple(
            Rule(tuple(map(tuple, rule["conditions"])), rule["weight"])
            for rule in fields["rules"]
        )
        return cls(**fields | {"rules": rules})

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, using built-in expressions over a `text_statistics` column.

        The score is never null: null and empty texts are scored on their all-zero statistics.
        Long texts are not truncated, and duplicate rows get the same score.
        """
        margin = _balanced_sum(
            [F.lit(self.intercept), *(rule.term(statistics) for rule in self.rules)]
        )
        return 1 / (1 + F.exp(-margin))

    def filter(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that score at least `min_score`, with all columns unchanged. Empty input gives no rows."""
        return filter_by_result(
            docs,
            text_statistics(text_column),
            lambda stats: self.score(stats) >= self.min_score,
        )
