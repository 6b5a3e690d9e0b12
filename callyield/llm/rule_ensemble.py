"""A sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
comparisons. Lasso logistic regression then fits their weights, shrinking most to zero. The
remaining rules compile to a single column expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

from callyield.llm.logistic import fit_logistic, sigmoid

_TREES, _DEPTH, _LEARNING_RATE = 30, 3, 0.3
_MAX_SPLIT_CANDIDATES = 48
_MIN_NODE_SIZE = 2

Statistics = Mapping[str, np.ndarray]


class Comparison(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Comparison, ...]


def evaluate_rule(rule: Rule, statistics: Statistics | Column) -> np.ndarray | Column:
    """Return whether `rule` matches each row of a mapping of arrays or a struct column."""
    conditions = (
        (operator.gt if above else operator.le)(statistics[name], threshold)
        for name, above, threshold in rule
    )
    return reduce(operator.and_, conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as an expression over the `statistics` struct."""
        terms = (
            evaluate_rule(rule, statistics).cast("double") * w
            for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


class _Booster:
    """Gradient boosting on binned statistics. Each tree fits the residuals of the earlier trees."""

    def __init__(self, statistics: Statistics, labels: np.ndarray, log_odds: float):
        self._labels = labels
        self._logits = np.full(len(labels), log_odds)
        grid = np.linspace(0, 1, _MAX_SPLIT_CANDIDATES)
        # Quantile thresholds cover dense ranges; evenly spaced ones cover the gaps between them.
        self._cuts = {
            name: np.union1d(
                np.quantile(values, grid), values.min() + grid * np.ptp(values)
            )
            for name, values in statistics.items()
        }
        self._bins = {
            name: self._cuts[name].searchsorted(statistics[name]) for name in statistics
        }

    def _best_cut(
        self, rows: np.ndarray, residuals: np.ndarray, name: str
    ) -> tuple[float, str, int]:
        bins = self._bins[name][rows]
        n_splits = len(self._cuts[name])
        n_left = np.bincount(bins, None, n_splits).cumsum()
        centered_sums = np.bincount(
            bins, residuals - residuals.mean(), n_splits
        ).cumsum()
        n_right = len(rows) - n_left
        is_valid = np.minimum(n_left, n_right) >= _MIN_NODE_SIZE
        gains = (
            is_valid * centered_sums**2 * len(rows) / np.maximum(n_left * n_right, 1)
        )
        best_indices = np.flatnonzero(gains == gains.max())
        return gains.max(), name, best_indices[len(best_indices) // 2]

    def grow(
        self, rows: np.ndarray, features: list[str], path: Rule = ()
    ) -> Iterator[Rule]:
        """Fit a tree to `rows`, splitting on `features`, and yield the path to each node."""
        probabilities = sigmoid(self._logits[rows])
        residuals = self._labels[rows] - probabilities
        splits = (
            self._best_cut(rows, residuals, name)
            for name in features
            if len(path) < _DEPTH
        )
        gain, name, split_bin = max(splits, default=(0, "", 0))
        if gain < 1e-6:
            hessian = probabilities @ (1 - probabilities) + 1
            self._logits[rows] += _LEARNING_RATE * residuals.sum() / hessian
            return
        for above in (False, True):
            child = (*path, Comparison(name, above, float(self._cuts[name][split_bin])))
            yield child
            yield from self.grow(
                rows[(self._bins[name][rows] > split_bin) == above], features, child
            )


def fit_rule_ensemble(
    statistics: Statistics, labels: np.ndarray, lasso: float
) -> RuleEnsemble:
    """Fit to binary labels. If either class is missing, the model predicts the smoothed prior."""
    n_positive = int(labels.sum())
    log_odds = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return RuleEnsemble(log_odds, {})

    booster = _Booster(statistics, labels, log_odds)
    rng = np.random.default_rng(0)
    candidate_rules = []
    for _ in range(_TREES):
        features = rng.permutation(list(statistics))[: (len(statistics) + 1) // 2]
        candidate_rules += booster.grow(np.arange(len(labels)), features.tolist())
    if not candidate_rules:
        return RuleEnsemble(log_odds, {})

    # Deduplicate rules that match the same rows, keeping the shortest.
    longest_first = sorted(candidate_rules, key=len, reverse=True)
    rules = list(
        {
            evaluate_rule(rule, statistics).tobytes(): rule for rule in longest_first
        }.values()
    )
    matrix = np.column_stack([evaluate_rule(rule, statistics) for rule in rules])
    _, first_indices, group_ids, counts = np.unique(
        np.packbits(matrix, axis=1), True, True, return_counts=True, axis=0
    )
    positive_rates = np.bincount(group_ids, labels) / counts
    intercept, weights = fit_logistic(
        matrix[first_indices].astype(float), positive_rates, counts, lasso=lasso
    )
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )
