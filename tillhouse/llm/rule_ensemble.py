"""Sparse rule ensembles (Friedman and Popescu 2008): paths of boosted trees, weighted by lasso logistic regression."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column, or row-wise on a dictionary of arrays."""
        return (
            features[self.feature] > self.threshold
            if self.is_above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: Sequence[tuple[Rule, float]]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a native Spark expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.03,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. The L1 strength is ``penalty`` divided by the square root of the row count.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if labels.all() or not labels.any():
        return RuleEnsemble(prior, [])
    candidate_rules = set(
        _generate_boosted_rules(
            features, labels, prior, n_trees, max_depth, np.random.default_rng(seed)
        )
    )
    # Deduplicate rules that split the rows identically, keeping one of the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(candidate_rules, key=lambda rule: (len(rule), rule)):
        matches = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    ).T
    intercept, *weights = lasso_logistic(
        design, labels, penalty / np.sqrt(len(labels))
    ).tolist()
    selected_rules = [
        (rule, weight) for rule, weight in zip(rules, weights, strict=True) if weight
    ]
    return RuleEnsemble(
        intercept, sorted(selected_rules, key=lambda entry: -abs(entry[1]))
    )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, strength: float
) -> np.ndarray:
    """Minimise mean log loss plus ``strength`` times the L1 norm of the weights; column 0 is the unpenalised intercept.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani 2010), with backtracking line
    search. Rows with the same boolean features and label are collapsed into one weighted sample.
    """
    packed = np.packbits(np.column_stack([design, labels.astype(bool)]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design, labels, sample_weights = (
        design[unique_indices].astype(float),
        labels[unique_indices],
        counts / len(labels),
    )
    penalties = np.append(0, np.full(design.shape[1] - 1, strength))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(30):
        predicted = _sigmoid(design @ weights)
        hessian = design.T @ (
            design
            * (sample_weights * np.maximum(predicted * (1 - predicted), 1e-6))[:, None]
        )
        new_weights = _run_coordinate_descent(
            weights,
            design.T @ (sample_weights * (predicted - labels)),
            hessian,
            penalties,
        )
        while (
            objective(new_weights) > objective(weights)
            and np.abs(new_weights - weights).max() >= _TOLERANCE
        ):
            new_weights = (new_weights + weights) / 2
        weights, max_change = new_weights, np.abs(new_weights - weights).max()
        if max_change < _TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(50):
        previous_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                max(rho - penalties[j], 0) + min(rho + penalties[j], 0)
            ) / hessian[j, j]
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE / 10:
            break
    return weights


def _generate_boosted_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield the path to every non-root node."""
    logits = np.full(len(labels), prior)
    for _ in range(n_trees):
        predicted = _sigmoid(logits)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        feature_names = rng.permutation(sorted(features))[
            : len(features) // 2 + 1
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), np.flatnonzero(rng.random(len(labels)) < 0.7))
        ]
        while nodes:
            path, rows = nodes.pop()
            if len(path) < max_depth and (
                split := _find_best_split(
                    {name: features[name][rows] for name in feature_names},
                    residuals[rows],
                )
            ):
                for condition in (split, split._replace(is_above=True)):
                    nodes.append(
                        (
                            _add_condition(path, condition),
                            rows[condition.holds(features)[rows]],
                        )
                    )
                    yield nodes[-1][0]
            elif path:
                logits += (
                    _evaluate_rule(path, features)
                    * _LEARNING_RATE
                    * residuals[rows].sum()
                    / (hessians[rows].sum() + 1)
                )


def _find_best_split(features: Features, residuals: np.ndarray) -> Condition | None:
    """Return the midpoint split that most reduces the squared error of the residuals, if any."""
    best_split = None
    best_gain = 1e-9
    n_rows = len(residuals)
    left_sizes = np.arange(_MIN_LEAF_ROWS, n_rows - _MIN_LEAF_ROWS + 1)
    if not len(left_sizes):
        return None
    for name, column in features.items():
        order = np.argsort(column, kind="stable")
        lower = column[order[left_sizes - 1]]
        upper = column[order[left_sizes]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[left_sizes - 1]
        gains = np.where(
            lower < upper,
            left_sums**2 * n_rows / (left_sizes * (n_rows - left_sizes)),
            0,
        )
        if gains[index := gains.argmax()] > best_gain:
            best_split = Condition(name, False, float(lower[index] + upper[index]) / 2)
            best_gain = gains[index]
    return best_split


def _add_condition(path: Rule, condition: Condition) -> Rule:
    """Return ``path`` with ``condition`` added, replacing any looser bound with the same feature and direction."""
    return tuple(
        sorted([*(other for other in path if other[:2] != condition[:2]), condition])
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
