"""Sparse rule ensemble (RuleFit; Friedman and Popescu, 2008), fitted on a bounded matrix of labelled examples.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of comparisons. Lasso
logistic regression then selects a small subset. The model is interpretable and can be scored in plain SQL.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 25
_COORDINATE_DESCENT_SWEEPS = 40
_TOLERANCE = 1e-4


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a dict of feature arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a single column expression over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights, key=lambda rule: -abs(self.weights[rule]))
        lines = (
            f"{self.weights[rule]:+.2f} if {' and '.join(map(str, rule))}"
            for rule in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels.

    With no examples or only one class, the model has no rules and predicts the smoothed base rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = (
        _generate_candidate_rules(features, labels, prior, n_trees, depth)
        if 0 < labels.sum() < len(labels)
        else []
    )
    # Deduplicate rules that match the same examples, keeping the shortest, so the weight is not split among them.
    rules_by_mask = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(rules, key=len, reverse=True)
    }
    rules = sorted(rules_by_mask.values(), key=len)
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(
        design_matrix, labels, prior, penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _find_best_split(
    features: dict[str, np.ndarray],
    feature_names: Sequence[str],
    row_indices: np.ndarray,
    residuals: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce the residual variance of the given rows, if any."""
    best_split, best_gain = None, 1e-9
    n_left = np.arange(1, len(row_indices))
    for name in feature_names:
        order = row_indices[np.argsort(features[name][row_indices], kind="stable")]
        values = features[name][order]
        left_sums = np.cumsum(residuals[order] - residuals[row_indices].mean())[:-1]
        is_valid_split = (values[:-1] < values[1:]) & (
            np.minimum(n_left, n_left[::-1]) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid_split * left_sums**2 * len(row_indices) / (n_left * n_left[::-1])
        )
        if gains[split_idx := gains.argmax()] > best_gain:
            best_split = (name, float(values[split_idx : split_idx + 2].mean()))
            best_gain = gains[split_idx]
    return best_split


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
) -> list[Rule]:
    """Grow boosted trees with row and feature subsampling, and return the path to each node as a rule."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        path: Rule, row_indices: np.ndarray, probs: np.ndarray
    ) -> Iterator[Rule]:
        feature_names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        can_split = len(path) < depth and len(row_indices) >= 2 * _MIN_LEAF_ROWS
        if can_split and (
            split := _find_best_split(
                features, feature_names, row_indices, labels - probs
            )
        ):
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                yield (*path, condition)
                yield from grow_tree(
                    (*path, condition),
                    row_indices[condition.holds(features)[row_indices]],
                    probs,
                )
        elif path:
            leaf_value = (labels - probs)[row_indices].sum() / (
                (probs * (1 - probs))[row_indices].sum() + 1
            )
            log_odds[_evaluate_rule(path, features)] += _LEARNING_RATE * leaf_value

    rules = []
    for _ in range(n_trees):
        rules += grow_tree(
            (), np.flatnonzero(rng.random(len(labels)) < 0.7), _sigmoid(log_odds)
        )
    return rules


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit one weight per row of `design_matrix`, minimising mean log loss plus `penalty` times the L1 norm.

    Each Newton step is solved by coordinate descent over the active set: weights that are non-zero or whose
    gradient magnitude reaches the penalty. Row 0 is the intercept and is not penalised.
    """
    weights = np.zeros(len(design_matrix))
    penalties = np.full(len(design_matrix), penalty)
    weights[0], penalties[0] = prior, 0.0
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(weights[weights != 0] @ design_matrix[weights != 0])
        neg_gradient = np.array(
            [(labels - probs) @ rule_mask for rule_mask in design_matrix]
        ) / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) >= penalties))
        # The lower bound on the Hessian weights damps the step where probabilities are close to 0 or 1.
        scaled = design_matrix[active] * np.sqrt(
            np.maximum(probs * (1 - probs), 0.02) / len(labels), dtype=np.float32
        )
        hessian = (scaled @ scaled.T).astype(float)
        neg_gradient = neg_gradient[active]
        prev_weights = weights.copy()
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for i, rule_idx in enumerate(active.tolist()):
                unpenalised = neg_gradient[i] + hessian[i, i] * weights[rule_idx]
                soft_thresholded = max(unpenalised - penalties[rule_idx], 0.0) + min(
                    unpenalised + penalties[rule_idx], 0.0
                )
                if delta := soft_thresholded / hessian[i, i] - weights[rule_idx]:
                    weights[rule_idx] += delta
                    neg_gradient -= delta * hessian[i]
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
