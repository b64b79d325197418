"""A sparse, interpretable rule ensemble that Spark evaluates as a single column expression.

Fits shallow gradient-boosted trees and converts the path to each node into a rule. L1-regularized
logistic regression then weights the rules and drops most of them (Friedman and Popescu, "Predictive
Learning via Rule Ensembles", 2008).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.15
_ROW_SUBSAMPLE_RATE = 0.7
_FEATURE_SUBSAMPLE_RATE = 0.6
_MIN_SAMPLES_LEAF = 3
_LASSO_MAX_ITER = 600


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of feature names to arrays."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build a column expression for the positive-class probability of a feature struct."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = (
            f"{w:+.2f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. Use only the smoothed prior if either class is missing."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    if 0 < labels.sum() < len(labels):
        for rule in sorted(
            _boosted_paths(features, labels, prior, num_trees, max_depth), key=len
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = lasso_logistic(design_matrix, labels, penalty)
    selected = (
        index for index in np.argsort(-np.abs(weights), kind="stable") if weights[index]
    )
    return RuleEnsemble(
        intercept, {rules[index]: float(weights[index]) for index in selected}
    )


def lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit lasso logistic regression on Boolean features by greedy coordinate descent. Return the
    intercept and weights that minimize mean log loss plus ``penalty`` times the weights' L1 norm.
    """
    # Examples with identical features can differ only in their label, so aggregate them.
    packed = np.ascontiguousarray(np.packbits(design_matrix, axis=1))
    row_keys = packed.view(f"V{packed.shape[1]}").ravel()
    _, unique_indices, inverse = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    row_freq, positive_freq = (
        np.bincount(inverse, w) / len(labels) for w in (None, labels)
    )
    columns = np.vstack([np.ones(len(unique_indices)), design_matrix[unique_indices].T])
    penalties = np.append(0, np.full(design_matrix.shape[1], penalty))
    weights = np.zeros(len(columns))
    logits = np.zeros(len(unique_indices))
    for _ in range(_LASSO_MAX_ITER):
        probs = _sigmoid(logits)
        gradient = columns @ (row_freq * probs - positive_freq)
        hessian = columns @ (row_freq * probs * (1 - probs)) + 1e-9
        unpenalized = weights - gradient / hessian
        proposed = np.sign(unpenalized) * np.maximum(
            np.abs(unpenalized) - penalties / hessian, 0
        )
        steps = np.clip(proposed - weights, -1, 1)
        gains = penalties * (np.abs(weights) - np.abs(weights + steps))
        gains -= steps * (gradient + hessian * steps / 2)
        index = gains.argmax()
        if gains[index] < 1e-9:
            break
        weights[index] += steps[index]
        logits += steps[index] * columns[index]
    return float(weights[0]), weights[1:]


def _sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, since a chain of hundreds of additions overflows Spark's stack."""
    mid = len(terms) // 2
    return _sum(terms[:mid]) + _sum(terms[mid:]) if mid else terms[0]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _boosted_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the decision path to every non-root node."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    logits = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = _sigmoid(logits)
        residual = labels - probs
        hessian = probs * (1 - probs)
        in_sample = rng.random(len(labels)) < _ROW_SUBSAMPLE_RATE
        candidates = {
            name: rows
            for name, rows in sort_indices.items()
            if rng.random() < _FEATURE_SUBSAMPLE_RATE
        }
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            row_mask = in_node & in_sample
            split = len(path) < max_depth and _find_best_split(
                features, candidates, row_mask, residual, hessian
            )
            if not split:
                logits[in_node] += (
                    _LEARNING_RATE
                    * residual[row_mask].sum()
                    / (hessian[row_mask].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                # Drop earlier bounds with the same feature and direction; the new one is tighter.
                other_conditions = (
                    c
                    for c in path
                    if (c.feature, c.above) != (condition.feature, above)
                )
                yield tuple(sorted([*other_conditions, condition]))
                nodes.append(((*path, condition), in_node & condition.holds(features)))


def _find_best_split(
    features: Mapping[str, np.ndarray],
    sort_indices: Mapping[str, np.ndarray],
    row_mask: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[str, float] | None:
    """Return the best (feature, threshold) for ``row_mask``, or None if no split reduces loss."""
    best_gain, best_split = 1e-6, None
    for name, order in sort_indices.items():
        rows = order.compress(row_mask[order])
        values = features[name][rows]
        splits = np.flatnonzero(values[1:] > values[:-1])
        splits = splits[
            (splits >= _MIN_SAMPLES_LEAF - 1) & (splits < len(rows) - _MIN_SAMPLES_LEAF)
        ]
        if not len(splits):
            continue
        cum_residual = np.cumsum(residual[rows])
        cum_hessian = np.cumsum(hessian[rows])
        gains = (
            cum_residual[splits] ** 2 / (cum_hessian[splits] + 1)
            + (cum_residual[-1] - cum_residual[splits]) ** 2
            / (cum_hessian[-1] - cum_hessian[splits] + 1)
            - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
        )
        if gains.max() > best_gain:
            index = splits[gains.argmax()]
            best_gain = gains.max()
            best_split = (name, float(values[index] + values[index + 1]) / 2)
    return best_split
