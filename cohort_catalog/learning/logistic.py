"""L2-regularised logistic regression for a small number of features, using Newton's method.

Each iteration is one aggregation, and about five converge to machine precision. MLlib's
quasi-Newton solver needs ten times as many passes and is a few digits less precise.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohort_catalog.operators.frames import materialize_with_metrics
from cohort_catalog.operators.relational import count_per_key

MAX_ITERATIONS = 100
# Convergence is quadratic, so after a step this small the error is about its square.
CONVERGENCE_TOLERANCE = 1e-6


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit the model and return the probability of the boolean `label` as an expression over the unscaled `features`.

    Minimises mean log loss plus `penalty` times the sum of squared weights, excluding the intercept.
    Identical examples are aggregated first, so with low-cardinality features the cost per iteration
    does not depend on the row count.
    """
    grouped = count_per_key(examples, *features, col(label).cast("double").alias("y"))
    grouped, metrics = materialize_with_metrics(
        grouped, rate=F.expr("sum(n_rows * y) / sum(n_rows)")
    )
    if metrics["rate"] in (None, 0, 1):
        return lit(metrics["rate"]).cast("double")

    terms = ["1", *features]
    l2_penalties = np.array([0] + [penalty] * len(features))
    weights = np.array(
        [np.log(metrics["rate"] / (1 - metrics["rate"]))] + [0] * len(features)
    )
    best_loss, step = np.inf, np.zeros(len(terms))
    for _ in range(MAX_ITERATIONS):
        objective = _evaluate_objective(grouped, terms, weights + step, l2_penalties)
        if objective.loss <= best_loss:
            weights = weights + step
            best_loss = objective.loss
            step = -np.linalg.solve(objective.curvature, objective.gradient)
        else:
            step /= 2
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return F.expr(
                f"1 / (1 + exp(-({_build_margin_expr(terms, weights + step)})))"
            )
    raise ArithmeticError(f"the regression on {label} did not converge")


def _build_margin_expr(terms: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{term} * double('{float(weight)!r}')" for term, weight in zip(terms, weights)
    )


def _evaluate_objective(
    df: DataFrame, terms: Sequence[str], weights: np.ndarray, l2_penalties: np.ndarray
) -> _Objective:
    def build_weighted_sums(exprs: list[str]) -> str:
        return f"array({', '.join(f'sum(n_rows * {expr})' for expr in exprs)})"

    upper_indices = np.triu_indices(len(terms))
    scored = df.selectExpr(
        "*", f"{_build_margin_expr(terms, weights)} AS z"
    ).selectExpr("*", "1 / (1 + exp(-z)) AS p")
    n_rows, loss, gradient, hessian_entries = scored.selectExpr(
        "sum(n_rows)",
        "sum(n_rows * (greatest(z, 0) + log1p(exp(-abs(z))) - y * z))",
        build_weighted_sums([f"(p - y) * {term}" for term in terms]),
        build_weighted_sums(
            [
                f"p * (1 - p) * {terms[row]} * {terms[column]}"
                for row, column in zip(*upper_indices)
            ]
        ),
    ).first()
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
    return _Objective(
        loss / n_rows + l2_penalties @ weights**2,
        np.array(gradient) / n_rows + 2 * l2_penalties * weights,
        hessian / n_rows + np.diag(2 * l2_penalties),
    )
