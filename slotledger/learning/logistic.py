"""Ridge logistic regression on a few numeric features and one high-cardinality categorical.

Newton's method takes about five scans of the data, and fits rare levels as accurately as common
ones. A level's weight interacts only with the numeric features, so it is eliminated row by row
(Schur complement): Spark holds one row per level, and only the small numeric system is solved.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from slotledger.operators.frames import materialize
from slotledger.operators.joins import lookup

INTERCEPT = "intercept"

_MAX_SCANS = 100

# Round below double precision so that results don't depend on the summation order across tasks.
_DECIMALS = 10


class LogisticFit(NamedTuple):
    """Fitted intercept and numeric ``coefficients``, plus one ``coefficient`` per ``level``."""

    coefficients: dict[str, float]
    levels: DataFrame


def fit_logistic(
    training_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    category: str,
    penalty: float = 1.0,
    intercept_penalty: float = 0.0,
    tolerance: float = 1e-10,
    intercept: float = 0.0,
) -> LogisticFit:
    """Maximise the log-likelihood minus ``penalty`` / 2 times the sum of squared coefficients.

    Args:
        training_df: training data that is cheap to scan repeatedly, such as a stored table.
        label_col: a non-null boolean column.
        numeric_cols: non-null numeric or boolean columns, used without scaling.
        category: a string column; each non-null level gets an indicator term.
        intercept_penalty: must be positive unless both classes are guaranteed to occur.
        tolerance: the approximate distance allowed between the coefficients and the optimum.
        intercept: the initial intercept; starting from the overall log-odds saves a scan.
    """
    features = [lit(1), *map(col, numeric_cols)]
    design = training_df.select(
        col(label_col).cast("double").alias("y"),
        col(category).alias("level"),
        *[feature.cast("double").alias(f"x{i}") for i, feature in enumerate(features)],
    )
    penalties = np.array([intercept_penalty] + [penalty] * len(numeric_cols))
    accepted = np.array([intercept] + [0.0] * len(numeric_cols))
    step = 0 * accepted
    step_size = 1.0
    best_objective = -np.inf
    levels = None
    for _ in range(_MAX_SCANS):
        trial = accepted + step_size * step
        sums = _aggregate_by_level(design, trial, levels, penalty)
        observation = Observation()
        sums = materialize(
            sums.observe(observation, *_build_reduced_newton_system(len(features)))
        )
        system = Row(**observation.get)
        objective = system.objective - penalties @ trial**2 / 2
        if objective < best_objective and not np.isclose(
            objective, best_objective, rtol=1e-10
        ):
            step_size /= 2
        else:
            accepted = trial
            accepted_sums = sums
            best_objective = objective
            step_size = 1.0
            hessian = np.zeros((len(features),) * 2)
            upper = np.triu_indices(len(features))
            hessian[upper] = hessian.T[upper] = system.curvature
            step = np.linalg.solve(
                hessian + np.diag(penalties), system.slope - penalties * trial
            )
        levels = _update_level_weights(accepted_sums, step, step_size)
        # Convergence is quadratic near the optimum: the remaining error is about the step squared.
        if step_size == 1 and np.square([*step, system.level_step]).max() < tolerance:
            fitted = np.round(accepted + step, _DECIMALS).tolist()
            return LogisticFit(
                dict(zip((INTERCEPT, *numeric_cols), fitted, strict=True)),
                levels.select(
                    "level", F.round("weight", _DECIMALS).alias("coefficient")
                ),
            )
    raise RuntimeError(f"the regression did not settle within {_MAX_SCANS} scans")


def _aggregate_by_level(
    design: DataFrame,
    coefficients: np.ndarray,
    levels: DataFrame | None,
    penalty: float,
) -> DataFrame:
    """Sum each level's contribution to the objective and the numeric gradient and Hessian.

    Within a level, its indicator equals the intercept column. The first entries therefore also
    provide the gradient (``slope``) and inverse curvature (``give``) for the level's ``weight``.
    """
    num_terms = len(coefficients)
    shared = expr(_array_sql(f"{value!r}D" for value in coefficients.tolist()))
    if levels is None:
        df = design.withColumns({"weight": lit(0.0), "shared": shared})
    else:
        # Joining the coefficients keeps them out of the generated code, so iterations can reuse it.
        weights = levels.withColumn("shared", shared)
        df = lookup(
            design,
            weights,
            ["level"],
            "inner",
            spread_by=design.columns,
            null_safe=True,
        )
    log_odds = " + ".join(f"shared[{i}] * x{i}" for i in range(num_terms))
    gradient = _array_sql(f"sum((y - p) * x{i})" for i in range(num_terms))
    hessian = _array_sql(
        f"sum(spread * x{i} * x{j})" for i, j in _upper_triangle_indices(num_terms)
    )
    return (
        df.selectExpr("*", f"weight + {log_odds} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr("*", "p * (1 - p) AS spread")
        .groupBy("level", "weight")
        .agg(
            expr("sum(y * z - greatest(z, 0) + ln(greatest(p, 1 - p)))").alias(
                "likelihood"
            ),
            expr(gradient).alias("residuals"),
            expr(hessian).alias("products"),
        )
        .selectExpr(
            "*",
            f"likelihood - {penalty!r}D * weight * weight / 2 AS objective",
            f"residuals[0] - {penalty!r}D * weight AS slope",
            f"if(level IS NULL, 0, 1 / (products[0] + {penalty!r}D)) AS give",
        )
    )


def _build_reduced_newton_system(num_terms: int) -> list[Column]:
    """Build the aggregates for the Newton system with the level weights eliminated."""
    gradient = _array_sql(
        _sum_sql(f"residuals[{i}] - products[{i}] * slope * give")
        for i in range(num_terms)
    )
    hessian = _array_sql(
        _sum_sql(f"products[{index}] - products[{i}] * products[{j}] * give")
        for index, (i, j) in enumerate(_upper_triangle_indices(num_terms))
    )
    return [
        expr(_sum_sql("objective")).alias("objective"),
        expr(gradient).alias("slope"),
        expr(hessian).alias("curvature"),
        expr("coalesce(max(abs(slope * give)), 0)").alias("level_step"),
    ]


def _update_level_weights(
    sums: DataFrame, step: np.ndarray, step_size: float
) -> DataFrame:
    cross_term = " + ".join(
        f"products[{i}] * {delta!r}D" for i, delta in enumerate(step.tolist())
    )
    updated_weight = f"weight + {step_size!r}D * give * (slope - ({cross_term}))"
    return sums.selectExpr("level", f"{updated_weight} AS weight")


def _upper_triangle_indices(size: int) -> Iterable[tuple[int, int]]:
    return combinations_with_replacement(range(size), 2)


def _sum_sql(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)"


def _array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"
