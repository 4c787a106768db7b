"""Distributed solver for sparse linear systems with one unknown per DataFrame row.

Uses the preconditioned conjugate gradient variant from Chronopoulos and Gear, "s-step iterative
methods for symmetric linear systems" (1989), which needs one matrix-vector product and one
aggregation per iteration. Only three scalars per iteration are sent to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from reeltally.operators.unions import union_all
from reeltally.session import materialize

MAX_ITERATIONS = 500


def conjugate_gradient(
    equations: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve ``diagonal * x + matvec(x) = target`` and add x as the ``solution`` column.

    Args:
        equations: One row per ``key``, with a positive ``diagonal`` and a ``target``.
        key: The column that identifies each unknown.
        matvec: Takes the equations with a ``value`` column and multiplies that vector by the
            matrix excluding ``diagonal``. Returns ``key`` and ``value`` rows, which are summed per
            key. The full matrix must be symmetric positive definite.
        tolerance: The maximum absolute residual allowed at convergence.
    """
    residual = col("residual")
    diagonal = col("diagonal")
    product = col("image")
    preconditioned = residual / diagonal
    zero_cols = dict.fromkeys(("solution", "direction", "direction_image"), lit(0.0))
    state = equations.withColumns({"residual": col("target"), **zero_cols})
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name != key
    ]
    metrics = {
        "size": F.sum(residual * preconditioned),
        "curvature": F.sum(product * preconditioned),
        "worst": F.max(F.abs(residual)),
    }
    alpha = prev_rho = None
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        state = materialize(
            union_all([state, matvec(state.withColumn("value", preconditioned))])
            .groupBy(key)
            .agg(
                *passthrough_aggs,
                (F.max(residual) + zeroifnull(F.sum("value"))).alias("image"),
            )
            .observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            ),
            "solver",
        )
        rho, curvature, max_residual = map(observation.get.get, metrics)
        if max_residual is None or max_residual <= tolerance:
            return state.select(*equations.columns, "solution")

        beta = rho / prev_rho if alpha else 0.0
        alpha = rho / (curvature - beta * rho / alpha if alpha else curvature)
        prev_rho = rho
        direction = preconditioned + beta * col("direction")
        direction_product = product + beta * col("direction_image")
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * direction,
                "residual": residual - alpha * direction_product,
                "direction": direction,
                "direction_image": direction_product,
            }
        )
    raise ArithmeticError(
        f"the equations are still off by {max_residual} after {MAX_ITERATIONS} steps"
    )
