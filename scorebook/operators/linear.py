"""A solver for sparse linear systems whose matrix and vectors are DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize


def solve_conjugate_gradient(
    equations: DataFrame, edges: DataFrame, tolerance: float, max_steps: int = 1000
) -> DataFrame:
    """Solve ``diagonal * x - sum(weight * x of neighbor) = target`` for every node and return ``(node, x)``.

    ``equations`` is ``(node, diagonal, target)`` and ``edges`` is ``(node, neighbor, weight)``. The matrix must be
    symmetric and positive definite. This is the diagonally preconditioned form of Chronopoulos and Gear (1989),
    which needs one matrix-vector product and one global aggregation per iteration.
    """
    x = F.col("x")
    residual = F.col("residual")
    diagonal = F.col("diagonal")
    zero = F.lit(0.0)
    state = equations.withColumns(
        {
            "x": zero,
            "residual": F.col("target").cast("double"),
            "direction": zero,
            "direction_image": zero,
        }
    )
    prev_residual_dot = step_size = 0.0
    for step in range(max_steps):
        state = materialize(
            _with_matrix_vector_product(
                state.withColumn("guess", residual / diagonal), edges
            )
        )
        residual_dot, curvature, max_residual = state.agg(
            F.sum(residual * F.col("guess")),
            F.sum(F.col("image") * F.col("guess")),
            F.max(F.abs(residual)),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select("node", "x")

        beta = residual_dot / prev_residual_dot if step else 0.0
        step_size = residual_dot / (
            curvature - beta * residual_dot / step_size if step else curvature
        )
        prev_residual_dot = residual_dot
        direction = F.col("guess") + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "x": x + step_size * direction,
                "residual": residual - step_size * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        )
    raise ArithmeticError(
        f"The residual is still above {tolerance} after {max_steps} steps."
    )


def _with_matrix_vector_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``image`` to the product of the matrix and ``guess``, the preconditioned residual."""
    neighbor_sums = (
        lookup_join(
            edges, state.select(F.col("node").alias("neighbor"), "guess"), ["neighbor"]
        )
        .groupBy("node")
        .agg(F.sum(F.col("weight") * F.col("guess")).alias("pull"))
    )
    product = F.col("diagonal") * F.col("guess") - F.zeroifnull("pull")
    return (
        state.join(neighbor_sums, "node", "left")
        .withColumn("image", product)
        .drop("pull")
    )
