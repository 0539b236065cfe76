"""Two-way fixed-effects least squares over the rows and columns of a sparse table.

The effects stay distributed with the table's cells, regardless of the number of rows and columns.
Each iteration collects only a few scalar aggregates to the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from wardbook.workspace import measured

MAX_ITERATIONS = 1_000


def within(partition_col: str, value: Column | str) -> Column:
    """Sum ``value`` over a window partitioned by ``partition_col``."""
    return F.sum(value).over(Window.partitionBy(partition_col))


def fit_column_effects(
    cells: DataFrame, row_key: str, column_key: str, ridge: float, tolerance: float
) -> DataFrame:
    """Fit row and column effects to ``total / weight`` and add each cell's column ``effect``.

    Squared errors are weighted by ``weight``, and ``ridge`` is the L2 penalty on the effects. Row
    effects have a closed form given the column effects, so the conjugate gradient method solves
    only for the column effects, to a relative ``tolerance``.
    """
    weight, direction, matvec, residual = map(
        col, ("weight", "direction", "image", "residual")
    )

    def partial_out_rows(value: Column) -> Column:
        explained = weight * within(row_key, value) / (within(row_key, weight) + ridge)
        return within(column_key, value - explained)

    def sum_over_columns(value: Column) -> Column:
        return zeroifnull(F.sum(value / col("column_cells")))

    initial_cols = {
        "residual": partial_out_rows(col("total")),
        "diagonal": within(column_key, weight) + ridge,
        "column_cells": within(column_key, lit(1)),
        **dict.fromkeys(["effect", "direction"], lit(0.0)),
    }
    state = cells.withColumns(initial_cols)
    beta = 0.0
    error_threshold = None
    for _ in range(MAX_ITERATIONS):
        state, sums = measured(
            state.withColumn(
                "direction", residual / col("diagonal") + beta * direction
            ).withColumn(
                "image", partial_out_rows(weight * direction) + ridge * direction
            ),
            error=sum_over_columns(residual * residual / col("diagonal")),
            mixed=sum_over_columns(residual * matvec / col("diagonal")),
            squared=sum_over_columns(matvec * matvec / col("diagonal")),
            curvature=sum_over_columns(direction * matvec),
        )
        error = sums["error"]
        alpha = error / sums["curvature"] if sums["curvature"] > 0 else 0.0
        state = state.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        error_threshold = error_threshold or error * tolerance**2
        if not alpha or error <= error_threshold:
            return state.select(*cells.columns, "effect")
        beta = max(
            0.0, 1 - (2 * alpha * sums["mixed"] - alpha**2 * sums["squared"]) / error
        )
    raise ArithmeticError("the effects did not converge")
