"""Raking weights that correct ratings for non-response bias.

A cell's weight is the product of a year factor and a bed type factor. Given the bed type factors,
the year factors follow from a single window over the cells. Newton's method solves for the bed type
factors in a few iterations, where iterative proportional fitting can need thousands. Both factors
stay distributed with their cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, zeroifnull

from wardbook.functions.dates import year_of
from wardbook.models.two_way import fit_column_effects, within
from wardbook.operators.spellings import merge_spellings
from wardbook.workspace import measured

MARGIN_TOLERANCE = 1e-11
STEP_TOLERANCE = 0.02
MAX_ITERATIONS = 100

# Scaling all bed factors equally changes no weight, so the system is singular without a ridge term.
RIDGE = 1e-9


def feedback_raking_weights(stays: DataFrame) -> DataFrame:
    """Compute weights so that rated stays match the year and bed type margins of all stays.

    Returns one row per admission year and bed type that has a rating. Other cells are excluded.
    """
    year, bed = "Years", "bed_occupancy"
    counts = stays.groupBy(bed, year_of("admit_date").alias(year)).agg(
        count("*").alias("patients"), count("feedback").alias("rated")
    )
    patients = col("patients")
    rated = col("rated")
    weight = col("weight")
    cells = merge_spellings(counts, bed, year).filter(rated > 0)

    # While iterating, the weight column holds the total weight of the cell's rated stays.
    cells = cells.withColumn(
        "weight", rated * (within(bed, patients) / within(bed, rated))
    )
    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumn(
            "weight", weight * within(year, patients) / within(year, weight)
        )
        cells, metrics = measured(
            cells.withColumn("miss", within(bed, patients) / within(bed, weight) - 1),
            miss=zeroifnull(F.max(F.abs("miss"))),
        )
        if metrics["miss"] <= MARGIN_TOLERANCE:
            return cells.select(
                year, bed, patients, rated, (weight / rated).alias("weight")
            )
        residuals = cells.withColumn("total", patients - weight)
        steps = fit_column_effects(residuals, year, bed, RIDGE, STEP_TOLERANCE)
        damping = steps.agg(greatest(F.max(F.abs("effect")), lit(1.0))).first()[0]
        cells = steps.withColumn("weight", weight * exp(col("effect") / damping)).drop(
            "effect"
        )
    raise ArithmeticError("the raking weights did not converge")
