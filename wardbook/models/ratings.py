"""Case-mix-adjusted ratings that are comparable across doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wardbook.functions.stays import rating_in_range
from wardbook.models.two_way import fit_column_effects
from wardbook.operators.spellings import merge_crossed_spellings
from wardbook.workspace import measured

RELATIVE_TOLERANCE = 1e-9


def doctor_rating_effects(stays: DataFrame, ridge: float = 10.0) -> DataFrame:
    """Return each doctor's mean rating, both raw and adjusted for diagnosis mix.

    A rating is modelled as the overall mean plus a doctor effect plus a diagnosis effect, fitted by
    least squares with a ``ridge`` penalty that shrinks effects with few ratings toward 0.
    """
    rating = when(rating_in_range(), col("feedback"))
    labels = ["doctor", "diagnosis"]
    weight = col("weight")
    sums = stays.groupBy(*labels).agg(
        count(rating).alias("weight"), F.sum(rating).alias("stars")
    )
    cells, metrics = measured(
        merge_crossed_spellings(sums, labels).dropna(),
        mean=F.sum("stars") / F.sum(weight),
    )
    global_mean = metrics["mean"] or 0.0

    centred = cells.withColumn("total", col("stars") - weight * global_mean)
    fitted = fit_column_effects(centred, *labels, ridge, RELATIVE_TOLERANCE)
    doctor_effect = F.sum(col("total") - weight * col("effect")) / (
        F.sum(weight) + ridge
    )
    return fitted.groupBy("doctor").agg(
        F.sum(weight).alias("ratings"),
        (F.sum("stars") / F.sum(weight)).alias("mean_rating"),
        (doctor_effect + global_mean).alias("adjusted_rating"),
    )
