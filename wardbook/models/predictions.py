"""Per-stay predictions using MLlib's regularised linear models.

Categorical features are hashed into a fixed-size vector, so model size does not depend on the data
and null or unseen categories need no special handling. The ridge penalty limits overfitting on
rare categories.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expm1,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    try_divide,
    when,
    year,
)

from wardbook.functions.labels import label_key
from wardbook.functions.stays import rating_in_range, stay_days
from wardbook.schema import LABEL_COLUMNS
from wardbook.workspace import checkpointed

NUM_HASHED_FEATURES = 2**16

# Training should converge within the tolerance; reaching the iteration limit is an error.
TOLERANCE = 1e-4
MOST_ITERATIONS = 1_000

# Lengths of stay and billing amounts fit in a 32-bit integer, so their logs are below this cap.
MAX_LOG_OUTCOME = 22.0


@dataclass(frozen=True)
class Predictor:
    """Model definition for one stay outcome. Training ignores stays with a null ``outcome``."""

    column: str
    features: Callable[[], dict[str, Column]]
    outcome: Callable[[], Column]
    estimator: type[LinearRegression] | type[LogisticRegression]
    prediction: Callable[[], Column]
    ridge: float

    def fit(self, stays: DataFrame, discharged_before: date) -> PipelineModel:
        """Fit on stays discharged before the given date. The model can be saved and loaded."""
        hasher = FeatureHasher(
            inputCols=list(self._named_features()),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        examples = self._examples(
            stays.filter(col("discharge_date") < discharged_before)
        )
        train_df = checkpointed(
            hasher.transform(examples).select("features", "label", "weight")
        )
        total_weight = train_df.agg(F.sum("weight")).first()[0]
        if not total_weight:
            train_df = hasher.transform(_build_fallback_examples(examples))
            total_weight = 1
        regression = self.estimator(
            weightCol="weight",
            regParam=self.ridge / total_weight,
            standardization=False,
            maxIter=MOST_ITERATIONS,
            tol=TOLERANCE,
        )
        model = regression.fit(train_df)
        if model.summary.totalIterations >= MOST_ITERATIONS:
            raise ArithmeticError(f"the model of {self.column} did not converge")
        return PipelineModel([hasher, model])

    def score(self, model: PipelineModel, stays: DataFrame) -> DataFrame:
        """Add the prediction column to each stay."""
        scored = model.transform(stays.withColumns(self._named_features()))
        return scored.select(*stays.columns, self.prediction().alias(self.column))

    def _named_features(self) -> dict[str, Column]:
        return {f"feature_{name}": feature for name, feature in self.features().items()}

    def _examples(self, stays: DataFrame) -> DataFrame:
        """Aggregate stays with equal features into weighted examples; the optimum is unchanged."""
        features = self._named_features()
        outcomes = stays.withColumns(
            {**features, "outcome": self.outcome().cast("double")}
        )
        class_cols = ["outcome"] if self.estimator is LogisticRegression else []
        return (
            outcomes.filter(isnotnull("outcome"))
            .groupBy(*features, *class_cols)
            .agg(avg("outcome").alias("label"), count("*").alias("weight"))
        )


def _build_fallback_examples(examples: DataFrame) -> DataFrame:
    """Build labels 0 and 1 with null features, to fit a constant model without training data."""
    outcomes = examples.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(1).alias("weight")
    )
    return examples.limit(0).unionByName(outcomes, allowMissingColumns=True)


def _label_features() -> dict[str, Column]:
    return {label: label_key(label) for label in LABEL_COLUMNS}


def _length_of_stay_bucket() -> Column:
    """Bucket the length of stay on a log scale; each bucket is about 25% wider than the last."""
    return when(stay_days() >= 0, floor(log1p(stay_days()) * 4).cast("string"))


def _billing_features() -> dict[str, Column]:
    return {
        **_label_features(),
        "length": _length_of_stay_bucket(),
        "length_in_bed": concat_ws(
            "/", label_key("bed_occupancy"), _length_of_stay_bucket()
        ),
        "year": year("discharge_date").cast("string"),
    }


def _discharge_features() -> dict[str, Column]:
    insured_share = try_divide("health_insurance_amount", "billing_amount")
    return {
        **_label_features(),
        "length": _length_of_stay_bucket(),
        "half_stars": when(
            rating_in_range(), floor(col("feedback") * 2).cast("string")
        ),
        "insured_tenths": when(
            insured_share.between(0, 1), floor(insured_share * 10).cast("string")
        ),
    }


def _from_log_scale() -> Column:
    """Invert ``log1p``. The log-scale mean is near the median, which minimises absolute error."""
    return expm1(least(greatest("prediction", lit(0.0)), lit(MAX_LOG_OUTCOME)))


LENGTH_OF_STAY = Predictor(
    column="predicted_days",
    features=_label_features,
    outcome=lambda: when(stay_days() >= 0, log1p(stay_days())),
    estimator=LinearRegression,
    prediction=_from_log_scale,
    ridge=1.0,
)

BILLING_AMOUNT = Predictor(
    column="predicted_amount",
    features=_billing_features,
    outcome=lambda: when(
        (stay_days() >= 0) & (col("billing_amount") > 0), log1p("billing_amount")
    ),
    estimator=LinearRegression,
    prediction=_from_log_scale,
    ridge=2.0,
)

MISSED_FOLLOWUP = Predictor(
    column="risk",
    features=_discharge_features,
    outcome=lambda: isnull("followup_date"),
    estimator=LogisticRegression,
    prediction=lambda: vector_to_array("probability")[1],
    ridge=8.0,
)
