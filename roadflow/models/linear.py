"""Linear and logistic regression with features and predictions as column expressions.

Spark ML fits least squares in one distributed pass and logistic regression in a few. Scoring is a
dot product, so it needs no Spark ML model object and also works on streaming DataFrames.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.scratch import checkpoint

log = logging.getLogger(__name__)

_MIN_RIDGE_PENALTY = 1e-4
# Maximum expected magnitude of speeds, percentages and their differences.
_USUAL_SIZE = 200.0


def _finite_or_zero(feature: str) -> str:
    """Return SQL that replaces a feature's null, NaN and infinite values with zero."""
    return f"if(abs(double({feature})) < double('inf'), double({feature}), 0D)"


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients for features given as SQL expressions. Null features are treated as zero."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float
    logistic: bool

    def prediction(self) -> Column:
        """Return the prediction column, which is a probability if the model is logistic."""
        terms = (
            f"{w}D * {_finite_or_zero(feature)}"
            for w, feature in zip(self.weights, self.features)
        )
        linear_predictor = " + ".join([f"{self.intercept}D", *terms])
        return F.expr(
            f"1 / (1 + exp(-({linear_predictor})))"
            if self.logistic
            else linear_predictor
        )


def fit(
    df: DataFrame, label: str, features: Sequence[str], logistic: bool = False
) -> LinearModel | None:
    """Regress ``label`` on ``features``; warn and return ``None`` for empty input or a constant label.

    Rows with extreme values are down-weighted to the expected magnitude, so outliers cannot dominate
    the fit. Smaller training sets get stronger ridge regularisation.
    """
    features_sql = ", ".join(map(_finite_or_zero, features))
    magnitude = (
        f"greatest(abs(label), array_max(inputs), -array_min(inputs), {_USUAL_SIZE}D)"
    )
    train_df, metrics = checkpoint(
        df.selectExpr(
            f"{_finite_or_zero(label)} AS label", f"array({features_sql}) AS inputs"
        ).withColumn("weight", F.expr(f"pow({_USUAL_SIZE}D / {magnitude}, 2)")),
        F.expr("count(*) AS rows"),
        F.expr("min(label) < max(label) AS varies"),
    )
    if not metrics["varies"]:
        log.warning(
            "nothing to learn about %s from %d rows; a fixed rule is used",
            label,
            metrics["rows"],
        )
        return None
    estimator = GeneralizedLinearRegression(
        family="binomial" if logistic else "gaussian",
        regParam=max(_MIN_RIDGE_PENALTY, 1 / metrics["rows"]),
        tol=1e-3,
        weightCol="weight",
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return LinearModel(
        features, model.coefficients.toArray().tolist(), model.intercept, logistic
    )
