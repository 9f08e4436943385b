"""Predicting whether a ticker's next return is positive from its lagged volume features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import DateLike, as_instant
from tickloom.operators.regression import linear_score
from tickloom.storage import materialize

# Volume changes are heavily right-skewed, so every feature is compressed with tanh or log1p.
# Increases and decreases are separate features, since their effects may be asymmetric.
FEATURE_EXPRESSIONS = {
    "volume_rise": "tanh(greatest(lagged_volume_change, 0))",
    "volume_fall": "tanh(least(lagged_volume_change, 0))",
    "volume_level": "log1p(abs(lagged_volume))",
}

# Round the weights so that floating-point summation order does not affect the scores.
_WEIGHT_DECIMALS = 6


def predict_directions(features: DataFrame, test_start: DateLike) -> DataFrame:
    """Fit a logistic regression on the rows before `test_start`, and score the remaining rows.

    Returns each test row's true label `up` and its predicted `probability`.
    """
    labeled_df = features.dropna(
        subset=["log_returns", "lagged_volume_change"]
    ).selectExpr(
        "row_id",
        "ticker",
        "ts",
        "log_returns > 0 AS up",
        *[f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items()],
    )
    labeled_df = materialize(labeled_df, "directions")
    is_test = F.col("ts") >= as_instant(test_start)
    log_odds = linear_score(
        _fit_logistic_regression(labeled_df.filter(~is_test)), list(FEATURE_EXPRESSIONS)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return labeled_df.filter(is_test).select(
        "row_id", "ticker", "ts", "up", probability
    )


def _fit_logistic_regression(train_df: DataFrame) -> list[float]:
    """Return the intercept and weights. If a class is missing, fit only the smoothed log-odds."""
    positives, negatives = train_df.selectExpr(
        "count_if(up)", "count_if(NOT up)"
    ).first()
    if not (positives and negatives):
        return [math.log((positives + 1) / (negatives + 1))] + [0.0] * len(
            FEATURE_EXPRESSIONS
        )
    examples = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(train_df)
    examples = examples.selectExpr("features", "int(up) AS label")
    model = LogisticRegression(regParam=1e-4).fit(examples)
    weights = [model.intercept, *model.coefficients]
    return [round(float(weight), _WEIGHT_DECIMALS) for weight in weights]
