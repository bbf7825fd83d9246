"""Predict a customer's future spend from their spend in past windows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from tillcast.functions.scales import to_log_scale

# Nested windows are nearly collinear; light regularisation keeps their coefficients stable.
L2_PENALTY = 0.05


@dataclass(frozen=True)
class CustomerValueModel:
    """A linear model with two features per past window: log spend and a positive-spend indicator."""

    past_columns: Sequence[str]
    future_column: str
    coefficients: Sequence[float]
    intercept: float

    def label(self) -> Column:
        """Return the regression target: future spend on the log scale."""
        return _log_spend(self.future_column)

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add a ``predicted_log`` column, computed from ``past_columns`` only."""
        terms = zip(_build_features(self.past_columns), self.coefficients, strict=True)
        return customers.withColumn(
            "predicted_log",
            sum((x * weight for x, weight in terms), lit(self.intercept)),
        )


def fit_customer_value(
    history: DataFrame, past_columns: Sequence[str], future_column: str
) -> CustomerValueModel:
    """Fit by the normal equations, in one pass with no order-dependent sampling. Empty history predicts 0."""
    features = _build_features(past_columns)
    if history.isEmpty():
        return CustomerValueModel(
            past_columns, future_column, [0.0] * len(features), 0.0
        )
    feature_vector = array_to_vector(array(*features))
    training_df = history.select(
        feature_vector.alias("features"), _log_spend(future_column).alias("label")
    )
    model = LinearRegression(regParam=L2_PENALTY, solver="normal").fit(training_df)
    return CustomerValueModel(
        past_columns,
        future_column,
        model.coefficients.toArray().tolist(),
        model.intercept,
    )


def _log_spend(column: str) -> Column:
    return to_log_scale(col(column).cast("double"))


def _build_features(past_columns: Sequence[str]) -> list[Column]:
    return [
        *map(_log_spend, past_columns),
        *((col(column) > 0).cast("double") for column in past_columns),
    ]
