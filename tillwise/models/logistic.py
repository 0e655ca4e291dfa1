"""Ridge-penalized logistic regression on standardized features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.models.boosting import PROBABILITY, class_sizes
from tillwise.models.scaling import Scaler


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. Weights are per standard deviation, so they are comparable across features."""

    scaler: Scaler
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, penalty: float
    ) -> "LogisticModel":
        """Minimize the mean log loss plus ``penalty`` times the sum of squared weights; the intercept is unpenalized.

        With only one class the intercept is infinite, and the model predicts that class with probability 1.
        """
        scaler = Scaler.fit(df, features)
        negatives, positives = class_sizes(df, label)
        if not negatives or not positives:
            return cls(
                scaler,
                dict.fromkeys(features, 0.0),
                float("inf" if positives else "-inf"),
            )
        training_df = scaler.transform(df).select(
            array_to_vector(F.array(*features)).alias("features"), label
        )
        # MLlib scales its L2 term by 1/2, so double the penalty.
        regression = LogisticRegression(
            labelCol=label, regParam=2 * penalty, standardization=False, tol=1e-12
        )
        model = regression.fit(training_df)
        return cls(
            scaler,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
            model.intercept,
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the predicted probability of class 1."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return (
            self.scaler.transform(df)
            .withColumn(PROBABILITY, 1 / (1 + F.exp(-log_odds)))
            .drop(*self.weights)
        )
