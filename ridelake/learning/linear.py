"""Linear models fitted with Spark ML on SQL features and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and an intercept. Features are SQL expressions, with null treated as 0."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Fit a linear estimator on a DataFrame that contains its label column."""
        vector = array_to_vector(expr(f"array({', '.join(map(as_number, features))})"))
        model = estimator.fit(df.withColumn("features", vector))
        return cls(
            dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
        )

    @property
    def sql(self) -> str:
        """The linear predictor as a SQL expression."""
        terms = [
            f"{weight!r}D * {as_number(feature)}"
            for feature, weight in self.weights.items()
        ]
        return f"({self.intercept!r}D + {' + '.join(terms)})"


def as_number(feature: str) -> str:
    """Return SQL that casts a numeric or boolean feature to double, replacing null with 0."""
    return f"coalesce(double({feature}), 0D)"
