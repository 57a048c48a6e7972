"""Logistic regression, fitted with Spark ML and applied as a native column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.datasets import count_trainable_rows
from wardflow.operators.metrics import cross_entropy
from wardflow.sources.tensors import Tensors, load_tensors

COEFFICIENT_SCHEMA = "term string, coefficient double, n_train bigint, objective double"
_WEIGHT_TENSOR_NAME = "logistic.weight"
_BIAS_TENSOR_NAME = "logistic.bias"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with one weight per unscaled feature. Null features are treated as 0."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def load(cls, tensor_table: DataFrame, features: Sequence[str]) -> Self:
        """Load the model from a tensor table whose weights follow the order of `features`."""
        tensors = load_tensors(
            tensor_table,
            {_WEIGHT_TENSOR_NAME: (len(features),), _BIAS_TENSOR_NAME: (1,)},
        )
        return cls(
            tuple(features),
            tuple(tensors[_WEIGHT_TENSOR_NAME].tolist()),
            tensors[_BIAS_TENSOR_NAME].item(),
        )

    def tensors(self) -> Tensors:
        """Return the weights and intercept as the named tensors that `load` expects."""
        return {
            _WEIGHT_TENSOR_NAME: np.array(self.weights),
            _BIAS_TENSOR_NAME: np.array([self.intercept]),
        }

    def margin(self) -> Column:
        """Return an expression that computes the log-odds of class 1 from the feature columns."""
        terms = (
            f"{w!r}D * coalesce({f}, 0)" for f, w in zip(self.features, self.weights)
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def describe(self, train_df: DataFrame) -> DataFrame:
        """Return one row per term with its coefficient, the training row count and objective."""
        terms = {**dict(zip(self.features, self.weights)), "intercept": self.intercept}
        coefficients = F.map_from_arrays(
            F.lit(list(terms)), F.lit(list(terms.values()))
        )
        objective = (
            F.sum(cross_entropy()) + sum(weight**2 for weight in self.weights) / 2
        )
        return (
            train_df.withColumn("margin", self.margin())
            .agg(F.count("*").alias("n_train"), objective.alias("objective"))
            .select(
                F.explode(coefficients).alias("term", "coefficient"),
                "n_train",
                "objective",
            )
        )


def fit_logistic(train_df: DataFrame, features: Sequence[str]) -> LogisticModel | None:
    """Fit an L2-regularized logistic regression, or return None if either class is missing.

    The objective is the summed log loss plus half the sum of squared weights. Spark ML averages the
    loss, so the equivalent `regParam` is 1/n. Standardization is disabled so that the penalty
    applies to the weights on the original feature scale.
    """
    n_rows = count_trainable_rows(train_df)
    if not n_rows:
        return None
    feature_array = F.expr(
        f"array({', '.join(f'coalesce({f}, 0D)' for f in features)})"
    )
    estimator = LogisticRegression(
        regParam=1 / n_rows,
        standardization=False,
        family="binomial",
        maxIter=1000,
        tol=1e-9,
    )
    fitted = estimator.fit(
        train_df.select("label", array_to_vector(feature_array).alias("features"))
    )
    weights = tuple(fitted.coefficients.toArray().tolist())
    return LogisticModel(tuple(features), weights, fitted.intercept)
