"""Logistic regression that scores rows with a plain SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlweave.plans.lineage import materialize_measured


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients. ``weights`` is empty if the training data had only one class."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        regularization: float = 0.01,
    ) -> LogisticModel:
        """Fit a model that predicts the boolean ``label`` from numeric, non-null ``features``."""
        examples, class_counts = materialize_measured(
            examples.selectExpr(*features, f"double({label}) AS label"),
            positive=F.expr("count_if(label = 1)"),
            negative=F.expr("count_if(label = 0)"),
        )
        if not (class_counts["positive"] and class_counts["negative"]):
            return cls(
                {}, log((class_counts["positive"] + 1) / (class_counts["negative"] + 1))
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        vectors = assembler.transform(examples)
        model = LogisticRegression(regParam=regularization, maxIter=30, tol=1e-4).fit(
            vectors
        )
        return cls(
            dict(zip(features, map(float, model.coefficients.toArray()))),
            model.intercept,
        )

    def log_odds(self) -> Column:
        terms = [f"{weight}D * {feature}" for feature, weight in self.weights.items()]
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))
