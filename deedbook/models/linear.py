"""Feature encoders and linear models shared by the forecasting jobs.

Features are a few dense columns, so MLlib fits them with small, fixed-size state. Neighborhoods have
unbounded cardinality, so their effects are stored in a lookup table and joined in.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.money import null_to_zero
from deedbook.operators.joins import lookup
from deedbook.schema.books import NEIGHBORHOOD_KEY
from deedbook.sources.scratch import materialize

DAYS_PER_YEAR = 365.25

# A small ridge penalty keeps the solution unique when indicator features are collinear or always zero.
_REG_PARAM = 1e-3


def one_hot_encode(column: str, categories: Iterable[str]) -> list[Column]:
    """Return one 0/1 feature per category. Unlisted values are encoded as all zeros."""
    return [(F.col(column) == category).cast("double") for category in categories]


def seasonal_features(date_column: str) -> list[Column]:
    """Encode the day of year cyclically as sine and cosine, so that December is adjacent to January."""
    angle = F.dayofyear(date_column) * (2 * math.pi / DAYS_PER_YEAR)
    return [F.sin(angle), F.cos(angle)]


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    label: Column,
    features: Sequence[Column],
) -> Column:
    train_df = df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(train_df)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, F.lit(model.intercept))


def fit_logistic_probability(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return its probability as an expression over the features."""
    log_odds = _fit_linear_score(
        LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4),
        df,
        label,
        features,
    )
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class NeighborhoodModel:
    """A feature-based score plus a per-neighborhood effect: the mean residual, shrunk towards 0."""

    score: Column
    effects: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, label: Column, features: Sequence[Column], prior_rows: float
    ) -> Self:
        """Fit a linear regression, then fit neighborhood effects to its residuals."""
        score = _fit_linear_score(
            LinearRegression(solver="normal", regParam=_REG_PARAM), df, label, features
        )
        return cls.around(score, df, label, prior_rows)

    @classmethod
    def around(
        cls, score: Column, df: DataFrame, label: Column, prior_rows: float
    ) -> Self:
        """Fit neighborhood effects on top of ``score``, each shrunk by ``prior_rows`` zero-residual pseudo-rows."""
        effect = F.sum(label - score) / (F.count("*") + prior_rows)
        return cls(
            score,
            materialize(df.groupBy(NEIGHBORHOOD_KEY).agg(effect.alias("_effect"))),
        )

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``. Unseen neighborhoods get an effect of 0."""
        joined_df = lookup(df, self.effects, NEIGHBORHOOD_KEY, "left")
        return joined_df.withColumn(
            output_column, self.score + null_to_zero("_effect")
        ).drop("_effect")


def clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
