"""Logistic regression that returns the fitted model as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

from fleetspan.runtime import cached
from fleetspan.stats.moments import dot


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
    reg_param: float = 0.002,
) -> Column:
    """Fit with MLlib and return the probability of ``label`` as an expression over ``features``.

    The probability is constant if the examples contain only one class, and 0.5 if there are none.
    """
    features = [feature.cast("double") for feature in features]
    train_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
        lit(weight).cast("double").alias("weight"),
    )
    with cached(train_df):
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(0.5 if min_label is None else min_label)
        model = LogisticRegression(
            weightCol="weight", regParam=reg_param, tol=1e-4
        ).fit(train_df)
    return 1 / (1 + exp(-model.intercept - dot(model.coefficients.toArray(), features)))
