"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, exp, lit

from giftgraph.support.scratch import discard, materialize_measured

# Gradients are summed in nondeterministic order. Rounding off the floating-point noise makes scores reproducible.
COEFFICIENT_DIGITS = 6


def fit_chance(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return its probability as an expression of ``features``.

    Null features are treated as 0. If only one class is present, no model is fitted and the observed
    positive rate is returned. Empty input gives 0.5.
    """
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    rows = examples.select(array(*values), label.cast("double"), lit(weight))
    training, positive_rate = materialize_measured(
        rows.toDF("values", "label", "weight"), avg("label")
    )
    if positive_rate in (None, 0.0, 1.0):
        return lit(0.5 if positive_rate is None else positive_rate)
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = regression.fit(training.withColumn("features", array_to_vector("values")))
    discard(training)
    margin = lit(round(model.intercept, COEFFICIENT_DIGITS))
    for value, coefficient in zip(values, model.coefficients.toArray().tolist()):
        margin += value * round(coefficient, COEFFICIENT_DIGITS)
    return 1 / (1 + exp(-margin))
