"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-3

# Task completion order affects the last digits of the weights, so round them for reproducibility.
SIGNIFICANT_DIGITS = 5


def fit_correction(
    train_df: DataFrame, features: Sequence[str], residual: Column
) -> Column:
    """Fit a ridge regression for ``residual`` and return its prediction as a column.

    Features must be non-null. The prediction is 0 if there are no training examples.
    """
    # Unlike LinearRegression, this avoids a second pass over the data for the training summary.
    estimator = GeneralizedLinearRegression(regParam=RIDGE)
    return _fit_linear_model(
        estimator, train_df, features, residual, F.array(F.zeroifnull(F.avg("label")))
    )


def fit_probability(
    train_df: DataFrame, features: Sequence[str], outcome: Column
) -> Column:
    """Fit a logistic regression and return the probability of ``outcome`` as a column.

    Features must be non-null. An outcome that never occurred in n examples gets probability
    1 / (n + 2), by Laplace's rule of succession.
    """
    estimator = LogisticRegression(regParam=RIDGE)
    return 1 / (
        1
        + F.exp(
            -_fit_linear_model(
                estimator, train_df, features, outcome, F.lit([0.0, 1.0])
            )
        )
    )


def _fit_linear_model(
    estimator: Predictor,
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    prior: Column,
) -> Column:
    """Fit the estimator and return its linear predictor as a column.

    Adds one pseudo-observation with mean feature values per ``prior`` label. This keeps the fit
    well defined for any number of examples, even if they all have the same label.
    """
    examples = train_df.select(*features, label.cast("double").alias("label"))
    means = (F.zeroifnull(F.avg(name)).alias(name) for name in features)
    prior_examples = examples.agg(*means, prior.alias("labels")).select(
        *features, F.explode("labels")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples.union(prior_examples)))
    terms = (
        F.col(name) * _round_weight(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(_round_weight(model.intercept)))


def _round_weight(weight: float) -> float:
    return float(f"{weight:.{SIGNIFICANT_DIGITS}g}")
