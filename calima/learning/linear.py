"""Linear models whose features and predictions are column expressions.

A fitted model is returned as an expression, so inference stays inside whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import ColumnLike, as_column

# This cap is far above any real reading; it only prevents a faulty one from producing an infinite feature.
_MAX_LEVEL = 1e5


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_transform(value: ColumnLike) -> Column:
    """Log-transform a concentration or speed to make multiplicative effects additive and dampen outliers."""
    return F.log1p(clamp(value, 0.0, _MAX_LEVEL))


def or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def with_missing_indicator(value: Column) -> list[Column]:
    """Return the zero-filled value and a missing indicator, so the model can learn the effect of missingness."""
    return [or_zero(value), value.isNull().cast("double")]


def fit_ridge(examples: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a ridge regression in one pass and return its prediction, which is null if there are no examples."""
    return _fit_weighted_ridge(examples, examples.count(), features, label, F.lit(1.0))


def fit_median(
    examples: DataFrame, features: Sequence[Column], label: Column, iterations: int = 4
) -> Column:
    """Fit a median regression by iteratively reweighted least squares and return its prediction.

    Unlike :func:`fit_ridge`, this targets absolute error, so rare spikes don't bias predictions for typical days.
    Starting from a prediction of zero, each iteration weights the examples by their inverse absolute residual.
    Residuals below one unit of the label all get the same weight.
    """
    count, prediction = examples.count(), F.lit(0.0)
    for _ in range(iterations):
        weight = 1 / F.greatest(F.abs(label - prediction), F.lit(1.0))
        prediction = _fit_weighted_ridge(examples, count, features, label, weight)
    return prediction


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of the positive class.

    Fall back to the Laplace-smoothed positive rate if either class is absent from the examples.
    """
    count, positives = examples.agg(F.count(label), F.count_if(label)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    regression = LogisticRegression(regParam=_regularization_strength(count), tol=1e-4)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                regression.fit(_build_training_data(examples, features, label)),
                features,
            )
        )
    )


def _fit_weighted_ridge(
    examples: DataFrame,
    count: int,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    if count == 0:
        return F.lit(None).cast("double")
    regression = LinearRegression(
        solver="normal", regParam=_regularization_strength(count), weightCol="weight"
    )
    return _linear_predictor(
        regression.fit(
            _build_training_data(examples, features, label, weight.alias("weight"))
        ),
        features,
    )


def _build_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column, *extra_cols: Column
) -> DataFrame:
    feature_vector = array_to_vector(F.array(*features))
    return examples.select(
        feature_vector.alias("features"),
        label.cast("double").alias("label"),
        *extra_cols
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _regularization_strength(num_examples: int) -> float:
    """Return a regularisation strength that decreases with training set size but never reaches zero."""
    return 3 / num_examples + 1e-3
