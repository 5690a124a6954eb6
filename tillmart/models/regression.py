"""Helpers that fit generalized linear models and return predictions as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge penalty strength in equivalent training examples, so it only matters for small training sets.
PRIOR_EXAMPLES = 3.0


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true."""
    return _fit_glm(
        train_df, features, label, F.lit(1.0), "binomial", untrained=F.lit(0.5)
    )


def fit_poisson_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    exposure: Column,
    untrained: Column,
) -> Column:
    """Fit a Poisson regression and return the expected non-negative ``label`` per unit of ``exposure``.

    Predictions are unbiased in aggregate. ``exposure`` acts as the model's offset, so it scales to
    observations of any size. ``untrained`` is the fallback prediction when there is no training data.
    """
    return _fit_glm(
        train_df.filter(exposure > 0),
        features,
        label / exposure,
        exposure,
        "poisson",
        untrained,
    )


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    family: str,
    untrained: Column,
) -> Column:
    """Fit a GLM and return its prediction expression. Features must be non-null.

    Fitting takes a few passes over the data, each returning one small matrix per task.
    """
    features = [feature.cast("double") for feature in features]
    assembled_df = train_df.select(
        F.array(label.cast("double"), *features), weight.cast("double")
    ).toDF("values", "weight")
    assembled_df.persist()
    try:
        value_cols = [F.col("values")[index] for index in range(len(features) + 1)]
        weighted_mean = F.sum(F.col("weight") * value_cols[0]) / F.sum("weight")
        row_count, label_mean, min_values, max_values = assembled_df.agg(
            F.count("*"),
            weighted_mean,
            F.array(*map(F.min, value_cols)),
            F.array(*map(F.max, value_cols)),
        ).first()
        if not row_count:
            return untrained
        nonconstant_indices = [
            index
            for index in range(1, len(value_cols))
            if min_values[index] < max_values[index]
        ]
        if min_values[0] == max_values[0] or not nonconstant_indices:
            return F.lit(label_mean)
        feature_vector = array_to_vector(
            F.array(*(value_cols[index] for index in nonconstant_indices))
        )
        estimator = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=PRIOR_EXAMPLES / row_count,
            tol=1e-3,
        )
        # Rescale Poisson labels: the solver initializes zero labels at 0.1 and diverges if the mean is much larger.
        label_scale = 4 * label_mean if family == "poisson" else 1.0
        model = estimator.fit(
            assembled_df.select(
                (value_cols[0] / label_scale).alias("label"),
                feature_vector.alias("features"),
                "weight",
            )
        )
    finally:
        assembled_df.unpersist()

    linear_predictor = F.lit(model.intercept)
    for index, coefficient in zip(nonconstant_indices, model.coefficients):
        linear_predictor += float(coefficient) * features[index - 1]
    return (
        label_scale * F.exp(linear_predictor)
        if family == "poisson"
        else 1 / (1 + F.exp(-linear_predictor))
    )
