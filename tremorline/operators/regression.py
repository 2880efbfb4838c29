"""Ridge regression for any number of groups in one aggregation.

MLlib fits one model per job. Here each task computes partial sums of the normal equations, and each group's
small linear system is solved by a column expression, so millions of series are fitted in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    greatest,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tremorline.functions import as_column
from tremorline.functions.numbers import total


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per key, with L2 regularization strength ``penalty`` and no intercept.

    Returns ``weights``, one coefficient per feature, and ``errors``, their standard errors, which are null for
    a key with no more rows than features. Rows with a null feature or target are ignored. Without keys the
    result has exactly one row, with zero weights if there is no data.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, so that every group has a solution"
        )

    n_features = len(features)

    def dot_product(left: str, right: str) -> Column:
        return total(col(left) * col(right))

    def build_augmented_row(feature: str) -> Column:
        """Build a normal-equation row, augmented with an identity row so that elimination also yields the inverse."""
        gram_row = (
            dot_product(feature, other) + penalty * (feature == other)
            for other in features
        )
        return array(
            *gram_row,
            dot_product(feature, target),
            *(lit(float(feature == other)) for other in features),
        )

    sums = (
        df.dropna(subset=[*features, target])
        .groupBy(*keys)
        .agg(
            array(*map(build_augmented_row, features)).alias("equations"),
            dot_product(target, target).alias("squares"),
            greatest(count("*") - n_features, lit(0)).alias("freedom"),
        )
    )
    solved = sums.withColumn(
        "solved",
        aggregate(lit(list(range(n_features))), "equations", _gauss_jordan_step),
    )
    weights = [col("solved")[index][n_features] for index in range(n_features)]
    explained_ss = sum(
        w * (col("equations")[index][n_features] + penalty * w)
        for index, w in enumerate(weights)
    )
    variance = try_divide(greatest(col("squares") - explained_ss, lit(0.0)), "freedom")
    std_errors = [
        sqrt(variance * col("solved")[index][n_features + 1 + index])
        for index in range(n_features)
    ]
    return solved.select(
        *keys, array(*weights).alias("weights"), array(*std_errors).alias("errors")
    )


def _gauss_jordan_step(equations: Column, pivot: Column) -> Column:
    """Apply one Gauss-Jordan elimination step. The penalty makes the matrix positive definite, so no pivot is 0."""
    pivot_row = equations[pivot]

    def reduce_row(row: Column, index: Column) -> Column:
        normalized = transform(row, lambda x: x / pivot_row[pivot])
        eliminated = zip_with(
            row, pivot_row, lambda x, y: x - row[pivot] * y / pivot_row[pivot]
        )
        return when(index == pivot, normalized).otherwise(eliminated)

    return transform(equations, reduce_row)


def predict(weights: Column | str, features: Sequence[str]) -> Column:
    """Return the weighted sum of the features."""
    return sum(
        as_column(weights)[index] * col(feature)
        for index, feature in enumerate(features)
    )
