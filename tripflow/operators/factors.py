"""Fit a multiplicative model that expresses a count as a product of factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_sort,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    transform,
)

from tripflow.sources.scratch import materialize

# A small ridge penalty keeps the equations solvable when factors are collinear
# (e.g. it only ever snows in January).
_RIDGE = 1e-12


def _compute_max_relative_error(
    fitted: DataFrame, count_col: str, expected_col: str
) -> float:
    by_level = fitted.withColumn("_level", explode("_levels")).groupBy("_level")
    return (
        by_level.agg(F.abs(F.sum(expected_col) / F.sum(count_col) - 1).alias("gap"))
        .agg(F.max("gap"))
        .first()[0]
    )


def fit_factors(
    df: DataFrame,
    count_col: str,
    factors: Sequence[Column],
    expected_col: str,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Add ``expected_col``, a product of per-level coefficients whose marginal totals match those of ``count_col``.

    This is equivalent to a Poisson regression on the factor levels, which converges in a few passes
    where iterative proportional fitting (IPF) would take dozens. IPF is only used to correct any error
    above the relative ``tolerance`` that the regression leaves at very rare levels. Intended for
    aggregated rows with positive counts and for low-cardinality factors.
    """
    levels = array(
        *[
            concat_ws("=", lit(str(i)), factor.cast("string"))
            for i, factor in enumerate(factors)
        ]
    )
    df = materialize(df.withColumn("_levels", levels))
    distinct_levels = df.agg(
        *[array_sort(collect_set(col("_levels")[i])) for i in range(len(factors))]
    ).first()
    if not distinct_levels[0]:
        return df.withColumn(expected_col, lit(None).cast("double")).drop("_levels")

    # Keep all levels of the first factor in place of an intercept; drop a reference level from every other factor.
    terms = [
        *distinct_levels[0],
        *(
            level
            for factor_levels in distinct_levels[1:]
            for level in factor_levels[1:]
        ),
    ]
    indicators = transform(
        lit(terms), lambda term: array_contains("_levels", term).cast("double")
    )
    design_matrix = df.withColumn("_terms", array_to_vector(indicators))
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol=count_col,
        featuresCol="_terms",
        predictionCol=expected_col,
        fitIntercept=False,
        regParam=_RIDGE,
        tol=tolerance,
        maxIter=50,
    )
    fitted = regression.fit(design_matrix).transform(design_matrix).drop("_terms")

    while _compute_max_relative_error(fitted, count_col, expected_col) > tolerance:
        for factor_index in range(len(factors)):
            level_window = Window.partitionBy(col("_levels")[factor_index])
            scale = F.sum(count_col).over(level_window) / F.sum(expected_col).over(
                level_window
            )
            fitted = fitted.withColumn(expected_col, col(expected_col) * scale)
        fitted = materialize(fitted)
    return fitted.drop("_levels")
