"""Ordinary least squares for a small number of predictors, computed in a single aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, covar_pop, when

# Thresholds below which predictors are treated as constant or collinear, respectively.
_MIN_VARIANCE = 1e-20
_MIN_CORRELATION_DETERMINANT = 1e-12


def least_squares(
    observations: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Return the OLS fit as one row: ``count``, ``intercept``, coefficients and ``r_squared``.

    If the fit is not unique, every column except ``count`` is null, whereas MLlib would pick one
    of the many solutions. ``r_squared`` is also null if the target is constant.
    """
    variables = [*predictors, target]
    moments = observations.agg(
        count("*").alias("count"),
        (F.min(target) < F.max(target)).alias("target_varies"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(covar_pop(a, b).alias(f"{a}_with_{b}") for a in variables for b in variables),
    )

    variances = [_covariance(name, name) for name in predictors]
    determinant = _determinant(predictors, predictors)
    has_variance = array_min(array(*variances)) > _MIN_VARIANCE
    is_full_rank = determinant > math.prod(
        variances, start=_MIN_CORRELATION_DETERMINANT
    )
    divisor = when(has_variance & is_full_rank, determinant)
    coefficients = {  # Solve the normal equations with Cramer's rule.
        name: _determinant(predictors, [target if p == name else p for p in predictors])
        / divisor
        for name in predictors
    }

    mean_contribution = sum(col(name) * col(f"mean_{name}") for name in predictors)
    explained = sum(col(name) * _covariance(name, target) for name in predictors)
    return moments.withColumns(coefficients).select(
        "count",
        (col(f"mean_{target}") - mean_contribution).alias("intercept"),
        *predictors,
        when(col("target_varies"), explained / _covariance(target, target)).alias(
            "r_squared"
        ),
    )


def _covariance(x: str, y: str) -> Column:
    return col(f"{x}_with_{y}")


def _determinant(rows: Sequence[str], columns: Sequence[str]) -> Column:
    """Compute a covariance submatrix's determinant by Laplace expansion along the first row."""
    if len(rows) == 1:
        return _covariance(rows[0], columns[0])
    terms = []
    for n, column in enumerate(columns):
        minor = _determinant(rows[1:], [*columns[:n], *columns[n + 1 :]])
        terms.append((-1) ** n * _covariance(rows[0], column) * minor)
    return sum(terms)
