"""Ordinary least squares regression per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

# Relative variation below this tolerance is treated as floating-point noise.
_TOLERANCE = 1e-12


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], target: str, u: str, v: str
) -> DataFrame:
    """Fit ``target = intercept + slope_<u> * u + slope_<v> * v`` in each group.

    The normal equations need only means and covariances, which Spark aggregates before the
    shuffle. Returns the keys, ``row_count``, the three coefficients and ``rmse``; the last four
    are null where a predictor is constant or the two are collinear.
    """
    moments = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        avg(u).alias("mean_u"),
        avg(v).alias("mean_v"),
        avg(target).alias("mean_y"),
        var_pop(u).alias("uu"),
        var_pop(v).alias("vv"),
        var_pop(target).alias("yy"),
        covar_pop(u, v).alias("uv"),
        covar_pop(u, target).alias("uy"),
        covar_pop(v, target).alias("vy"),
    )
    mean_u, mean_v, mean_y = map(col, ("mean_u", "mean_v", "mean_y"))
    var_u, var_v, var_y, cov_uv, cov_uy, cov_vy = map(
        col, ("uu", "vv", "yy", "uv", "uy", "vy")
    )

    both_vary = (sqrt(var_u) > _TOLERANCE * F.abs(mean_u)) & (
        sqrt(var_v) > _TOLERANCE * F.abs(mean_v)
    )
    raw_determinant = var_u * var_v - cov_uv * cov_uv
    determinant = when(
        both_vary & (raw_determinant > _TOLERANCE * var_u * var_v), raw_determinant
    )
    slope_u = (cov_uy * var_v - cov_vy * cov_uv) / determinant
    slope_v = (cov_vy * var_u - cov_uy * cov_uv) / determinant
    return moments.select(
        *keys,
        "row_count",
        (mean_y - slope_u * mean_u - slope_v * mean_v).alias("intercept"),
        slope_u.alias(f"slope_{u}"),
        slope_v.alias(f"slope_{v}"),
        sqrt(F.abs(var_y - slope_u * cov_uy - slope_v * cov_vy)).alias("rmse"),
    )
