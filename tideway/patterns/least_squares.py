"""Per-key linear least-squares fitting that scales to any number of rows per key.

Each chunk of a series is reduced to the triangular factor of its QR decomposition, and only these
small factors are combined in a single task (the TSQR algorithm of Demmel, Grigori, Hoemmen and Langou,
2012). Unlike the normal equations, this is numerically stable when features are nearly collinear.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.times import truncate_to_month

# Singular values below this fraction of the largest are rounding noise and are treated as zero.
_RANK_CUTOFF = 1e-9


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    target: Column,
    ridge: float = 0.0,
) -> DataFrame:
    """Regress ``target`` on ``features`` with an intercept. Inputs must not be null.

    ``ridge`` times the sum of squared slopes is added to the mean squared error. The result has ``keys``,
    ``n_values``, ``first_t`` and ``last_t`` (from the column ``t``), ``intercept``, ``slopes`` (an
    array in the order of ``features``) and ``rmse``.
    """
    n_cols = len(features) + 2

    @F.pandas_udf("array<double>")
    def r_factor_udf(matrices: pd.Series) -> pd.Series:
        return matrices.map(
            lambda matrix: np.linalg.qr(matrix.reshape(-1, n_cols), mode="r").ravel()
        )

    @F.pandas_udf("intercept double, slopes array<double>, rmse double")
    def solve_udf(matrices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        fits = [
            _solve(matrix.reshape(-1, n_cols), n_rows, ridge)
            for matrix, n_rows in zip(matrices, counts)
        ]
        return pd.DataFrame(fits, columns=["intercept", "slopes", "rmse"])

    monthly_factors = df.groupBy(*keys, truncate_to_month("t")).agg(
        r_factor_udf(
            F.flatten(F.collect_list(F.array(F.lit(1.0), *features, target)))
        ).alias("factor"),
        F.count("*").alias("n_values"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    stacked_factors = monthly_factors.groupBy(*keys).agg(
        F.flatten(F.collect_list("factor")).alias("factors"),
        F.sum("n_values").alias("n_values"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
    )
    fitted = stacked_factors.withColumn("fit", solve_udf("factors", "n_values"))
    return fitted.select(*keys, "n_values", "first_t", "last_t", "fit.*")


def _solve(
    factors: np.ndarray, n_rows: int, ridge: float
) -> tuple[float, np.ndarray, float]:
    design, target = factors[:, :-1], factors[:, -1]
    penalty = np.sqrt(ridge * n_rows) * np.eye(design.shape[1])[1:]
    weights = np.linalg.lstsq(
        np.vstack([design, penalty]),
        np.concatenate([target, np.zeros(len(penalty))]),
        rcond=_RANK_CUTOFF,
    )[0]
    return (
        weights[0],
        weights[1:],
        np.linalg.norm(design @ weights - target) / np.sqrt(n_rows),
    )
