"""Estimate each gauge's sea level trend and flood return levels from decades of monthly data."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import to_metres
from tideway.functions.times import MINUTES_PER_DAY, epoch_minutes
from tideway.operators.series import SERIES_KEY

_MINUTES_PER_YEAR = 365.25 * MINUTES_PER_DAY

# Each iteration halves the interval bracketing the Gumbel scale; this many reach full double precision.
_BISECTION_ITERATIONS = 56


def sea_level_trends(values: DataFrame, min_values: int = 60) -> DataFrame:
    """Estimate each series' linear trend in mm per year and its standard error.

    The model has one intercept per calendar month. This is equivalent to a simple regression on
    deviations from each calendar month's means, so only their sums of squares are needed.
    """
    years = epoch_minutes("t") / _MINUTES_PER_YEAR
    level_mm = to_metres("v", "units") * 1000
    monthly_stats = values.groupBy(*SERIES_KEY, F.month("t")).agg(
        F.count("*").alias("n_values"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.regr_sxx(level_mm, years).alias("xx"),
        F.regr_sxy(level_mm, years).alias("xy"),
        F.regr_syy(level_mm, years).alias("yy"),
    )
    slope = F.try_divide(F.sum("xy"), F.sum("xx"))
    residual_sum_squares = F.greatest(F.sum("yy") - slope * F.sum("xy"), F.lit(0.0))
    degrees_of_freedom = F.sum("n_values") - F.count("*") - 1
    return (
        monthly_stats.groupBy(*SERIES_KEY)
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("first_t").alias("first_t"),
            F.max("last_t").alias("last_t"),
            slope.alias("trend_mm_per_year"),
            F.sqrt(
                F.try_divide(residual_sum_squares, degrees_of_freedom * F.sum("xx"))
            ).alias("std_error"),
        )
        .where(F.col("n_values") >= min_values)
    )


def estimate_flood_return_levels(
    monthly: DataFrame,
    return_periods: Sequence[int] = (10, 100),
    min_months: int = 10,
    min_years: int = 10,
) -> DataFrame:
    """Estimate each series' return levels for ``return_periods`` (in years) from a Gumbel fit to annual maxima.

    ``g`` is the monthly maximum level. A year is included if at least ``min_months`` of its months have one.
    """

    @F.pandas_udf("location double, spread double")
    def fit_gumbel_udf(maxima: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_gumbel(series_maxima) for series_maxima in maxima],
            columns=["location", "spread"],
        )

    n_months = F.bit_count(F.bit_or(F.expr("shiftleft(1, month(t))")))
    annual_maxima = (
        monthly.where(F.isnotnull("g"))
        .groupBy(*SERIES_KEY, F.year("t"))
        .agg(F.max("g").alias("maximum"), n_months.alias("n_months"))
        .where(F.col("n_months") >= min_months)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list("maximum")).alias("maxima"))
        .where(
            (F.array_size("maxima") >= min_years)
            & (F.array_min("maxima") < F.array_max("maxima"))
        )
    )
    return_levels = (
        (
            F.col("fit.location")
            - F.col("fit.spread") * math.log(-math.log(1 - 1 / period))
        ).alias(f"level_{period}")
        for period in return_periods
    )
    fitted = annual_maxima.withColumn("fit", fit_gumbel_udf("maxima"))
    return fitted.select(
        *SERIES_KEY, F.array_size("maxima").alias("n_years"), "fit.*", *return_levels
    )


def fit_gumbel(maxima: np.ndarray) -> tuple[float, float]:
    """Return the maximum-likelihood Gumbel location and scale. The maxima must not all be equal.

    The scale is found by bisection: it is the only root of an increasing function, between zero and
    the mean excess over the smallest maximum.
    """
    excess = maxima - maxima.min()
    low, high = 0.0, (mean_excess := excess.mean())
    for _ in range(_BISECTION_ITERATIONS):
        scale = (low + high) / 2
        weights = np.exp(-excess / scale)
        low, high = (
            (low, scale)
            if scale + excess @ weights / weights.sum() > mean_excess
            else (scale, high)
        )
    return maxima.min() - scale * np.log(weights.mean()), scale
