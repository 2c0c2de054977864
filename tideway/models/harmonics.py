"""Harmonic analysis: fit the main tidal constituents of each series."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.times import MINUTES_PER_DAY, minutes_between, timestamp
from tideway.operators.series import SERIES_KEY
from tideway.patterns.least_squares import fit_least_squares

# The six main constituents and their speeds in degrees per hour.
SPEEDS = {
    "M2": 28.9841042,
    "S2": 30.0,
    "N2": 28.4397295,
    "K1": 15.0410686,
    "O1": 13.9430356,
    "M4": 57.9682084,
}

# Reference epoch at which all harmonic terms have zero phase.
ORIGIN = "2024-01-01"


def fit_constituents(
    values: DataFrame, min_values: int = 500, min_days: int = 29
) -> DataFrame:
    """Return the least-squares cosine and sine coefficients, one row per series and constituent.

    Separating M2 from N2 requires about a month of data, so shorter series are excluded.
    """
    hours = minutes_between(timestamp(ORIGIN), "t") / 60
    features = [
        trig_fn(F.col("hours") * math.radians(speed))
        for speed in SPEEDS.values()
        for trig_fn in (F.cos, F.sin)
    ]
    cos_coef, sin_coef = (
        F.get("slopes", 2 * F.col("place") + offset) for offset in (0, 1)
    )
    return (
        fit_least_squares(
            values.withColumn("hours", hours), SERIES_KEY, features, F.col("v")
        )
        .filter(
            (F.col("n_values") >= min_values)
            & (minutes_between("first_t", "last_t") >= min_days * MINUTES_PER_DAY)
        )
        .select("*", F.posexplode(F.lit(list(SPEEDS))).alias("place", "constituent"))
        .select(
            *SERIES_KEY,
            "constituent",
            cos_coef.alias("cos_coef"),
            sin_coef.alias("sin_coef"),
            F.hypot(cos_coef, sin_coef).alias("amplitude"),
            F.col("intercept").alias("mean_level"),
            "rmse",
            "n_values",
        )
    )
