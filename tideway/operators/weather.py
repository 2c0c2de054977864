"""Join station weather readings to water levels and compute weather summaries."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.measures import to_east_north, to_metres_per_second
from tideway.functions.times import truncate_to_day, truncate_to_month
from tideway.operators.series import SERIES_KEY, deduplicate_readings
from tideway.patterns.slices import is_in_own_slice, with_overlapping_slices

# Products with scalar values that can be averaged directly. Wind is excluded because it has a direction.
SCALAR_WEATHER = (
    "air_temperature",
    "water_temperature",
    "air_pressure",
    "conductivity",
    "visibility",
    "humidity",
    "salinity",
)

_SECTORS = 16


def levels_with_weather(readings: DataFrame, max_age: int = 60) -> DataFrame:
    """Join each deduplicated water level to its station's latest pressure and wind, up to ``max_age`` minutes old.

    This as-of join sorts the three products into one timeline and forward-fills the weather. On equal
    timestamps, weather sorts before levels, with the first-delivered reading last so that it takes precedence.
    """
    is_level = F.col("product") == "water_level"
    timeline = deduplicate_readings(
        readings, "water_level", "air_pressure", "wind"
    ).where(is_level | F.isnotnull("v"))
    fill_window = (
        Window.partitionBy("station_id", "slice")
        .orderBy("minute", is_level, F.desc("reading_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def ffill(product: str, *value_cols: Column | str) -> Column:
        reading = F.when(
            F.col("product") == product, F.struct("minute", "t", *value_cols)
        )
        return F.last(reading, ignorenulls=True).over(fill_window)

    def null_if_stale(reading_col: str) -> Column:
        return F.when(
            F.col("minute") - F.col(reading_col)["minute"] <= max_age,
            F.col(reading_col),
        )

    speed = to_metres_per_second("v", "units").alias("speed")
    pressure = null_if_stale("last_pressure")
    wind = null_if_stale("last_wind")
    return (
        with_overlapping_slices(timeline, look_back=max_age)
        .withColumns(
            {
                "last_pressure": ffill("air_pressure", "v"),
                "last_wind": ffill("wind", speed, "d"),
            }
        )
        .where(is_in_own_slice() & is_level)
        .select(
            *("reading_id", *SERIES_KEY, "t", "v"),
            pressure["t"].alias("pressure_t"),
            pressure["v"].alias("pressure"),
            wind["t"].alias("wind_t"),
            wind["speed"].alias("wind_speed"),
            wind["d"].alias("wind_direction"),
        )
    )


def daily_wind(wind: DataFrame) -> DataFrame:
    """Compute the daily mean wind vector, maximum gust and prevailing direction among 16 compass sectors."""
    east, north = to_east_north("v", "d")
    sector = F.pmod(F.floor(F.col("d") / (360 / _SECTORS) + 0.5), F.lit(_SECTORS)).cast(
        "int"
    )
    return (
        wind.dropna(subset=["v", "d"])
        .groupBy(*SERIES_KEY, truncate_to_day("t").alias("obs_date"))
        .agg(
            F.count("*").alias("n_values"),
            F.avg("v").alias("mean_speed"),
            F.max("g").alias("max_gust"),
            F.avg(east).alias("east"),
            F.avg(north).alias("north"),
            F.mode(F.when(F.col("v") > 0, sector), deterministic=True).alias(
                "prevailing_sector"
            ),
        )
    )


def compute_sigma_clipped_stats(values: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute monthly statistics, iteratively rejecting values over ``n_sigma`` standard deviations from the mean.

    A series has at most 44,640 values per month, so each month is clipped to convergence in a single
    task instead of shuffling the whole table on every iteration.
    """

    @F.pandas_udf("n_rounds int, n_kept bigint, mean_v double, sd_v double")
    def sigma_clip_udf(months: pd.Series) -> pd.DataFrame:
        results = [_sigma_clip(month_values, n_sigma) for month_values in months]
        return pd.DataFrame(results, columns=["n_rounds", "n_kept", "mean_v", "sd_v"])

    return (
        values.groupBy(*SERIES_KEY, truncate_to_month("t").alias("month_start"))
        .agg(
            F.count("*").alias("n_values"),
            sigma_clip_udf(F.collect_list("v")).alias("clipped"),
        )
        .select(*SERIES_KEY, "month_start", "n_values", "clipped.*")
    )


def _sigma_clip(values: np.ndarray, n_sigma: float) -> tuple[int, int, float, float]:
    inliers, n_iterations = np.sort(values), 0
    while not (
        inlier_mask := np.abs(inliers - inliers.mean())
        <= n_sigma * inliers.std() + 1e-9
    ).all():
        inliers = inliers[inlier_mask]
        n_iterations = n_iterations + 1
    return n_iterations, len(inliers), inliers.mean(), inliers.std()
