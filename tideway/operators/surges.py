"""Compare observed water levels with tide predictions and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import LEVEL_DECIMALS, correlation, peak_key, to_metres
from tideway.functions.times import from_epoch_minutes
from tideway.operators.series import (
    SERIES_KEY,
    get_deduplicated_values,
    normalize_readings,
    first_delivered_value,
)
from tideway.patterns.ordered import find_runs
from tideway.patterns.slices import with_slice

# Observations are matched to predictions on every series key column except product.
PAIRED_SERIES_KEY = ["station_id", "bin_num", "datum", "units"]


def surge_m() -> Column:
    """Return ``observed`` minus ``predicted``, in metres."""
    return to_metres(F.col("observed") - F.col("predicted"), "units")


def surge_events(
    readings: DataFrame,
    threshold_m: float = 0.3,
    max_gap: int = 60,
    min_minutes: int = 180,
) -> DataFrame:
    """Find sustained periods when the water level was at least ``threshold_m`` above the predicted tide.

    Dips and outages of up to ``max_gap`` minutes do not end a surge.
    """
    exceedances = (
        normalize_readings(readings, "water_level", "predictions")
        .groupBy(*PAIRED_SERIES_KEY, "t")
        .agg(
            first_delivered_value("water_level").alias("observed"),
            first_delivered_value("predictions").alias("predicted"),
        )
        .withColumn("residual", F.round(surge_m(), LEVEL_DECIMALS))
        .filter(F.col("residual") >= threshold_m)
    )
    measures = {"total": (F.sum, "residual"), "peak": (F.min, peak_key("residual"))}
    return (
        find_runs(
            with_slice(exceedances),
            PAIRED_SERIES_KEY,
            F.lit(True),
            max_gap=max_gap,
            **measures,
        )
        .filter(F.col("last") - F.col("first") >= min_minutes)
        .withColumn("product", F.lit("water_level"))
        .select(
            *SERIES_KEY,
            from_epoch_minutes("first").alias("begin_t"),
            from_epoch_minutes("last").alias("end_t"),
            F.col("n_rows").alias("n_pairs"),
            (F.col("total") / F.col("n_rows")).alias("mean_residual"),
            (-F.col("peak.negated")).alias("peak_residual"),
            F.col("peak.t").alias("peak_t"),
        )
    )


def forecast_skill(readings: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Compute forecast accuracy per observed series. Errors are centred because the forecast uses its own datum."""
    join_keys = ["station_id", "units", "t"]
    forecasts = get_deduplicated_values(readings, "ofs_water_level").groupBy(*join_keys)
    forecasts = forecasts.agg(F.min_by("v", "reading_id").alias("forecast"))
    error = F.col("forecast") - F.col("v")
    return (
        get_deduplicated_values(readings, "water_level")
        .join(forecasts.hint("merge"), join_keys)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("mean_offset"),
            F.stddev_pop(error).alias("centered_rmse"),
            F.greatest(F.max(error) - F.avg(error), F.avg(error) - F.min(error)).alias(
                "worst_error"
            ),
            correlation("forecast", "v").alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
