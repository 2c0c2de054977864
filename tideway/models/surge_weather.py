"""Model each gauge's surge as a function of the weather.

Low pressure raises the water level, and so does onshore wind, whose direction depends on the coast's
orientation. Each gauge therefore has its own linear regression on pressure and the two wind components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import to_east_north
from tideway.models import is_held_out
from tideway.operators.series import get_deduplicated_values
from tideway.operators.surges import PAIRED_SERIES_KEY, surge_m
from tideway.operators.weather import levels_with_weather
from tideway.patterns.least_squares import fit_least_squares
from tideway.patterns.lookup import Lookup

STANDARD_PRESSURE_HPA = 1013.25

# Shrinks a coefficient towards zero if its feature has little variance in training. In hPa or m/s squared.
_RIDGE_PENALTY = 0.01

_WEATHER_COLUMNS = ["pressure", "wind_speed", "wind_direction"]


def _build_features() -> list[Column]:
    return [
        F.col("pressure") - STANDARD_PRESSURE_HPA,
        *to_east_north("wind_speed", "wind_direction"),
    ]


def build_surge_examples(readings: DataFrame) -> DataFrame:
    """Return each water level reading that has a prediction and recent weather, with its ``surge`` in metres."""
    join_keys = [*PAIRED_SERIES_KEY, "t"]
    observed = (
        levels_with_weather(readings)
        .dropna(subset=["v", *_WEATHER_COLUMNS])
        .withColumnRenamed("v", "observed")
    )
    predicted = get_deduplicated_values(readings, "predictions").select(
        *join_keys, F.col("v").alias("predicted")
    )
    joined = observed.withColumn("moment", F.struct(*join_keys)).join(
        predicted.select(F.struct(*join_keys).alias("moment"), "predicted").hint(
            "merge"
        ),
        "moment",
    )
    return joined.select(
        "reading_id", "station_id", "t", *_WEATHER_COLUMNS, surge_m().alias("surge")
    )


def train(examples: DataFrame, min_examples: int = 200) -> DataFrame:
    """Fit one model per gauge that has at least ``min_examples`` examples outside the held-out hours."""
    models = fit_least_squares(
        examples.filter(~is_held_out()),
        ["station_id"],
        _build_features(),
        F.col("surge"),
        _RIDGE_PENALTY,
    )
    return models.filter(F.col("n_values") >= min_examples)


def predict(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute ``predicted_surge`` for the held-out examples of gauges that have a model."""
    weighted_features = (
        F.col("slopes")[i] * feature for i, feature in enumerate(_build_features())
    )
    return (
        Lookup(models.select("station_id", "intercept", "slopes"), "station_id")
        .join(examples.filter(is_held_out()), spread_by="reading_id")
        .select(
            "reading_id",
            "station_id",
            "t",
            "surge",
            (F.col("intercept") + sum(weighted_features)).alias("predicted_surge"),
        )
    )


def held_out_error(predictions: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the per-gauge mean absolute error of the model and of a baseline predicting the mean training surge."""
    training_means = (
        examples.filter(~is_held_out())
        .groupBy("station_id")
        .agg(F.avg("surge").alias("mean_surge"))
    )
    return (
        Lookup(training_means, "station_id")
        .join(predictions, spread_by="reading_id")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_held_out"),
            F.avg(F.abs(F.col("surge") - F.col("predicted_surge"))).alias(
                "model_error"
            ),
            F.avg(F.abs(F.col("surge") - F.col("mean_surge"))).alias("baseline_error"),
        )
    )
