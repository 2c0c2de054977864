"""Jobs that process wind, weather and measured currents."""

from pyspark.sql import DataFrame, SparkSession

from tideway.operators import currents, weather
from tideway.operators.series import deduplicate_readings, get_deduplicated_values
from tideway.plans.inputs import Inputs


def levels_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest air pressure and wind to each water level, using an as-of join since their timestamps differ."""
    aligned = weather.levels_with_weather(Inputs(spark, data_dir).readings)
    return aligned.drop("product", "bin_num", "datum", "units")


def daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind by day using vector means, since directions cannot be averaged arithmetically."""
    return weather.daily_wind(
        deduplicate_readings(Inputs(spark, data_dir).first_readings, "wind")
    )


def compute_clipped_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means of weather and water properties, sigma-clipped to exclude sensor spikes."""
    return weather.compute_sigma_clipped_stats(
        get_deduplicated_values(
            Inputs(spark, data_dir).first_readings, *weather.SCALAR_WEATHER
        )
    )


def depth_averaged_currents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each current meter's depth bins into one velocity per timestamp, tagged with its deployment."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.first_readings.filter("product = 'currents'")
    return currents.depth_averaged_currents(
        deduplicate_readings(readings), inputs.documents, readings
    )
