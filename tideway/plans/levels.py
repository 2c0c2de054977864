"""Jobs that analyze water levels: merged gauge levels, floods, surges and datums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.times import timestamp
from tideway.operators import boxes, epoch_datums, floods, levels, series, surges
from tideway.operators.series import OBSERVED_LEVELS, get_deduplicated_values
from tideway.plans.defaults import FIRST_LOAD_UNTIL
from tideway.plans.inputs import Inputs
from tideway.sources.files import exists
from tideway.sources.output import Output, compact_report
from tideway.sources.tables import get_table_path
from tideway.stores.readings import VerifiedLevels


def upsert_verified_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_until: str = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Store the water levels loaded before ``first_load_until``, then upsert the rest.

    Verified values overwrite preliminary ones, never the reverse. Maintains ``levels``.
    """
    readings = Inputs(spark, data_dir).readings
    store = VerifiedLevels(Output(spark, output))
    in_first_load = F.col("loaded_at") < timestamp(first_load_until)
    store.load(readings.filter(in_first_load))
    store.load(readings.filter(~in_first_load))
    return store.read()


def gauge_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each gauge's observed levels into one series in metres above the station datum.

    Writes ``gauge_levels`` and ``unconvertible_readings``.
    """
    inputs = Inputs(spark, data_dir)
    gauges = levels.build_gauge_lookup(inputs.documents)
    written = Output(spark, output).write_all(
        gauge_levels=levels.gauge_levels(inputs.readings, gauges),
        unconvertible_readings=compact_report(
            levels.find_unconvertible_levels(inputs.readings, gauges)
        ),
    )
    return written["gauge_levels"]


def flood_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a gauge's water level was at or above its minor flood threshold."""
    inputs = Inputs(spark, data_dir)
    return floods.flood_events(
        inputs.readings, levels.build_gauge_lookup(inputs.documents)
    )


def flood_days_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flood days per year for each gauge, each state and the whole network."""
    inputs = Inputs(spark, data_dir)
    return floods.flood_days_rollup(
        inputs.readings, levels.build_gauge_lookup(inputs.documents)
    )


def rank_highest_water_days(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Rank each gauge's top ``n`` days by peak water level."""
    inputs = Inputs(spark, data_dir)
    return floods.find_highest_water_days(
        inputs.readings, levels.build_gauge_lookup(inputs.documents), n
    )


def box_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily regional sea level for each bounding box as the mean across its gauges."""
    inputs = Inputs(spark, data_dir)
    box_stations = boxes.stations_in_boxes(
        inputs.catalog, inputs.table("search_boxes"), "first_date", "last_date"
    )
    return levels.box_daily_levels(
        inputs.readings, levels.build_gauge_lookup(inputs.documents), box_stations
    )


def surge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storm surges: consecutive hours with water levels well above the predicted tide."""
    return surges.surge_events(Inputs(spark, data_dir).readings)


def level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 10th, 50th, 90th and 99th percentile water levels of each series."""
    return series.estimate_level_percentiles(
        get_deduplicated_values(
            Inputs(spark, data_dir).first_readings, *OBSERVED_LEVELS
        )
    )


def epoch_tidal_datums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive 19-year tidal datums for short series by simultaneous comparison with their control stations.

    Uses ``survey_levels`` in addition to the readings if that table exists. Writes ``tidal_datums``.
    """
    return Output(spark, output).write(
        "tidal_datums",
        epoch_datums.compute_epoch_tidal_datums(*_load_datum_inputs(spark, data_dir)),
    )


def screened_tidal_datums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive epoch tidal datums and their reliability, excluding spikes and allowing days with short gaps."""
    return epoch_datums.compute_screened_tidal_datums(
        *_load_datum_inputs(spark, data_dir)
    )


def _load_datum_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    inputs = Inputs(spark, data_dir)
    surveys = (
        inputs.table("survey_levels")
        if exists(spark, get_table_path(data_dir, "survey_levels"))
        else None
    )
    return inputs.readings, inputs.documents, surveys
