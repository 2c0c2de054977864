"""Jobs that check the completeness and quality of the stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators import levels, quality, series, surges
from tideway.operators.networks import build_neighbor_edges
from tideway.operators.series import (
    deduplicate_keeping_column_order,
    get_deduplicated_values,
)
from tideway.patterns.staging import checkpoint
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series relative to its typical sampling interval."""
    return quality.series_gaps(
        get_deduplicated_values(Inputs(spark, data_dir).first_readings, sliced=True),
        sliced=True,
    )


def fill_short_gaps(spark: SparkSession, data_dir: str, max_gap: int = 30) -> DataFrame:
    """Interpolate short gaps in six-minute water levels, leaving long outages unfilled."""
    return quality.fill_short_gaps(
        get_deduplicated_values(Inputs(spark, data_dir).first_readings, "water_level"),
        max_gap,
    )


def quality_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, empty, flagged, late, verified and conflicting readings per station, product and month."""
    return quality.quality_flag_report(Inputs(spark, data_dir).readings)


def sensor_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen water levels for spikes and stuck sensors.

    Writes ``levels`` in one pass, partitioned into ``verdict=screened`` and ``verdict=quarantined``.
    """
    readings = series.normalize_readings(
        Inputs(spark, data_dir).first_readings, "water_level", "one_minute_water_level"
    )
    values = deduplicate_keeping_column_order(readings).filter(F.isnotnull("v"))
    verdict = F.when(F.isnull("fault"), "screened").otherwise("quarantined")
    classified = quality.screen_levels(values, sized_like=readings).withColumn(
        "verdict", verdict
    )
    written = Output(spark, output).write("levels", classified, "verdict")
    return written.filter(F.col("verdict") == "quarantined").select(
        "reading_id", "station_id", "t", "v", "fault"
    )


def neighbor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gauge's levels with those of its listed neighbors to detect inconsistent gauges."""
    inputs = Inputs(spark, data_dir)
    documents = checkpoint(
        inputs.documents.select(*levels.GAUGE_FIELDS, "nearby_stations")
    )
    merged_levels = levels.gauge_levels(
        inputs.readings, levels.build_gauge_lookup(documents)
    )
    return levels.neighbor_agreement(merged_levels, build_neighbor_edges(documents))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forecast water levels against observations."""
    return surges.forecast_skill(Inputs(spark, data_dir).readings)


def estimate_archive_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stored stations, station days and readings by product and year."""
    return series.estimate_distinct_counts(Inputs(spark, data_dir).readings)
