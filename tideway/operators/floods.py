"""Timing and frequency of flood threshold exceedances at each gauge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import peak_key
from tideway.functions.text import null_if_empty
from tideway.functions.times import truncate_to_day, from_epoch_minutes
from tideway.operators.levels import FLOOD_THRESHOLDS, gauge_levels, get_datum_height
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import find_runs, top_n_per_key
from tideway.patterns.slices import with_slice


def flood_events(readings: DataFrame, gauges: Lookup, max_gap: int = 60) -> DataFrame:
    """Return one row per run of consecutive levels at or above the minor flood threshold.

    An event ends when the level drops below the threshold or after ``max_gap`` minutes without a reading.
    """
    levels = with_slice(
        gauge_levels(readings, gauges, *FLOOD_THRESHOLDS).filter(
            F.isnotnull("nos_minor")
        )
    )
    gauge_keys = ["station_id", *FLOOD_THRESHOLDS]
    is_flooded = F.col("level") >= F.col("nos_minor")
    runs = find_runs(
        levels, gauge_keys, is_flooded, max_gap=max_gap, peak=(F.min, peak_key("level"))
    )
    peak = -F.col("peak.negated")
    severity = F.when(peak >= F.col("nos_major"), "major").when(
        peak >= F.col("nos_moderate"), "moderate"
    )
    return runs.filter("label").select(
        "station_id",
        from_epoch_minutes("first").alias("begin_t"),
        from_epoch_minutes("last").alias("end_t"),
        F.col("n_rows").alias("n_levels"),
        peak.alias("peak_level"),
        F.col("peak.t").alias("peak_t"),
        severity.otherwise("minor").alias("severity"),
    )


def flood_days_rollup(readings: DataFrame, gauges: Lookup) -> DataFrame:
    """Count observed days and flood days per year, rolled up to the ``station``, ``state`` and ``all`` scopes."""
    state = F.coalesce(null_if_empty("state"), F.lit("unknown")).alias("state")
    station_years = (
        gauge_levels(readings, gauges, state, "nos_minor")
        .filter(F.isnotnull("nos_minor"))
        .groupBy("state", "station_id", truncate_to_day("t").alias("day"))
        .agg(F.bool_or(F.col("level") >= F.col("nos_minor")).alias("flooded"))
        .groupBy(F.year("day").alias("obs_year"), "state", "station_id")
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if("flooded").alias("flood_days"),
        )
    )
    keys = ["obs_year", "state", "station_id"]
    scope = (
        F.when(F.isnull("state"), "all")
        .when(F.isnull("station_id"), "state")
        .otherwise("station")
    )
    return (
        station_years.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.count("*").alias("n_stations"),
            *(F.sum(name).alias(name) for name in ("observed_days", "flood_days"))
        )
        .select(
            "obs_year",
            scope.alias("scope"),
            "state",
            "station_id",
            "n_stations",
            "observed_days",
            "flood_days",
        )
    )


def find_highest_water_days(
    readings: DataFrame, gauges: Lookup, n: int = 10
) -> DataFrame:
    """Return each gauge's top ``n`` days by peak level, with the peak's height above mean higher high water."""
    daily_peaks = (
        gauge_levels(readings, gauges, get_datum_height("MHHW").alias("mhhw"))
        .groupBy("station_id", "mhhw", truncate_to_day("t"))
        .agg(F.min(peak_key("level")).alias("peak"))
    )
    peak = -F.col("peak.negated")
    return top_n_per_key(daily_peaks, ["station_id"], ["peak"], n, "place").select(
        "station_id",
        "place",
        F.col("peak.t").alias("peak_t"),
        peak.alias("peak_level"),
        (peak - F.col("mhhw")).alias("above_mhhw"),
    )
