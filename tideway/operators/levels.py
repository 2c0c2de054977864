"""Normalize each gauge's observed levels to one time series in metres above station zero, and analyze it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import (
    LEVEL_DECIMALS,
    correlation,
    datum_heights,
    to_metres,
)
from tideway.functions.times import truncate_to_day, truncate_to_month
from tideway.operators.conversions import datum_error
from tideway.operators.series import OBSERVED_LEVELS, normalize_readings
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.staging import checkpoint

# Flood thresholds used in the analyses, from lowest to highest.
FLOOD_THRESHOLDS = ("nos_minor", "nos_moderate", "nos_major")

# Document fields read by build_gauge_lookup.
GAUGE_FIELDS = ("station_id", "state", "datums", "flood_levels")


def build_gauge_lookup(documents: DataFrame, *extra_columns: str) -> Lookup:
    """Build a station lookup with ``state``, plus datum ``heights`` and flood thresholds in metres."""
    thresholds = (
        F.round(
            to_metres(f"flood_levels.{name}", "datums.units"), LEVEL_DECIMALS
        ).alias(name)
        for name in FLOOD_THRESHOLDS
    )
    heights = datum_heights("datums").alias("heights")
    return Lookup(
        documents.select("station_id", "state", heights, *thresholds, *extra_columns),
        "station_id",
    )


def get_datum_height(datum: Column | str) -> Column:
    """Return a datum's height above station zero, for rows joined to :func:`build_gauge_lookup`."""
    return F.col("heights")[datum]


def _get_non_null_readings(
    readings: DataFrame, products: Sequence[str] = OBSERVED_LEVELS
) -> DataFrame:
    return normalize_readings(readings, *products).filter(F.isnotnull("v"))


def _convert_to_station_zero(joined: DataFrame) -> DataFrame:
    height = get_datum_height(F.col("datum"))
    level = F.round(to_metres("v", "units") + height, LEVEL_DECIMALS)
    return joined.filter(height.isNotNull()).withColumn("level", level)


def get_convertible_levels(
    readings: DataFrame, gauges: Lookup, products: Sequence[str] = OBSERVED_LEVELS
) -> DataFrame:
    """Return all readings convertible to height above station zero, adding ``level`` and the gauge columns."""
    return _convert_to_station_zero(
        gauges.join(_get_non_null_readings(readings, products), spread_by="reading_id")
    )


def find_unconvertible_levels(readings: DataFrame, gauges: Lookup) -> DataFrame:
    """Return the level readings that :func:`get_convertible_levels` cannot convert, with the ``reason``.

    Each station and datum pair is validated once, and readings are joined only to the few pairs that fail.
    """
    observed = _get_non_null_readings(readings).withColumn(
        "zero", F.struct("station_id", "datum")
    )
    station_datums = gauges.join(
        observed.select("station_id", "datum", "zero").distinct(),
        "left",
        spread_by=None,
    )
    errors = station_datums.select(
        "zero", datum_error(get_datum_height(F.col("datum"))).alias("reason")
    ).dropna()
    return (
        Lookup(errors, "zero")
        .join(observed, spread_by="reading_id")
        .select(*readings.columns, "reason")
    )


def gauge_levels(
    readings: DataFrame, gauges: Lookup, *gauge_columns: Column | str
) -> DataFrame:
    """Deduplicate readings to one ``level`` per gauge and timestamp.

    Keeps the first verified reading, or the first reading if none is verified.
    ``gauge_columns`` are passed through from ``gauges`` to avoid a second join.
    """
    verified_id = F.when(F.col("q") == "v", F.col("reading_id"))
    candidates = observed = _get_non_null_readings(readings)
    if not gauges.is_small:
        # This join shuffles, so first deduplicate to the preferred reading per station, timestamp and datum.
        candidates = first_row_per_key(
            observed,
            ["station_id", "t", "datum"],
            [verified_id.asc_nulls_last(), "reading_id"],
        )
    return (
        _convert_to_station_zero(
            gauges.join(candidates, spread_by="t", skewed_like=observed)
        )
        .groupBy("station_id", "t", *gauge_columns)
        .agg(
            F.coalesce(F.min(verified_id), F.min("reading_id")).alias("reading_id"),
            F.coalesce(
                F.min_by("level", verified_id), F.min_by("level", "reading_id")
            ).alias("level"),
            F.min(verified_id).isNotNull().alias("verified"),
        )
    )


def box_daily_levels(
    readings: DataFrame, gauges: Lookup, box_stations: DataFrame
) -> DataFrame:
    """Compute the mean and maximum level above mean sea level per bounding box and day in its date range.

    Levels are aggregated per gauge and day before joining to boxes, so gauges are equally weighted in the mean.
    The join is keyed by station and month, and limited to months in the date range for which the gauge has data.
    """
    anomaly = F.col("level") - F.col("msl")
    daily_anomalies = checkpoint(
        gauge_levels(readings, gauges, get_datum_height("MSL").alias("msl"))
        .filter(F.isnotnull("msl"))
        .groupBy("station_id", truncate_to_day("t").alias("obs_date"))
        .agg(F.avg(anomaly).alias("mean_anomaly"), F.max(anomaly).alias("max_anomaly"))
        .withColumn("month", truncate_to_month("obs_date"))
    )

    def overlaps_date_range(start: Column, end: Column) -> Column:
        return (end >= F.coalesce("first_date", end)) & (
            start <= F.coalesce("last_date", start)
        )

    observed_months = Lookup(
        daily_anomalies.groupBy("station_id").agg(
            F.collect_set("month").alias("months")
        ),
        "station_id",
    )
    months = F.explode(
        F.filter("months", lambda month: overlaps_date_range(month, F.last_day(month)))
    ).alias("month")
    return (
        observed_months.join(box_stations, spread_by="box_id")
        .select("station_id", "box_id", "first_date", "last_date", months)
        .join(daily_anomalies, ["station_id", "month"])
        .filter(overlaps_date_range(F.col("obs_date"), F.col("obs_date")))
        .groupBy("box_id", "obs_date")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("mean_anomaly").alias("mean_anomaly"),
            F.max("max_anomaly").alias("max_anomaly"),
        )
    )


def neighbor_agreement(
    levels: DataFrame, edges: DataFrame, min_overlap: int = 24
) -> DataFrame:
    """Compare the levels of neighboring gauges (``low`` and ``high`` ids) at their shared timestamps.

    Only the shorter time series of each pair is replicated for the join, so a long series with many
    neighbors does not fan out once per neighbor.
    """
    levels = checkpoint(levels.select("station_id", "t", "level"))
    series_lengths = Lookup(levels.groupBy("station_id").count(), "station_id")
    endpoints = edges.distinct().withColumn(
        "station_id", F.explode(F.array("low", "high"))
    )
    length_key = F.struct("count", "station_id")
    pairs = (
        series_lengths.join(endpoints, spread_by=["low", "high"])
        .groupBy("low", "high")
        .agg(
            F.min(length_key)["station_id"].alias("station_id"),
            F.max(length_key)["station_id"].alias("other_id"),
        )
        .filter(F.col("station_id") != F.col("other_id"))
        .select("station_id", "other_id")
    )
    shorter_series = Lookup(pairs, "station_id").join(levels, spread_by="t")
    sign = F.when(F.col("station_id") < F.col("other_id"), 1).otherwise(-1)
    difference = sign * (F.col("level") - F.col("other_level"))
    id_columns = ("station_id", "other_id")
    return (
        shorter_series.join(
            levels.toDF("other_id", "t", "other_level").hint("merge"), ["other_id", "t"]
        )
        .groupBy(
            F.least(*id_columns).alias("station_a"),
            F.greatest(*id_columns).alias("station_b"),
        )
        .agg(
            F.count("*").alias("n_times"),
            F.avg(difference).alias("mean_difference"),
            F.stddev_samp(difference).alias("sd_difference"),
            correlation("level", "other_level").alias("correlation"),
        )
        .filter(F.col("n_times") >= min_overlap)
    )
