"""Convert stored series to another datum, unit system or time zone. Unconvertible rows get an error code.

``skewed_like`` is forwarded to :meth:`Lookup.join`. Pass the raw readings so that detecting skewed
station keys does not recompute the series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column
from tideway.functions.measures import DATUMS, datum_heights, from_metres
from tideway.functions.times import add_minutes
from tideway.operators.requests import UNIT_SYSTEMS
from tideway.patterns.lookup import Lookup

# Fields that depend on the unit system. Direction does not.
_MEASURED_FIELDS = ("v", "s", "g")

# The columns of with_station_time_zones needed to compute local times.
TIME_ZONE_COLUMNS = ("timezone_corr", "observe_dst", "iana_name")


def datum_error(height: Column) -> Column:
    """Return the error code for a missing ``height``, or null. Requires ``datum`` and the station's ``heights``."""
    return (
        F.when(F.isnull("datum") | ~F.col("datum").isin(*DATUMS), "invalid_datum")
        .when(F.isnull("heights"), "no_document")
        .when(height.isNull(), "no_height")
    )


def convert_datum(
    series: DataFrame,
    documents: DataFrame,
    target: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that have a datum, adding ``v_target`` (the level above ``target``) and ``error_code``."""
    if target.upper() not in DATUMS:
        raise ValueError(
            f"The target datum must be one of {', '.join(DATUMS)}, not {target!r}."
        )
    stations = Lookup(
        documents.select("station_id", datum_heights("datums").alias("heights")),
        "station_id",
    )
    shift = F.col("heights")[F.col("datum")] - F.col("heights")[target.upper()]
    return (
        stations.join(
            series.filter(F.isnotnull("datum")),
            "left",
            spread_by="t",
            skewed_like=skewed_like,
        )
        .withColumns(
            {
                "v_target": F.col("v") + from_metres(shift, "units"),
                "error_code": datum_error(shift),
            }
        )
        .drop("heights")
    )


def convert_units(
    series: DataFrame, factors: DataFrame, target: str | Column
) -> DataFrame:
    """Convert the measured fields to the ``target`` unit system, recording the original system in ``from_units``.

    ``factors`` defines english = metric * factor + shift per product and field. Fields without a
    factor are the same in both systems. Pass a column as ``target`` to set the unit system per row.
    """
    if isinstance(target, str) and target not in UNIT_SYSTEMS:
        raise ValueError(
            f"The target units must be one of {', '.join(UNIT_SYSTEMS)}, not {target!r}."
        )
    target, source = F.lit(target), F.col("from_units")
    needs_conversion = source.isin(*UNIT_SYSTEMS) & (source != target)
    fields = [name for name in _MEASURED_FIELDS if name in series.columns]
    rule = F.struct("factor", "shift")
    rules_by_product = factors.groupBy("product").agg(
        F.struct(
            *(
                F.max(F.when(F.col("field_name") == name, rule)).alias(name)
                for name in fields
            )
        ).alias("rules")
    )

    def convert_field(name: str) -> Column:
        value = F.col(name)
        factor = F.col(f"rules.{name}.factor")
        shift = F.col(f"rules.{name}.shift")
        result = F.when(target == "english", value * factor + shift).otherwise(
            (value - shift) / factor
        )
        return F.when(needs_conversion & factor.isNotNull(), result).otherwise(value)

    return (
        series.withColumn("from_units", F.col("units"))
        .join(F.broadcast(rules_by_product), "product", "left")
        .withColumns({name: convert_field(name) for name in fields})
        .withColumn("units", F.when(needs_conversion, target).otherwise(source))
        .drop("rules")
    )


def with_station_time_zones(documents: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``iana_name``, the IANA time zone that defines the daylight saving rules for a station's zone code."""
    return documents.join(F.broadcast(zones), "zone_code", "left")


def local_standard_time(t: ColumnOrName = "t") -> Column:
    """Convert GMT ``t`` to local standard time. Requires the columns of :func:`with_station_time_zones`."""
    return add_minutes(t, F.col("timezone_corr") * 60)


def local_daylight_time(t: ColumnOrName = "t") -> Column:
    """Convert GMT ``t`` to local time, applying daylight saving if the station observes it."""
    local_time = F.convert_timezone(F.lit("UTC"), F.col("iana_name"), t)
    return F.when(F.col("observe_dst"), local_time).otherwise(local_standard_time(t))


def to_requested_time_zone(t: ColumnOrName = "t") -> Column:
    """Convert GMT ``t`` to the row's ``time_zone``. Return null if the station lacks the required zone metadata."""
    zone = F.col("time_zone")
    local_time = F.when(zone == "lst", local_standard_time(t)).when(
        zone == "lst_ldt", local_daylight_time(t)
    )
    return local_time.otherwise(as_column(t))


def uses_daylight_saving() -> Column:
    """Return whether the requested time zone follows daylight saving rules instead of a fixed offset."""
    return (F.col("time_zone") == "lst_ldt") & F.col("observe_dst").eqNullSafe(True)


def time_zone_error() -> Column:
    """Return the error code for a failed :func:`to_requested_time_zone` conversion, or null."""
    lacks_offset = (F.col("time_zone") != "gmt") & F.isnull("timezone_corr")
    unknown_zone = F.when(F.isnull("iana_name"), "unknown_zone")
    return F.when(uses_daylight_saving(), unknown_zone).when(lacks_offset, "no_offset")


def convert_time_zone(
    series: DataFrame,
    documents: DataFrame,
    zones: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``t_lst``, ``t_lst_ldt`` and ``error_code``. GMT is kept as ``t_gmt``, since local time can be ambiguous."""
    station_zones = with_station_time_zones(documents, zones).select(
        "station_id", *TIME_ZONE_COLUMNS, F.lit(True).alias("documented")
    )
    error_code = (
        F.when(F.isnull("documented"), "no_document")
        .when(F.isnull("t_lst"), "no_offset")
        .when(F.isnull("t_lst_ldt"), "unknown_zone")
    )
    return (
        Lookup(station_zones, "station_id")
        .join(series, "left", spread_by="t", skewed_like=skewed_like)
        .withColumns(
            {"t_lst": local_standard_time(), "t_lst_ldt": local_daylight_time()}
        )
        .withColumn("error_code", error_code)
        .withColumnRenamed("t", "t_gmt")
        .drop(*TIME_ZONE_COLUMNS, "documented")
    )
