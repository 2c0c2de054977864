"""Flatten the arrays in station documents into tables that can be queried across stations.

``pos`` is an entry's array index. Duplicates are kept, and values are left unconverted alongside their
section's ``units``, because the service does not always respond in the requested units.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import to_metres
from tideway.functions.payloads import quote_numbers
from tideway.functions.times import parse_day
from tideway.operators.documents import THRESHOLD_FIELDS

_UNTYPED_LISTS_SCHEMA = "stations array<struct<bins array<map<string,string>>, deployments array<map<string,string>>>>"


def _explode_entries(
    documents: DataFrame, array_col: str, *extra_cols: str
) -> DataFrame:
    return documents.select(
        "station_id", F.posexplode(array_col).alias("pos", "entry"), *extra_cols
    )


def _explode_tagged_entries(documents: DataFrame, **arrays: Column) -> DataFrame:
    """Explode several arrays of the same type, tagging each entry with its array's name as ``section``."""
    tagged = (
        F.struct(F.lit(name).alias("section"), entries.alias("entries"))
        for name, entries in arrays.items()
    )
    return _explode_entries(
        documents.select("station_id", F.inline(F.array(*tagged))), "entries", "section"
    )


def station_datums(documents: DataFrame) -> DataFrame:
    """Return one row per datum entry: heights above station zero, tidal ranges, and two lags in hours."""
    entries = _explode_entries(
        documents, "datums.datums", "datums.units", "datums.epoch", "datums.accepted"
    )
    return entries.select("station_id", "pos", "entry.*", "units", "epoch", "accepted")


def extract_constituents(documents: DataFrame) -> DataFrame:
    """Return one row per harmonic constituent, with phases in degrees and speed in degrees per hour."""
    entries = _explode_entries(
        documents, "tidal_constituents.HarmonicConstituents", "tidal_constituents.units"
    )
    flattened = entries.select("station_id", "pos", "entry.*", "units")
    return flattened.drop("comments").withColumnRenamed("phase_GMT", "phase_gmt")


def station_sensors(documents: DataFrame) -> DataFrame:
    """Return one row per sensor, regardless of status."""
    flattened = _explode_entries(documents, "sensors.sensors", "sensors.units").select(
        "station_id", "pos", "entry.*", "units"
    )
    return flattened.withColumnsRenamed(
        {"sensorID": "sensor_id", "refdatum": "ref_datum"}
    )


def extract_benchmarks(documents: DataFrame) -> DataFrame:
    """Return one row per survey benchmark, including unpublished and destroyed ones."""
    return _explode_entries(documents, "benchmarks.benchmarks").select(
        "station_id",
        "pos",
        "entry.designation",
        "entry.vm",
        "entry.lat",
        F.col("entry.lng").alias("lon"),
        "entry.published",
        F.col("entry.monumentCond").alias("mark_condition"),
        "entry.description",
        parse_day("entry.dateEst").alias("date_set"),
    )


def station_neighbors(documents: DataFrame) -> DataFrame:
    """Return one row per listed neighbor. Links can be one-way, and the unit of ``distance`` is unspecified."""
    return (
        _explode_entries(documents, "nearby_stations")
        .select("station_id", "pos", "entry.*")
        .withColumnsRenamed(
            {"id": "neighbor_id", "stationType": "station_type", "lng": "lon"}
        )
        .withColumn("is_self", F.col("neighbor_id").eqNullSafe(F.col("station_id")))
    )


def station_flood_levels(documents: DataFrame) -> DataFrame:
    """Return one row per non-null flood threshold. The section has no units, so the datum units apply."""
    value_m = F.when(F.isnotnull("units"), to_metres("value", "units"))
    return (
        documents.select("station_id", "datums.units", "flood_levels.*")
        .unpivot(["station_id", "units"], list(THRESHOLD_FIELDS), "threshold", "value")
        .filter(F.isnotnull("value"))
        .select("station_id", "threshold", "value", "units", value_m.alias("value_m"))
    )


def station_publications(documents: DataFrame) -> DataFrame:
    """Return one row per product link, notice and disclaimer."""
    schema = "array<struct<name string, content string>>"
    arrays = {
        section: F.col(section).cast(schema)
        for section in ("products", "notices", "disclaimers")
    }
    return _explode_tagged_entries(documents, **arrays).select(
        "station_id", "section", "pos", "entry.*"
    )


def extract_bins_and_deployments(documents: DataFrame) -> DataFrame:
    """Return one row per depth bin or deployment field as raw text, including fields outside the schema."""
    has_entries = (F.array_size("bins") > 0) | (F.array_size("deployments") > 0)
    arrays = F.get(
        F.from_json(quote_numbers("body"), _UNTYPED_LISTS_SCHEMA)["stations"], 0
    )
    current_meters = documents.filter(has_entries).select(
        "station_id", arrays.alias("lists")
    )
    entries = _explode_tagged_entries(
        current_meters, bins=F.col("lists.bins"), deployments=F.col("lists.deployments")
    )
    return entries.select(
        "station_id",
        "section",
        "pos",
        F.explode("entry").alias("field_name", "field_value"),
    )
