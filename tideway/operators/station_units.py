"""Convert the lengths in station documents to the unit system requested for each station.

The service does not respond in the requested units, and each document section declares its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import (
    HOURLY_DATUMS,
    from_metres,
    metres_per_unit,
    to_metres,
)
from tideway.operators.documents import THRESHOLD_FIELDS


def station_lengths(documents: DataFrame) -> DataFrame:
    """Return every datum, flood threshold, amplitude, sensor elevation, bin depth and size, and additive tide offset.

    ``value`` is in feet if the station's ``units`` are ``english`` and in metres otherwise. It is null if its
    section declares no units. ``pos`` and ``name`` come from the source array entry, if there is one.
    """
    metres = F.lit("meters")
    datum_units = F.col("datums.units")
    additive_offsets = F.when(
        F.col("tide_pred_offsets.mode") == "add", F.col("tide_pred_offsets")
    )
    constituents = F.col("tidal_constituents")
    lengths = F.array(
        _extract_entry_fields("datums", datum_units, F.col("datums.datums"), "value"),
        _extract_object_fields("datums", datum_units, F.col("datums"), "LAT", "HAT"),
        _extract_object_fields(
            "floodlevels", datum_units, F.col("flood_levels"), *THRESHOLD_FIELDS
        ),
        _extract_entry_fields(
            "harmonicConstituents",
            constituents["units"],
            constituents["HarmonicConstituents"],
            "amplitude",
        ),
        _extract_entry_fields(
            "sensors", F.col("sensors.units"), F.col("sensors.sensors"), "elevation"
        ),
        _extract_entry_fields("bins", metres, F.col("bins"), "depth", "size"),
        _extract_object_fields(
            "tidepredoffsets", metres, additive_offsets, "high_height", "low_height"
        ),
    )
    target_units = (
        F.when(F.col("units") == "english", "english")
        .otherwise("metric")
        .alias("units")
    )
    is_in_hours = (F.col("section") == "datums") & F.col("name").isin(*HOURLY_DATUMS)
    units_match = metres_per_unit("from_units") == metres_per_unit("units")
    converted = F.when(units_match, F.col("sent")).otherwise(
        from_metres(to_metres("sent", "from_units"), "units")
    )
    return (
        documents.select(
            "station_id", F.inline(F.flatten(F.array_compact(lengths))), target_units
        )
        .filter(F.isnotnull("sent") & ~F.coalesce(is_in_hours, F.lit(False)))
        .withColumn("value", F.when(F.isnotnull("from_units"), converted))
        .drop("sent")
    )


def _extract_object_fields(
    section: str,
    units: Column,
    struct_col: Column,
    *fields: str,
    pos: Column | None = None
) -> Column:
    index, name = (
        (F.lit(None), F.lit(None)) if pos is None else (pos, struct_col["name"])
    )
    return F.array(
        *(
            F.struct(
                F.lit(section).alias("section"),
                index.cast("int").alias("pos"),
                F.lit(field).alias("field_name"),
                name.cast("string").alias("name"),
                units.alias("from_units"),
                struct_col[field].alias("sent"),
            )
            for field in fields
        )
    )


def _extract_entry_fields(
    section: str, units: Column, entries: Column, *fields: str
) -> Column:
    return F.flatten(
        F.transform(
            entries,
            lambda entry, pos: _extract_object_fields(
                section, units, entry, *fields, pos=pos
            ),
        )
    )
