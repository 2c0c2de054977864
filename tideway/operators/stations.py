"""Build tables with one row per station from station documents."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.errors import InvalidRequestError
from tideway.operators import inventory
from tideway.operators.documents import parse_documents
from tideway.operators.requests import UNIT_SYSTEMS
from tideway.operators.responses import (
    is_ok,
    get_latest_failures,
    get_latest_per_outcome,
    add_missing_response_failures,
)
from tideway.operators.station_units import station_lengths
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint
from tideway.sources.transport import Transport

_COMMON_COLUMNS = ["station_id", "name", "affiliations", "ports_code", "tide_type"]
_PUBLICATION_COLUMNS = ["products", "notices", "disclaimers"]

# Document fields specific to each station kind, in addition to the common columns.
KIND_FIELDS = {
    "water_level": [
        *(
            "state",
            "tidal",
            "greatlakes",
            "shef_code",
            "zone_code",
            "timezone_corr",
            "observe_dst",
            "storm_surge",
        ),
        *(
            "datums",
            "flood_levels",
            "tidal_constituents",
            "sensors",
            "benchmarks",
            "nearby_stations",
        ),
    ],
    "tide_offset": [
        "state",
        "reference_id",
        "station_type",
        "time_meridian",
        "timezone_corr",
        "tide_pred_offsets",
    ],
    "currents": [
        *(
            "project",
            "project_type",
            "deployed",
            "retrieved",
            "timezone_offset",
            "chart",
            "observe_dst",
        ),
        *("bins", "deployments"),
    ],
    "predicted_currents": [
        "curr_bin",
        "station_type",
        "depth",
        "depth_type",
        "current_pred_offsets",
    ],
}


def _length(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0))


def _position_columns() -> list[Column]:
    """Return the ``lat`` and ``lon`` columns. Both are null if the document is missing either key."""
    has_coordinates = F.array_contains("keys", "lat") & F.array_contains("keys", "lng")
    return [F.when(has_coordinates, F.col(name)).alias(name) for name in ("lat", "lon")]


def _select_by_kind(documents: DataFrame, kind: str) -> DataFrame:
    return documents.filter(F.col("kind") == kind).select(
        *_COMMON_COLUMNS, *KIND_FIELDS[kind], *_PUBLICATION_COLUMNS
    )


def get_station_kinds(documents: DataFrame) -> DataFrame:
    """Return each station's kind, which determines the requests it supports."""
    return documents.select("station_id", "kind")


def select_core_fields(documents: DataFrame) -> DataFrame:
    """Select the fields common to all station kinds, with ``details`` flattened."""
    return documents.select(
        "station_id",
        "kind",
        "name",
        *_position_columns(),
        "details.established",
        "details.removed",
        "details.chart",
        F.col("details.timemeridian").alias("time_meridian"),
        F.col("details.origyear").alias("orig_year"),
        _length("bins").alias("n_bins"),
        _length("deployments").alias("n_deployments"),
    )


def water_level_stations(documents: DataFrame) -> DataFrame:
    """Return water level gauges with their nested sections and per-section entry counts."""
    return _select_by_kind(documents, "water_level").withColumns(
        {
            "n_datums": _length("datums.datums"),
            "n_constituents": _length("tidal_constituents.HarmonicConstituents"),
            "n_sensors": _length("sensors.sensors"),
            "n_benchmarks": _length("benchmarks.benchmarks"),
            "n_nearby": _length("nearby_stations"),
        }
    )


def tide_offset_stations(documents: DataFrame) -> DataFrame:
    """Return stations whose tides are derived from a reference station, with their offsets flattened."""
    stations = _select_by_kind(documents, "tide_offset").select(
        "*", "tide_pred_offsets.*"
    )
    return stations.withColumnRenamed("mode", "offset_mode").drop("tide_pred_offsets")


def current_stations(documents: DataFrame) -> DataFrame:
    """Return current meter stations with their bins and deployments."""
    counts = {"n_bins": _length("bins"), "n_deployments": _length("deployments")}
    return _select_by_kind(documents, "currents").withColumns(counts)


def predicted_current_stations(documents: DataFrame) -> DataFrame:
    """Return stations whose currents are derived from a reference station, with their offsets flattened."""
    return (
        _select_by_kind(documents, "predicted_currents")
        .select("*", "current_pred_offsets.*")
        .drop("current_pred_offsets")
    )


def build_station_profiles(documents: DataFrame, inventories: DataFrame) -> DataFrame:
    """Left join station documents to their inventories. Inventories are best effort, so no station is dropped.

    Kind-specific fields are nested in a struct named after the kind. ``raw_json`` holds the full
    document, ``inventory`` lists the date range of each label, and ``coverage`` maps labels to those ranges.
    """
    inventory_summary = (
        inventory.compute_inventory_coverage(
            inventory.explode_inventory_segments(inventories)
        )
        .groupBy("station_id")
        .agg(
            F.sum("n_segments").cast("int").alias("n_segments"),
            F.sort_array(
                F.collect_list(
                    F.struct("label", "start_date", "end_date", "n_segments")
                )
            ).alias("inventory"),
        )
    )
    ok_inventories = inventories.filter(is_ok()).select(
        "station_id", F.lit("ok").alias("inventory_status")
    )
    fallback_status = F.when(inventory.is_eligible(), "failed").otherwise("ineligible")
    kind_structs = (
        F.when(F.col("kind") == kind, F.struct(*fields)).alias(kind)
        for kind, fields in KIND_FIELDS.items()
    )
    labelled_entries = F.filter(
        F.coalesce("inventory", F.array()), lambda entry: entry["label"].isNotNull()
    )
    return documents.join(
        ok_inventories.join(inventory_summary, "station_id", "left"),
        "station_id",
        "left",
    ).select(
        *_COMMON_COLUMNS,
        *_position_columns(),
        "kind",
        F.coalesce("inventory_status", fallback_status).alias("inventory_status"),
        F.coalesce("n_segments", F.lit(0)).alias("n_segments"),
        _length("inventory").alias("n_labels"),
        F.coalesce("inventory", F.array()).alias("inventory"),
        F.map_from_arrays(labelled_entries["label"], labelled_entries).alias(
            "coverage"
        ),
        "details",
        *_PUBLICATION_COLUMNS,
        *kind_structs,
        F.get_json_object("body", "$.stations[0]").alias("raw_json"),
    )


class OpenedStations:
    """Results and failures of :func:`open_stations`. Inventories are fetched lazily."""

    def __init__(self, requested_stations: DataFrame, transport: Transport):
        self._asked = requested_stations
        self._transport = transport
        parsed = parse_documents(transport.metadata(requested_stations), "units")
        self._answers = checkpoint(get_latest_per_outcome(parsed, "station_id"))
        self._documents = self._answers.filter(is_ok())

    @property
    def profiles(self) -> DataFrame:
        """Station profiles, with each section in its original units; see :func:`build_station_profiles`."""
        return build_station_profiles(self._documents, self._inventories)

    @property
    def lengths(self) -> DataFrame:
        """Heights and depths from each station's document, in its requested units; see :func:`station_lengths`."""
        with_requested_units = Lookup(
            self._asked.toDF("station_id", "wanted"), "station_id"
        ).join(self._documents, spread_by=None)
        return station_lengths(
            with_requested_units.withColumn("units", F.coalesce("wanted", "units"))
        )

    @property
    def metadata_failures(self) -> DataFrame:
        """Stations whose latest metadata call failed or is missing. ``used_older`` marks fallback to an older document."""
        failures = get_latest_failures(self._answers, "station_id")
        return add_missing_response_failures(
            failures, self._asked, self._answers, "station_id"
        ).fillna({"used_older": False})

    @property
    def without_document(self) -> DataFrame:
        """Stations with no usable document, with the status and outcome of their latest call."""
        return self.metadata_failures.filter("NOT used_older").drop("used_older")

    @property
    def inventory_failures(self) -> DataFrame:
        """Opened stations that are eligible for an inventory but have none."""
        failures = inventory.inventory_failures(self._inventories)
        return add_missing_response_failures(
            failures,
            inventory.inventory_eligible(self._documents),
            self._inventories,
            "station_id",
        )

    @cached_property
    def _inventories(self) -> DataFrame:
        responses = self._transport.inventory(
            inventory.inventory_eligible(self._documents)
        )
        return checkpoint(inventory.get_latest_inventories(responses))


def open_stations(
    stations: DataFrame, transport: Transport, units: str | None = "metric"
) -> OpenedStations:
    """Fetch the document for each ``station_id``, then the inventory for each eligible station with a document.

    A station's ``units`` column, if set, overrides the ``units`` argument. If neither is set, the unit system
    requested by the transport is kept. If a station is listed with both systems, ``english`` takes precedence.
    """
    if units not in (None, *UNIT_SYSTEMS):
        raise InvalidRequestError(
            f"Units must be one of {UNIT_SYSTEMS}, not {units!r}."
        )
    units_override = (
        F.when(F.col("units").isin(*UNIT_SYSTEMS), F.col("units"))
        if "units" in stations.columns
        else F.lit(None)
    )
    requested_units = (
        F.coalesce(F.min(units_override), F.lit(units)).cast("string").alias("units")
    )
    return OpenedStations(
        stations.groupBy("station_id").agg(requested_units), transport
    )
