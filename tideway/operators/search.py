"""Find and load stations by bounding box, with a failure report that distinguishes failed searches from empty ones."""

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.errors import InvalidRequestError, ServiceError
from tideway.operators.boxes import invalid_boxes, stations_in_boxes
from tideway.operators.catalog import parse_listings, station_catalog
from tideway.operators.responses import (
    is_ok,
    get_latest_failures,
    get_latest_per_outcome,
)
from tideway.operators.stations import OpenedStations, open_stations
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint
from tideway.sources.output import stage
from tideway.sources.transport import Transport

FAILURE_SCHEMA = """stage string, box_id bigint, area_id bigint, station_id string, response_id bigint, status int,
    outcome string, used_older boolean"""

# For each stage's error message: a description of the missing data and the ID column that identifies it.
_STAGE_SUBJECTS = {
    "box": ("the stations of box", "box_id"),
    "catalog": ("the station list of area", "area_id"),
    "metadata": ("the description of station", "station_id"),
    "inventory": ("the inventory of station", "station_id"),
}


@dataclass(frozen=True)
class SearchResult:
    """The matches for each bounding box (``hits``), the loaded stations (``opened``) and all ``failures``."""

    hits: DataFrame
    opened: OpenedStations
    failures: DataFrame


def search_boxes(
    boxes: DataFrame, transport: Transport, units: str | None = None
) -> SearchResult:
    """Search all bounding boxes and load each matching station once. Failures do not stop other searches or stations.

    A failed area is reported once, and a failed station once for every box that contains it.
    """
    catalog, area_failures = read_catalog(transport)
    hits = stage(stations_in_boxes(catalog, boxes))
    stations = open_stations(hits.select("station_id"), transport, units)
    failure_lookup = Lookup(get_station_failures(stations).drop("box_id"), "station_id")
    station_failures = failure_lookup.join(
        hits.select("box_id", "station_id"), spread_by="box_id"
    )
    box_failures = _build_failure_report(
        "box",
        invalid_boxes(boxes)
        .select("box_id")
        .withColumn("outcome", F.lit("invalid_box")),
    )
    return SearchResult(
        hits,
        stations,
        box_failures.unionByName(area_failures).unionByName(station_failures),
    )


def read_catalog(transport: Transport) -> tuple[DataFrame, DataFrame]:
    """Return the entries of each area's latest successful listing, and a report of areas whose latest call failed."""
    listings = checkpoint(
        get_latest_per_outcome(parse_listings(transport.catalog()), "area_id")
    )
    return station_catalog(listings.filter(is_ok())), _build_failure_report(
        "catalog", get_latest_failures(listings, "area_id")
    )


def get_station_failures(stations: OpenedStations) -> DataFrame:
    """Report the stations whose latest metadata or inventory call failed or has no recorded response."""
    return _build_failure_report("metadata", stations.metadata_failures).union(
        _build_failure_report("inventory", stations.inventory_failures)
    )


def warn_or_raise(failures: DataFrame, strict: bool) -> None:
    """Warn about failures that have no fallback response. If ``strict``, raise for all but inventory failures."""
    summary = (
        failures.filter("NOT used_older")
        .groupBy("stage")
        .agg(F.count("*"), F.min(F.struct(*failures.columns)))
    )
    failures_by_stage = {
        stage_name: (count, example) for stage_name, count, example in summary.collect()
    }
    for stage_name in filter(failures_by_stage.__contains__, _STAGE_SUBJECTS):
        (subject, key), (count, example) = (
            _STAGE_SUBJECTS[stage_name],
            failures_by_stage[stage_name],
        )
        message = f"Could not get {subject} {example[key]}: {example.outcome}, status {example.status} ({count} in all)"
        if strict and stage_name != "inventory":
            raise (InvalidRequestError if stage_name == "box" else ServiceError)(
                message
            )
        warnings.warn(message, RuntimeWarning, stacklevel=3)


def _build_failure_report(stage_name: str, failures: DataFrame) -> DataFrame:
    report = failures.withColumn("stage", F.lit(stage_name)).to(
        StructType.fromDDL(FAILURE_SCHEMA)
    )
    is_response_missing = F.isnotnull("station_id") & F.isnull("response_id")
    outcome = F.when(is_response_missing, "no_response").otherwise(F.col("outcome"))
    return report.withColumn("outcome", outcome).fillna({"used_older": False})
