"""Jobs that maintain the station catalog and run spatial searches on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tideway.operators import boxes, catalog, nearest, search
from tideway.operators.responses import failed_answers
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint
from tideway.plans.defaults import LAT_COORDS, LON_COORDS
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output
from tideway.sources.transport import Transport
from tideway.stores.stations import CatalogStore


def station_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Refresh the station catalog for every area. Maintains ``catalog`` and ``catalog_quarantine``."""
    store = CatalogStore(Output(spark, output))
    store.load(Inputs(spark, data_dir, transport).service.catalog())
    return store.read()


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations added, removed, moved or renamed between catalog snapshots."""
    return catalog.detect_catalog_changes(
        Inputs(spark, data_dir).table("catalog_responses")
    )


def stations_in_bbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    lat_coords: Sequence[float] = LAT_COORDS,
    lon_coords: Sequence[float] = LON_COORDS,
) -> DataFrame:
    """Find catalog entries strictly inside a bounding box. Writes unsearched areas to ``unanswered_areas``."""
    in_bbox = boxes.inside_box(lat_coords, lon_coords)
    listings = checkpoint(
        catalog.get_latest_listings(
            Inputs(spark, data_dir, transport).service.catalog()
        )
    )
    Output(spark, output).write("unanswered_areas", failed_answers(listings, "area_id"))
    return (
        catalog.station_catalog(listings)
        .filter(in_bbox)
        .select("area_id", "pos", "station_id", "lat", "lon")
    )


def stations_in_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the stations in all bounding boxes at once, with their name and kind. Writes ``invalid_boxes``."""
    inputs = Inputs(spark, data_dir)
    search_boxes = inputs.table("search_boxes")
    Output(spark, output).write("invalid_boxes", boxes.invalid_boxes(search_boxes))
    hits = boxes.stations_in_boxes(inputs.catalog, search_boxes)
    station_lookup = Lookup(
        inputs.documents.select("station_id", "name", "kind"), "station_id"
    )
    return station_lookup.join(hits, "left", spread_by="box_id").select(
        *hits.columns, "name", "kind"
    )


def report_search_failures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all bounding box searches, load the matching stations' profiles, and report failures by stage.

    Writes ``failures``, ``hits`` and ``profiles``. With ``strict``, it then raises on an invalid box or a
    missing station list or document, and warns on a missing inventory.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("failures")
    result = search.search_boxes(inputs.table("search_boxes"), inputs.service)
    failures = out.write_all(
        failures=result.failures, hits=result.hits, profiles=result.opened.profiles
    )["failures"]
    if strict:
        search.warn_or_raise(failures, strict)
    return failures


def nearest_gauges(
    spark: SparkSession, data_dir: str, k: int = 3, radius_m: int = 100_000
) -> DataFrame:
    """Find the ``k`` nearest water-level gauges within ``radius_m`` of each non-gauge station."""
    return nearest.find_nearest_gauges(Inputs(spark, data_dir).documents, k, radius_m)
