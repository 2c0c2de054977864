"""Jobs that build station tables from raw metadata responses.

Each station's document comes from its latest valid response.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tideway.functions.times import MINUTES_PER_DAY, add_minutes, timestamp
from tideway.operators import flattening, networks, sections, stations
from tideway.plans.defaults import FIRST_LOAD_UNTIL
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output, stage
from tideway.sources.transport import Transport
from tideway.stores.stations import DocumentStore, HistoryStore, StationRefresher


def refresh_station_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored documents and report the fetch outcomes for each station.

    Maintains ``documents`` and ``documents_quarantine``.
    """
    store = DocumentStore(Output(spark, output))
    store.load(Inputs(spark, data_dir).table("metadata_responses"))
    return store.report()


def refresh_stations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    max_age_days: int = 365,
    first_load_until: str = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Fetch documents only for catalog stations that are new, failed, changed or older than ``max_age_days``.

    Maintains ``catalog``, ``documents``, their quarantine tables, ``entries_seen`` and ``put_off_stations``; see
    :class:`StationRefresher`. A replay first loads the documents logged before ``first_load_until`` and measures
    document age relative to that time.
    """
    inputs = Inputs(spark, data_dir, transport)
    refresher = StationRefresher(Output(spark, output))
    now = timestamp(
        f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}" if transport else first_load_until
    )
    if transport is None:
        refresher.documents.load(
            inputs.table("metadata_responses").filter(F.col("fetched_at") < now)
        )
    return refresher.load(
        inputs.service, add_minutes(now, -max_age_days * MINUTES_PER_DAY)
    )


def refresh_station_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the version history of each station's name and location. Maintains ``history`` and ``sightings``."""
    store = HistoryStore(Output(spark, output))
    store.load(Inputs(spark, data_dir).table("metadata_responses"))
    return store.read()


def build_station_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Build a profile for each station in the metadata log: description, kind and, if available, inventory.

    Writes ``profiles``, ``stations_without_document`` and ``inventory_failures``.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("profiles")
    loaded = stations.open_stations(
        inputs.table("metadata_responses").select("station_id"), inputs.service
    )
    written = out.write_all(
        profiles=loaded.profiles,
        stations_without_document=loaded.without_document,
        inventory_failures=loaded.inventory_failures,
    )
    summary_columns = [
        "station_id",
        "name",
        "lat",
        "lon",
        "kind",
        "inventory_status",
        "n_segments",
        "n_labels",
    ]
    return written["profiles"].select(*summary_columns)


def load_stations_in_units(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport | None = None,
    units: str | None = None,
) -> DataFrame:
    """Return each station's datums, flood thresholds, amplitudes, elevations and depths in metres or feet.

    Each station uses the unit system its document was requested in, unless ``units`` overrides it for all.
    Writes ``station_lengths`` and ``stations_without_document``.
    """
    inputs = Inputs(spark, data_dir, transport)
    out = Output(spark, output).without("station_lengths")
    loaded = stations.open_stations(
        inputs.table("metadata_responses").select("station_id"), inputs.service, units
    )
    written = out.write_all(
        station_lengths=loaded.lengths,
        stations_without_document=loaded.without_document,
    )
    return written["station_lengths"]


def flatten_nested_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten each document into one row per field, with its dotted path and JSON type, without assuming a schema.

    Writes ``flat_documents``, with a row per station and a typed column per field.
    """
    document = F.from_json("body", "stations array<string>")["stations"][0].alias(
        "json"
    )
    documents = Inputs(spark, data_dir).documents.select("station_id", document)
    flattened = stage(flattening.flatten_records(documents, "json"))
    Output(spark, output).write(
        "flat_documents", flattening.to_field_columns(flattened)
    )
    return flattening.to_field_rows(flattened)


def classify_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station by the keys present in its document."""
    return stations.get_station_kinds(Inputs(spark, data_dir).documents)


def extract_station_core_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields common to all station kinds."""
    return stations.select_core_fields(Inputs(spark, data_dir).documents)


def _publish(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write the full table and return only its non-nested columns."""
    written = Output(df.sparkSession, output).write(name, df)
    return written.select(
        *(
            field.name
            for field in written.schema
            if isinstance(field.dataType, AtomicType)
        )
    )


def water_level_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the water level gauges. Writes ``water_level_stations``, which also includes their nested sections."""
    return _publish(
        stations.water_level_stations(Inputs(spark, data_dir).documents),
        "water_level_stations",
        output,
    )


def tide_offset_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the stations whose tides are offsets from a reference station. Writes ``tide_offset_stations``."""
    return _publish(
        stations.tide_offset_stations(Inputs(spark, data_dir).documents),
        "tide_offset_stations",
        output,
    )


def current_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the current meters. Writes ``current_stations``, which also includes their bins and deployments."""
    return _publish(
        stations.current_stations(Inputs(spark, data_dir).documents),
        "current_stations",
        output,
    )


def predicted_current_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the stations with predicted currents and their offsets. Writes ``predicted_current_stations``."""
    df = stations.predicted_current_stations(Inputs(spark, data_dir).documents)
    return _publish(df, "predicted_current_stations", output)


def station_datums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tidal datums of all stations. The result also serves the ``datums`` product."""
    return sections.station_datums(Inputs(spark, data_dir).documents)


def extract_station_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the harmonic constituents of all stations."""
    return sections.extract_constituents(Inputs(spark, data_dir).documents)


def station_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors of all stations with their status and elevation."""
    return sections.station_sensors(Inputs(spark, data_dir).documents)


def extract_station_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the survey benchmarks of all stations with their location, installation date and condition."""
    return sections.extract_benchmarks(Inputs(spark, data_dir).documents)


def station_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nearby stations referenced by each document."""
    return sections.station_neighbors(Inputs(spark, data_dir).documents)


def station_flood_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flood thresholds of all stations, in source units and in metres."""
    return sections.station_flood_levels(Inputs(spark, data_dir).documents)


def station_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product links, notices and disclaimers of all stations."""
    return sections.station_publications(Inputs(spark, data_dir).documents)


def extract_station_bins_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of the depth bins and deployments of all stations."""
    return sections.extract_bins_and_deployments(Inputs(spark, data_dir).documents)


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into coastal networks, the connected components of the neighbor graph."""
    return networks.find_station_networks(Inputs(spark, data_dir).documents)


def trace_datum_control_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gauge's datum control chain to a primary gauge, flagging cycles and broken chains."""
    return networks.resolve_datum_control_chains(Inputs(spark, data_dir).documents)
