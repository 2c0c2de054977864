"""Parse station documents from raw metadata responses, using one schema for all station kinds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.payloads import keys_at, value_sql, with_payload
from tideway.operators.responses import RESPONSE_COLUMNS, call_outcome, is_ok
from tideway.patterns.ordered import (
    find_runs,
    first_row_per_key,
    with_range_slices,
    with_preceding_aggregate,
)
from tideway.patterns.staging import checkpoint, evaluate_once

# The flood thresholds that a document can contain, in the same units as its datums.
THRESHOLD_FIELDS = (
    "nos_minor",
    "nos_moderate",
    "nos_major",
    "nws_minor",
    "nws_moderate",
    "nws_major",
    "action",
)

# The first of these keys present in a document, even with a null value, determines the station's kind.
KIND_MARKERS = {
    "datums": "water_level",
    "tidepredoffsets": "tide_offset",
    "bins": "currents",
    "currbin": "predicted_currents",
}

# The document schema: column name, JSON key (case-sensitive) and data type.
DOCUMENT_FIELDS = (
    ("name", "name", "string"),
    ("lat", "lat", "double"),
    ("lon", "lng", "double"),
    ("state", "state", "string"),
    ("affiliations", "affiliations", "string"),
    ("ports_code", "portscode", "string"),
    ("tide_type", "tideType", "string"),
    ("station_type", "type", "string"),
    ("zone_code", "timezone", "string"),
    ("timezone_corr", "timezonecorr", "int"),
    ("observe_dst", "observedst", "boolean"),
    (
        "details",
        "details",
        """struct<id string, established string, removed string, chart string, timemeridian int,
            timezone double, origyear string>""",
    ),
    ("products", "products.products", "array<struct<name string, value string>>"),
    ("notices", "notices.notices", "array<struct<name string, text string>>"),
    (
        "disclaimers",
        "disclaimers.disclaimers",
        "array<struct<name string, text string>>",
    ),
    # Water-level stations
    ("shef_code", "shefcode", "string"),
    ("tidal", "tidal", "boolean"),
    ("greatlakes", "greatlakes", "boolean"),
    ("storm_surge", "stormsurge", "boolean"),
    (
        "datums",
        "datums",
        """struct<units string, epoch string, accepted string, ctrlStation string, LAT double, HAT double,
            datums array<struct<name string, description string, value double>>>""",
    ),
    (
        "flood_levels",
        "floodlevels",
        f"struct<{', '.join(f'{name} double' for name in THRESHOLD_FIELDS)}>",
    ),
    (
        "tidal_constituents",
        "harmonicConstituents",
        """struct<units string, HarmonicConstituents array<struct<number int, name string, description string,
            amplitude double, phase_GMT double, phase_local double, speed double, comments string>>>""",
    ),
    (
        "sensors",
        "sensors",
        """struct<units string, sensors array<struct<sensorID string, name string, status int,
            refdatum string, elevation double, message string, dcp int>>>""",
    ),
    (
        "benchmarks",
        "benchmarks",
        """struct<to_reach string, benchmarks array<struct<designation string, vm int, lat double, lng double,
            description string, published boolean, dateEst string, monumentCond string>>>""",
    ),
    (
        "nearby_stations",
        "nearby.stations",
        "array<struct<id string, name string, stationType string, distance double, lat double, lng double>>",
    ),
    # Tide-offset stations
    ("reference_id", "reference_id", "string"),
    ("time_meridian", "timemeridian", "int"),
    (
        "tide_pred_offsets",
        "tidepredoffsets",
        "struct<mode string, high_minutes int, low_minutes int, high_height double, low_height double>",
    ),
    # Current meters
    ("project", "project", "string"),
    ("project_type", "project_type", "string"),
    ("deployed", "deployed", "string"),
    ("retrieved", "retrieved", "string"),
    ("timezone_offset", "timezone_offset", "string"),
    ("chart", "chart", "string"),
    ("bins", "bins", "array<struct<num int, name string, depth double, size double>>"),
    (
        "deployments",
        "deployments",
        "array<struct<id string, deployed string, retrieved string, orientation string, realtime boolean>>",
    ),
    # Predicted-current stations
    ("curr_bin", "currbin", "int"),
    ("depth", "depth", "double"),
    ("depth_type", "depthType", "string"),
    (
        "current_pred_offsets",
        "currentpredictionoffsets",
        """struct<reference_id string, reference_bin int, flood_minutes int, ebb_minutes int,
            slack_minutes int, flood_ratio double, ebb_ratio double>""",
    ),
)

# A change to any of these fields creates a new station version.
TRACKED_FIELDS = ["name", "lat", "lon", "state"]


def parse_documents(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each metadata response into an ``outcome`` and the document's ``keys``, ``kind`` and fields.

    Fields that are missing or do not match the schema are null. Each body is parsed once, and
    Catalyst prunes unused fields before any shuffle.
    """
    parsed = evaluate_once(with_payload(responses), keys=keys_at(".stations[0]"))
    field_exprs = (
        f"{value_sql(f'.stations[0].{key}', dtype)} AS {name}"
        for name, key, dtype in DOCUMENT_FIELDS
    )
    kind_exprs = (
        F.when(F.array_contains("keys", key), kind)
        for key, kind in KIND_MARKERS.items()
    )
    return parsed.selectExpr(
        "station_id", *passthrough_cols, *RESPONSE_COLUMNS, "keys", *field_exprs
    ).withColumns(
        {
            "outcome": call_outcome(
                F.when(F.isnull("keys"), "malformed").otherwise("ok")
            ),
            "kind": F.coalesce(*kind_exprs, F.lit("unknown")),
        }
    )


def get_latest_documents(responses: DataFrame) -> DataFrame:
    """Return the latest valid document for each station that has one, even if a later refresh failed."""
    return first_row_per_key(
        parse_documents(responses).filter(is_ok()),
        ["station_id"],
        [F.desc("response_id")],
    )


def build_document_report(documents: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per station with its selected response, failure count and ``stale`` flag."""
    response = F.struct("response_id", "fetched_at", "status", "outcome")
    successful = documents.select(
        "station_id",
        response.alias("good"),
        "name",
        F.array_size("keys").alias("n_keys"),
    )
    failed = failures.groupBy("station_id").agg(
        F.max(response).alias("failed"), F.count("*").alias("n_failed")
    )
    return (
        successful.join(failed, "station_id", "full")
        .withColumn("chosen", F.coalesce("good", "failed"))
        .select(
            "station_id",
            "chosen.*",
            "name",
            "n_keys",
            F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
            F.coalesce(
                F.col("failed.response_id") > F.col("good.response_id"), F.lit(False)
            ).alias("stale"),
        )
    )


def build_station_versions(snapshots: DataFrame) -> DataFrame:
    """Build numbered versions with validity periods (SCD Type 2) from successful responses' :data:`TRACKED_FIELDS`."""
    runs = find_runs(
        with_range_slices(snapshots, "station_id", "response_id"),
        ["station_id"],
        F.struct(*TRACKED_FIELDS),
        order="response_id",
        opening=(F.min, F.struct("response_id", "fetched_at")),
    )
    sliced_runs = with_range_slices(runs.drop("previous"), "station_id", "first")
    versions = checkpoint(
        with_preceding_aggregate(
            sliced_runs, "n_before", F.sum, F.lit(1), keys=["station_id"], order="first"
        ).select(
            "station_id",
            (F.coalesce("n_before", F.lit(0)) + 1).cast("int").alias("version_no"),
            "label.*",
            F.col("opening.fetched_at").alias("valid_from"),
            F.col("n_rows").alias("n_documents"),
        )
    )
    end_times = versions.select(
        "station_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["station_id", "version_no"], "left").select(
        "station_id",
        "version_no",
        *TRACKED_FIELDS,
        "valid_from",
        "valid_to",
        "n_documents",
    )
