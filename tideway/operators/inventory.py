"""Parse station data availability periods from the inventory service's SOAP responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.times import minutes_between, parse_minute
from tideway.operators.responses import RESPONSE_COLUMNS, call_outcome, failed_answers
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.staging import evaluate_once

_ENVELOPE_SCHEMA = """
    Body struct<
        DataInventory struct<station struct<parameter array<struct<_name string, _first string, _last string>>>>,
        Fault struct<faultstring string>>,
    _corrupt_record string"""
_XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}

# The XML parser ignores trailing content after the root element. This pattern matches the root's first end tag
# outside comments and CDATA, and allows only whitespace, comments and processing instructions after it.
_XML_MISC_PATTERN = (
    r"(?:[ \t\r\n]++|<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?])[^\s?].*?\?>)"
)
_SINGLE_ENVELOPE_PATTERN = (
    rf"(?s)\A\x{{FEFF}}?(?:<\?xml\s.*?\?>)?+(?:{_XML_MISC_PATTERN}|<!DOCTYPE[^>]*+>)*+<((?:[^\s:>]++:)?Envelope)[\s>]"
    rf"(?:[^<]++|{_XML_MISC_PATTERN}|<!\[CDATA\[.*?]]>|<(?!/\1\s*>))*+</\1\s*>{_XML_MISC_PATTERN}*+\z"
)


def is_eligible() -> Column:
    """Check that ``station_id`` is exactly seven digits, the only format the inventory service accepts."""
    return F.col("station_id").rlike(r"\A[0-9]{7}\z")


def inventory_eligible(stations: DataFrame) -> DataFrame:
    """Filter to stations whose ids the inventory service accepts."""
    return stations.filter(is_eligible())


def get_latest_inventories(responses: DataFrame) -> DataFrame:
    """Return the latest response for each eligible station, with ``outcome``, ``fault`` and ``segments``.

    Coverage becomes stale, so a failed response never falls back to an older one. Only the latest
    responses are parsed.
    """
    latest = first_row_per_key(
        inventory_eligible(responses), ["station_id"], [F.desc("response_id")]
    )
    is_parseable = (F.col("status") == 200) & F.col("body").rlike(
        _SINGLE_ENVELOPE_PATTERN
    )
    parsed = evaluate_once(
        latest,
        envelope=F.when(
            is_parseable, F.from_xml("body", _ENVELOPE_SCHEMA, _XML_OPTIONS)
        ),
    )
    soap_body = F.when(F.isnull("envelope._corrupt_record"), F.col("envelope.Body"))
    inventory = soap_body["DataInventory"]
    fault = soap_body["Fault"]
    body_outcome = (
        F.when(inventory.isNotNull(), "ok")
        .when(fault.isNotNull(), "fault")
        .otherwise("malformed")
    )
    return parsed.select(
        "station_id",
        *RESPONSE_COLUMNS,
        call_outcome(body_outcome).alias("outcome"),
        fault["faultstring"].alias("fault"),
        inventory["station"]["parameter"].alias("segments"),
    )


def inventory_failures(inventories: DataFrame) -> DataFrame:
    """Return stations whose latest response is a SOAP fault, an error or malformed."""
    return failed_answers(inventories, "station_id", "fault")


def explode_inventory_segments(inventories: DataFrame) -> DataFrame:
    """Return one row per segment, in document order, with its bounds as both raw strings and timestamps."""
    return inventories.select(
        "station_id", F.posexplode("segments").alias("pos", "segment")
    ).select(
        "station_id",
        "pos",
        F.col("segment._name").alias("label"),
        parse_minute("segment._first").alias("first_ts"),
        parse_minute("segment._last").alias("last_ts"),
        F.col("segment._first").alias("first_text"),
        F.col("segment._last").alias("last_text"),
    )


def compute_inventory_coverage(segments: DataFrame) -> DataFrame:
    """Return the start of the first segment and the end of the last, by document order, per station and label."""
    return segments.groupBy("station_id", "label").agg(
        F.min_by("first_text", "pos").alias("start_date"),
        F.max_by("last_text", "pos").alias("end_date"),
        F.count("*").cast("int").alias("n_segments"),
    )


def find_inventory_gaps(segments: DataFrame) -> DataFrame:
    """Find gaps between segments per station and label, which the overall coverage range does not show.

    Each window partition is bounded by the number of segments in a single response.
    """
    preceding_window = (
        Window.partitionBy("station_id", "label")
        .orderBy("first_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.filter(F.isnotnull("label") & (F.col("first_ts") <= F.col("last_ts")))
        .select(
            "station_id",
            "label",
            F.max("last_ts").over(preceding_window).alias("hole_begin"),
            "first_ts",
        )
        .withColumnRenamed("first_ts", "hole_end")
        .withColumn("hole_minutes", minutes_between("hole_begin", "hole_end"))
        .filter(F.col("hole_minutes") > 0)
    )
