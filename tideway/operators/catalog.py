"""Build each area's station catalog and detect changes between downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.payloads import value_at, with_payload
from tideway.operators.responses import (
    RESPONSE_COLUMNS,
    select_best_responses,
    call_outcome,
    is_ok,
)
from tideway.patterns.ordered import with_range_slices, with_preceding_aggregate
from tideway.patterns.staging import checkpoint, evaluate_once

ENTRIES_SCHEMA = (
    "array<struct<id string, name string, state string, lat double, lng double>>"
)


def parse_listings(responses: DataFrame) -> DataFrame:
    """Parse each catalog response into an ``outcome`` and an array of ``entries``."""
    parsed = evaluate_once(
        with_payload(responses), entries=value_at(".stations", ENTRIES_SCHEMA)
    )
    outcome = call_outcome(F.when(F.isnull("entries"), "malformed").otherwise("ok"))
    return parsed.select(
        "area_id", *RESPONSE_COLUMNS, outcome.alias("outcome"), "entries"
    )


def get_latest_listings(responses: DataFrame) -> DataFrame:
    """Return each area's latest successful response, falling back to its latest failure, which has no entries."""
    return select_best_responses(parse_listings(responses), "area_id")


def station_catalog(listings: DataFrame) -> DataFrame:
    """Return one row per entry, in list order, keeping duplicate ids and entries without an id or coordinates."""
    return (
        listings.select(
            "area_id", F.posexplode("entries").alias("pos", "entry"), "response_id"
        )
        .select("area_id", "pos", "entry.*", "response_id")
        .withColumnsRenamed({"id": "station_id", "lng": "lon"})
    )


def detect_catalog_changes(responses: DataFrame) -> DataFrame:
    """Find stations ``added``, ``removed``, ``moved`` or ``renamed`` since an area's previous successful response."""
    valid_listings = checkpoint(
        parse_listings(responses)
        .filter(is_ok())
        .select("area_id", "response_id", "entries")
    )
    with_previous = with_preceding_aggregate(
        with_range_slices(valid_listings, "area_id", "response_id"),
        "previous",
        F.max,
        F.struct("response_id", "entries"),
        keys=["area_id"],
        order="response_id",
    ).filter(F.isnotnull("previous"))

    def first_entry(condition: Column) -> Column:
        return F.min_by("entry", F.when(condition, F.col("pos")))

    is_old = F.col("pos") < F.col("n_old")
    stations = (
        with_previous.withColumn("n_old", F.array_size("previous.entries"))
        .select(
            "*",
            F.posexplode(F.concat("previous.entries", "entries")).alias("pos", "entry"),
        )
        .filter(F.isnotnull("entry.id"))
        .groupBy(
            "area_id", "slice", "response_id", F.col("entry.id").alias("station_id")
        )
        .agg(first_entry(is_old).alias("old"), first_entry(~is_old).alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    changes = F.array(
        F.when(old.isNull(), "added"),
        F.when(new.isNull(), "removed"),
        F.when(
            in_both
            & ~(old["lat"].eqNullSafe(new["lat"]) & old["lng"].eqNullSafe(new["lng"])),
            "moved",
        ),
        F.when(in_both & ~old["name"].eqNullSafe(new["name"]), "renamed"),
    )
    return stations.select(
        "response_id",
        "station_id",
        F.explode(F.array_compact(changes)).alias("change_type"),
        "area_id",
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
        old["lat"].alias("old_lat"),
        new["lat"].alias("new_lat"),
        old["lng"].alias("old_lon"),
        new["lng"].alias("new_lon"),
    )
