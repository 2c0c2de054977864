"""Detect flood, ebb and slack events, and compute depth-averaged currents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import to_east_north, lookup_first_match
from tideway.functions.text import null_if_empty
from tideway.functions.times import add_minutes, parse_second
from tideway.operators.series import (
    SERIES_KEY,
    get_deduplicated_values,
    normalize_readings,
)
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import find_runs
from tideway.patterns.slices import with_slice


def max_slack(values: DataFrame) -> DataFrame:
    """Find the peak of each ``flood`` and ``ebb``, and each ``slack``, in a series of signed velocities.

    Slack is the first reading of a zero-velocity run, or the first reading after a direct sign change.
    """
    reading = F.struct("t", "v", "reading_id")
    runs = find_runs(
        with_slice(values),
        SERIES_KEY,
        F.signum("v").cast("int"),
        opening=(F.min, reading),
        peak=(
            F.min,
            F.struct((-F.abs("v")).alias("weakness"), reading.alias("reading")),
        ),
    )
    direction = F.col("label")
    is_slack = (direction == 0) | (direction == -F.col("previous.label"))

    def build_event(condition: Column, name: str, reading_col: str) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(name).alias("event"), F.col(reading_col).alias("at")),
        )

    events = F.array(
        build_event(direction > 0, "flood", "peak.reading"),
        build_event(direction < 0, "ebb", "peak.reading"),
        build_event(is_slack, "slack", "opening"),
    )
    event_rows = runs.select(*SERIES_KEY, F.inline(F.array_compact(events)))
    return event_rows.select(*SERIES_KEY, "at.t", "event", "at.v", "at.reading_id")


def subordinate_current_tables(
    readings: DataFrame, predicted_stations: DataFrame
) -> DataFrame:
    """Derive each predicted-current station's events from its reference bin, using time offsets and speed ratios."""
    offset_cols = [
        "reference_bin",
        "flood_minutes",
        "ebb_minutes",
        "slack_minutes",
        "flood_ratio",
        "ebb_ratio",
    ]
    by_reference = predicted_stations.select("reference_id", "station_id", *offset_cols)
    stations = Lookup(
        by_reference.toDF("station_id", "subordinate_id", *offset_cols), "station_id"
    )
    predictions = stations.restrict(
        normalize_readings(readings, "currents_predictions"), spread_by="reading_id"
    )
    events = max_slack(get_deduplicated_values(predictions))

    def select_by_event(flood: Column, ebb: Column, slack: Column) -> Column:
        return (
            F.when(F.col("event") == "flood", flood)
            .when(F.col("event") == "ebb", ebb)
            .otherwise(slack)
        )

    offset_minutes = select_by_event(
        F.col("flood_minutes"), F.col("ebb_minutes"), F.col("slack_minutes")
    )
    velocity = select_by_event(
        F.col("v") * F.col("flood_ratio"), F.col("v") * F.col("ebb_ratio"), F.lit(0.0)
    )
    return (
        stations.join(events, spread_by="t", skewed_like=readings)
        .filter(F.col("bin_num") == F.col("reference_bin"))
        .select(
            F.col("subordinate_id").alias("station_id"),
            "reading_id",
            "event",
            "units",
            add_minutes("t", offset_minutes).alias("t"),
            velocity.alias("v"),
        )
        .dropna(subset=["t", "v"])
    )


def _deployments_by_precedence() -> Column:
    """Parse a meter's deployments and sort them by deployment time descending, breaking ties by list order."""

    def parse_deployment(deployment: Column, index: Column) -> Column:
        return F.struct(
            parse_second(deployment["deployed"]).alias("deployed"),
            (-index).alias("earliness"),
            parse_second(deployment["retrieved"]).alias("retrieved"),
            null_if_empty(deployment["retrieved"]).isNull().alias("is_open"),
            deployment["id"].alias("id"),
        )

    return F.sort_array(F.transform("deployments", parse_deployment), asc=False)


def depth_averaged_currents(
    currents: DataFrame, documents: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Average velocity per meter and timestamp over the bins of known depth, and add the active deployment."""
    meters = Lookup(
        documents.filter(F.array_size("bins") > 0).select(
            "station_id",
            F.col("bins.num").alias("bin_nums"),
            F.col("bins.depth").alias("depths"),
            _deployments_by_precedence().alias("deployments"),
        ),
        "station_id",
    )
    east, north = to_east_north("v", "d")
    averaged = (
        meters.join(
            currents.dropna(subset=["v", "d"]), spread_by="t", skewed_like=skewed_like
        )
        .withColumn(
            "depth",
            lookup_first_match(F.col("bin_nums"), F.col("depths"), F.col("bin_num")),
        )
        .filter(F.isnotnull("depth"))
        .groupBy("station_id", "units", "t")
        .agg(
            F.count("*").alias("n_bins"),
            F.avg(east).alias("east"),
            F.avg(north).alias("north"),
            F.avg("depth").alias("mean_depth"),
        )
    )
    t = F.col("t")
    active_deployments = F.filter(
        "deployments",
        lambda x: (x["deployed"] <= t) & (x["is_open"] | (t < x["retrieved"])),
    )
    with_deployments = meters.join(averaged, spread_by="t", skewed_like=skewed_like)
    return with_deployments.select(
        *averaged.columns, F.get(active_deployments, 0)["id"].alias("deployment_id")
    )
