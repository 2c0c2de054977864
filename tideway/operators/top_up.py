"""Plan the incremental requests that bring stored readings up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.times import MINUTES_PER_DAY, format_bound, from_epoch_minutes
from tideway.operators.requests import validate_requests, with_block_count
from tideway.operators.series import SERIES_KEY, READING_KEY, normalize_readings
from tideway.patterns.ordered import find_runs
from tideway.patterns.slices import with_slice


def top_up_requests(readings: DataFrame, rules: DataFrame, as_of: Column) -> DataFrame:
    """Build a validated GMT request per series, ``reason`` and period, ignoring readings after ``as_of``.

    A ``tail`` period runs from a series' last non-null value (or its first timestamp, if all are null) to ``as_of``.
    An ``unverified`` period is a run of water levels that have not been verified yet.
    """
    stored = normalize_readings(readings).filter(F.col("t") <= as_of)
    periods = _find_trailing_gaps(stored, as_of).unionByName(
        _find_unverified_periods(stored, rules)
    )
    requests = periods.select(
        *SERIES_KEY,
        "reason",
        format_bound("first").alias("begin_date"),
        format_bound("last").alias("end_date"),
        F.lit("gmt").alias("time_zone"),
        F.lit(None).cast("string").alias("interval_code"),
        as_of.alias("submitted_at"),
    )
    return with_block_count(validate_requests(requests, rules))


def _find_trailing_gaps(readings: DataFrame, as_of: Column) -> DataFrame:
    gap_start = F.coalesce(
        F.max(F.when(F.isnotnull("v"), F.col("t"))), F.min("t")
    ).alias("first")
    gaps = readings.groupBy(*SERIES_KEY).agg(gap_start).filter(F.col("first") < as_of)
    return gaps.withColumns({"last": as_of, "reason": F.lit("tail")})


def _find_unverified_periods(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find unverified runs, split at verified readings and, to avoid wasted API calls, at gaps longer than a block."""
    is_unverified = ~F.bool_or(F.col("q").eqNullSafe("v"))
    statuses = (
        readings.filter(F.col("product") == "water_level")
        .groupBy(*READING_KEY)
        .agg(is_unverified.alias("waits"))
    )
    joined = statuses.join(
        F.broadcast(rules.select("product", "block_days")), "product"
    )
    max_gap = F.col("block_days") * MINUTES_PER_DAY
    runs = find_runs(
        with_slice(joined), [*SERIES_KEY, "block_days"], F.col("waits"), max_gap=max_gap
    ).filter("label")
    bounds = (from_epoch_minutes(name).alias(name) for name in ("first", "last"))
    return runs.select(*SERIES_KEY, *bounds, F.lit("unverified").alias("reason"))
