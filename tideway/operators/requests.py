"""Validate and normalize raw user requests, and split them into blocks that the service accepts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import DATUMS
from tideway.functions.times import (
    MINUTES_PER_DAY,
    add_minutes,
    format_bound,
    minutes_between,
    parse_bound,
)
from tideway.patterns.ordered import with_preceding_aggregate
from tideway.patterns.slices import slice_of
from tideway.patterns.staging import checkpoint, evaluate_once

# Unit systems and time zones supported by the service. The first of each is the default.
UNIT_SYSTEMS = ("metric", "english")
TIME_ZONES = ("gmt", "lst", "lst_ldt")

ARGUMENT_COLUMNS = [
    "station_id",
    "product",
    "datum",
    "bin_num",
    "interval_code",
    "units",
    "time_zone",
]
RAW_REQUEST_COLUMNS = [
    "request_id",
    "station_id",
    "begin_date",
    "end_date",
    *ARGUMENT_COLUMNS[1:],
]


def parse_request_dates(requests: DataFrame) -> DataFrame:
    """Add both bounds as timestamps and canonical strings, plus ``bad_bound``, the first that fails to parse."""
    parsed = evaluate_once(
        requests, begin_ts=parse_bound("begin_date"), end_ts=parse_bound("end_date")
    )
    return parsed.withColumns(
        {
            "begin_text": format_bound("begin_ts"),
            "end_text": format_bound("end_ts"),
            "bad_bound": F.when(F.isnull("begin_ts"), "begin").when(
                F.isnull("end_ts"), "end"
            ),
        }
    )


def validate_requests(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the parsed bounds, the product's rules, ``is_valid``, and the ``error_code`` of the first failed check.

    Arguments that a product does not need are not validated, and only the datum is case-insensitive.
    """
    needs_datum = F.col("needs_datum")
    interval = F.col("interval_code")
    error_conditions = {
        "missing_station": F.isnull("station_id"),
        "invalid_product": F.isnull("block_days"),
        "missing_datum": needs_datum & F.isnull("datum"),
        "invalid_datum": needs_datum & ~F.upper("datum").isin(*DATUMS),
        "interval_forbidden": F.col("interval_forbidden") & interval.isNotNull(),
        "invalid_interval": F.array_position("allowed_intervals", interval) == 0,
        "missing_bin": F.col("needs_bin") & F.isnull("bin_num"),
        "invalid_units": ~F.col("units").isin(*UNIT_SYSTEMS),
        "invalid_time_zone": ~F.col("time_zone").isin(*TIME_ZONES),
        "invalid_date": F.isnotnull("bad_bound"),
        "reversed_range": F.col("end_ts") < F.col("begin_ts"),
    }
    return (
        parse_request_dates(requests)
        .join(F.broadcast(rules), "product", "left")
        .withColumn(
            "error_code",
            F.coalesce(
                *(
                    F.when(condition, code)
                    for code, condition in error_conditions.items()
                )
            ),
        )
        .withColumn("is_valid", F.isnull("error_code"))
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`validate_requests`, with their raw columns and error code."""
    return validated.filter(~F.col("is_valid")).select(
        *RAW_REQUEST_COLUMNS, "error_code"
    )


def normalize_arguments(valid_requests: DataFrame) -> DataFrame:
    """Normalize arguments to the values the service effectively uses, so that equivalent requests compare equal."""
    return valid_requests.withColumns(
        {
            "datum": F.when(F.col("needs_datum"), F.upper("datum")),
            "bin_num": F.when(F.col("needs_bin"), F.col("bin_num")),
            "units": F.coalesce("units", F.lit(UNIT_SYSTEMS[0])),
            "time_zone": F.coalesce("time_zone", F.lit(TIME_ZONES[0])),
        }
    )


def interval_minutes(default: int) -> Column:
    """Convert ``interval_code`` to minutes: 60 for ``h``, ``default`` if missing, null if not a positive integer."""
    interval = F.col("interval_code")
    # Clamp on overflow, since the maximum long still exceeds any period.
    minutes = F.coalesce(interval.try_cast("long"), F.lit(2**63 - 1))
    return (
        F.when(interval.isNull(), default)
        .when(interval == "h", 60)
        .when(interval.rlike(r"\A0*[1-9]\d*\z"), minutes)
    )


def _block_count() -> Column:
    whole_days = F.floor(minutes_between("begin_ts", "end_ts") / MINUTES_PER_DAY)
    block_days = F.col("block_days")
    return F.when(whole_days <= block_days, 1).otherwise(
        F.floor(whole_days / block_days) + 1
    )


def with_block_count(valid_requests: DataFrame) -> DataFrame:
    """Add ``n_blocks``. Only whole days count, so 31 days and 23 hours still fit one 31-day block."""
    return valid_requests.withColumn("n_blocks", _block_count().cast("int"))


def split_ranges(valid_requests: DataFrame) -> DataFrame:
    """Split each request into one row per block, with ``block_no``, ``block_begin`` and ``block_end``.

    Adjacent blocks share an endpoint. A period that is an exact multiple (two or more) of the block
    length ends with a zero-length block.
    """
    block_minutes = F.col("block_days").cast("long") * MINUTES_PER_DAY
    is_last = F.col("block_no") == F.col("n_blocks") - 1
    return (
        with_block_count(valid_requests)
        .withColumn("block_no", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn(
            "block_begin", add_minutes("begin_ts", F.col("block_no") * block_minutes)
        )
        .withColumn(
            "block_end",
            F.when(is_last, F.col("end_ts")).otherwise(
                add_minutes("block_begin", block_minutes)
            ),
        )
    )


def coalesce_requests(valid_requests: DataFrame) -> DataFrame:
    """Transitively merge requests with the same normalized arguments whose periods overlap or touch.

    Ordered by start time, a request starts a new period if it begins after all earlier requests have ended.
    """
    grouped = checkpoint(
        normalize_arguments(valid_requests)
        .groupBy(*ARGUMENT_COLUMNS, "block_days", "begin_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.min("request_id").alias("request_id"),
            F.count("*").alias("n_requests"),
            F.sum(_block_count()).alias("n_blocks"),
        )
        .withColumn("slice", slice_of("begin_ts"))
    )
    begin = F.col("begin_ts")
    new_period_start = F.when(F.isnull("reach") | (begin > F.col("reach")), begin)
    with_max_end = with_preceding_aggregate(
        grouped, "reach", F.max, "end_ts", keys=ARGUMENT_COLUMNS, order="begin_ts"
    )
    with_last_start = with_preceding_aggregate(
        with_max_end,
        "last_opened",
        F.max,
        new_period_start,
        keys=ARGUMENT_COLUMNS,
        order="begin_ts",
    )
    return (
        with_last_start.withColumn(
            "begin_ts", F.coalesce(new_period_start, "last_opened")
        )
        .groupBy(*ARGUMENT_COLUMNS, "block_days", "begin_ts")
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_blocks").alias("blocks_before"),
        )
        .withColumn("blocks_after", _block_count())
        .select(
            "first_request_id",
            *ARGUMENT_COLUMNS,
            "begin_ts",
            "end_ts",
            "n_requests",
            "blocks_before",
            "blocks_after"
        )
    )


def find_most_requested(requests: DataFrame, one_in: int = 200) -> DataFrame:
    """Find the station and product pairs that receive at least one in ``one_in`` requests, using exact counts."""
    non_null_requests = requests.dropna(subset=["station_id", "product"])
    return (
        non_null_requests.groupBy("station_id", "product")
        .agg(F.count("*").alias("n_requests"))
        .withColumn("n_total", non_null_requests.agg(F.count("*")).scalar())
        .filter(F.col("n_requests") * one_in >= F.col("n_total"))
    )
