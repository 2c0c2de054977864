"""Serve requests from stored data and fetch only the blocks that it does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.times import MINUTES_PER_DAY, epoch_minutes, minutes_between
from tideway.operators.answers import request_status
from tideway.operators.download import STATION_PRODUCT_KEY
from tideway.operators.records import ARRIVAL_ORDER, number_field, text_field
from tideway.operators.requests import interval_minutes, split_ranges, with_block_count
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.staging import evaluate_once
from tideway.sources.transport import BLOCK_KEY


def assign_to_blocks(stored: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Add ``block_no`` to the stored rows of ``valid_requests``. A row on a boundary is assigned to both blocks."""
    plans = Lookup(
        with_block_count(valid_requests).select(
            "request_id", "begin_ts", "block_days", "n_blocks"
        ),
        "request_id",
    )
    block_offset = minutes_between("begin_ts", "t") / (
        F.col("block_days") * MINUTES_PER_DAY
    )
    bounds = (
        F.least(F.greatest(bound, F.lit(0)), F.col("n_blocks") - 1)
        for bound in (F.ceil(block_offset) - 1, F.floor(block_offset))
    )
    block_no = F.explode(F.sequence(*bounds).cast("array<int>")).alias("block_no")
    # Detecting skewed requests up front would compute the stored rows twice, so leave skew handling to AQE.
    return plans.join(stored, spread_by=None).select(*stored.columns, block_no)


def plan_blocks(valid_requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every block with a ``cached`` flag and ``n_stored``, its distinct timestamp count in ``stored``.

    ``stored`` is the output of :func:`assign_to_blocks`. A block is cached if no gap between its timestamps
    exceeds the product's sampling interval and the gaps at both ends are shorter than that interval.
    A block has at most one timestamp per minute, so they are safe to collect into an array.
    """
    timestamps = stored.groupBy(*BLOCK_KEY).agg(
        F.sort_array(F.collect_set(epoch_minutes("t"))).alias("sorted")
    )
    gaps = F.transform(
        "minutes", lambda minute, index: minute - F.get("minutes", index - 1)
    )
    coverage = evaluate_once(timestamps, minutes=F.col("sorted")).select(
        *BLOCK_KEY,
        F.size("minutes").alias("n_stored"),
        F.array_min("minutes").alias("first"),
        F.array_max("minutes").alias("last"),
        F.array_max(gaps).alias("widest"),
    )
    start_gap = F.col("first") - epoch_minutes("block_begin")
    end_gap = epoch_minutes("block_end") - F.col("last")
    is_cached = F.coalesce(
        F.greatest("widest", start_gap + 1, end_gap + 1) <= _step_minutes(),
        F.lit(False),
    )
    return (
        split_ranges(valid_requests)
        .join(coverage, BLOCK_KEY, "left")
        .withColumn("cached", is_cached)
        .drop("first", "last", "widest")
    )


def merge_cached_and_fetched(
    plan: DataFrame, stored: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per request and timestamp, preferring cached blocks' ``stored`` rows to fetched ``records``.

    ``origin`` identifies the source. Both sources populate the common columns, and fetched records
    also keep all their ``fields``.
    """
    cached = Lookup(plan.filter("cached").select(*BLOCK_KEY), *BLOCK_KEY).join(
        stored, "semi", spread_by=None
    )
    fetched = records.filter(F.isnotnull("t")).select(
        *("request_id", "t", *STATION_PRODUCT_KEY, *ARRIVAL_ORDER, "fields"),
        *map(number_field, ("v", "s", "d", "g")),
        text_field("f"),
        text_field("ty").alias("label"),
        "origin" if "origin" in records.columns else F.lit("fetched").alias("origin"),
    )
    combined = cached.withColumn("origin", F.lit("stored")).unionByName(
        fetched, allowMissingColumns=True
    )
    order = [F.desc("origin"), F.asc_nulls_last("t_gmt"), *ARRIVAL_ORDER, "label"]
    return first_row_per_key(combined, ["request_id", "t"], order).drop(*ARRIVAL_ORDER)


def summarize_cached_status(
    validated_requests: DataFrame, plan: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each request's status, counting a cached block as a successful response with ``n_stored`` records."""
    cached = plan.filter("cached").selectExpr(
        "request_id", "'ok' AS outcome", "n_stored AS n_records"
    )
    status = request_status(
        validated_requests,
        cached.union(responses.select(cached.columns)),
        *STATION_PRODUCT_KEY,
    )
    counts = cached.groupBy("request_id").agg(
        F.count("*").cast("int").alias("n_cached")
    )
    return status.join(counts, "request_id", "left").fillna({"n_cached": 0})


def _step_minutes() -> Column:
    """Return the maximum interval, in minutes, between consecutive values of a complete response."""
    product = F.col("product")
    is_daily = product.isin("daily_mean", "high_low") | F.col("interval_code").isin(
        "hilo", "max_slack"
    )
    return (
        F.when(product == "monthly_mean", 31 * MINUTES_PER_DAY)
        .when(is_daily, MINUTES_PER_DAY)
        .when(product == "hourly_height", 60)
        .when(product == "one_minute_water_level", 1)
        .otherwise(interval_minutes(6))
    )
