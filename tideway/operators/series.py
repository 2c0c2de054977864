"""Deduplicate, select, sample and aggregate stored readings as time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.times import truncate_to_day
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.slices import (
    repartition_by_slice,
    filter_by_slices,
    slice_of,
    slices_between,
    with_join_slice,
)

SERIES_KEY = ["station_id", "product", "bin_num", "datum", "units"]
READING_KEY = [*SERIES_KEY, "t"]

OBSERVED_LEVELS = ("water_level", "hourly_height", "one_minute_water_level")

# Marker column for tables that are already deduplicated, so that deduplication can be skipped.
ALREADY_DEDUPLICATED = "already_counted"

# Number of groups used to pre-merge the per-task sketches of a hot (product, year) key.
_MERGE_TASKS = 256


def normalize_readings(readings: DataFrame, *products: str) -> DataFrame:
    """Filter to the given products (default: all) and uppercase the datum so that series keys match."""
    return _filter_products(readings, products).withColumn("datum", F.upper("datum"))


def _filter_products(readings: DataFrame, products: Sequence[str]) -> DataFrame:
    return readings.filter(F.col("product").isin(*products)) if products else readings


def repartition_by_series_slice(normalized: DataFrame) -> DataFrame:
    """Add ``slice`` to the output of :func:`normalize_readings` and repartition by series and slice.

    Duplicates are rare, so deduplicating before the shuffle would use a lot of memory for little gain.
    """
    return repartition_by_slice(
        normalized.withColumn("slice", slice_of("t")), SERIES_KEY
    )


def deduplicate_readings(
    readings: DataFrame,
    *products: str,
    gathered_by: Sequence[str] = (),
    sliced: bool = False,
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the first reading received for each series and timestamp, even if its value is null.

    Deduplication is sort-based, which buffers each row once. An aggregation would hold it in two hash tables.
    ``sliced`` keeps the ``slice`` from :func:`repartition_by_series_slice`, so that per-slice operations
    need no further shuffle or sort.

    Pass ``gathered_by`` when the readings have been through :func:`normalize_readings` and are already
    partitioned by those columns, which must be derived from the series key and timestamp.
    ``extra_aggs`` are additional aggregates over all rows for a series and timestamp, including duplicates.
    Either option switches to aggregation-based deduplication.
    """
    if ALREADY_DEDUPLICATED in readings.columns:
        deduplicated = normalize_readings(readings, *products).drop(
            ALREADY_DEDUPLICATED
        )
    elif gathered_by:
        deduplicated = _deduplicate_by_aggregation(
            _filter_products(readings, products), gathered_by, extra_aggs
        )
    else:
        partitioned = repartition_by_series_slice(
            normalize_readings(readings, *products)
        )
        deduplicated = (
            _deduplicate_by_aggregation(partitioned, ["slice"], extra_aggs)
            if extra_aggs
            else _deduplicate_by_sort(partitioned)
        )
        return deduplicated if sliced else deduplicated.drop("slice")
    return deduplicated.withColumn("slice", slice_of("t")) if sliced else deduplicated


def _deduplicate_by_sort(df: DataFrame) -> DataFrame:
    deduplicated = first_row_per_key(
        df, [*SERIES_KEY, "slice", "t"], [F.asc_nulls_last("reading_id")]
    )
    return deduplicated.select(
        *dict.fromkeys([*READING_KEY, "reading_id", *df.columns])
    )


def _deduplicate_by_aggregation(
    df: DataFrame, gathered_by: Sequence[str], extra_aggs: dict[str, Column]
) -> DataFrame:
    # Rows with the same reading_id are identical, so min_by can be applied to each column independently.
    keys = list(dict.fromkeys([*READING_KEY, *gathered_by]))
    first_values = {
        name: F.min_by(name, "reading_id")
        for name in df.columns
        if name not in (*keys, "reading_id")
    }
    aggs = {"reading_id": F.min("reading_id")} | first_values | extra_aggs
    return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))


def deduplicate_keeping_column_order(readings: DataFrame, *products: str) -> DataFrame:
    """Return the same rows as :func:`deduplicate_readings`, preserving the column order of ``readings``."""
    if ALREADY_DEDUPLICATED in readings.columns:
        return deduplicate_readings(readings, *products)
    return first_row_per_key(
        repartition_by_series_slice(normalize_readings(readings, *products)),
        [*READING_KEY, "slice"],
        ["reading_id"],
    ).drop("slice")


def get_deduplicated_values(
    readings: DataFrame, *products: str, sliced: bool = False
) -> DataFrame:
    """Apply :func:`deduplicate_readings` and drop null values. Nulls are not filled from later duplicates."""
    return deduplicate_readings(readings, *products, sliced=sliced).filter(
        F.isnotnull("v")
    )


def first_delivered_value(product: str, value_col: str = "v") -> Column:
    """Return an aggregate for ``value_col`` of the first reading of ``product`` received in each group.

    Use it to pair products without a join.
    """
    return F.min_by(value_col, F.when(F.col("product") == product, F.col("reading_id")))


def select_series(readings: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Return the deduplicated readings covered by each valid request, in every stored datum and unit system.

    The time slice is part of the join key, so a request is never compared with a station's
    full history, and unrequested readings are filtered out before the shuffle.
    """
    request_lookup = Lookup(
        valid_requests.select(
            "request_id",
            "station_id",
            "product",
            slices_between("begin_ts", "end_ts").alias("slice"),
            "begin_ts",
            "end_ts",
            F.when(F.col("needs_bin"), F.col("bin_num")).alias("wanted_bin"),
        ),
        "station_id",
        "product",
        "slice",
    )
    deduplicated = deduplicate_readings(filter_by_slices(readings, request_lookup))
    in_period = F.col("t").between(F.col("begin_ts"), F.col("end_ts"))
    in_bin = F.isnull("wanted_bin") | (F.col("wanted_bin") == F.col("bin_num"))
    selected = request_lookup.join(
        with_join_slice(deduplicated), spread_by=None
    ).filter(in_period & in_bin)
    return selected.select("request_id", *readings.drop(ALREADY_DEDUPLICATED).columns)


def minute_of_day() -> Column:
    """Return the number of whole minutes from midnight to ``t``."""
    return F.hour("t") * 60 + F.minute("t")


def on_grid(minutes: int | Column) -> Column:
    """Return whether the minute of day of ``t`` is a multiple of ``minutes``."""
    return minute_of_day() % minutes == 0


def sample_at_interval(series: DataFrame, interval: str | int) -> DataFrame:
    """Downsample to the readings aligned to a grid of ``interval`` minutes (``h`` means 60), without averaging."""
    minutes_str = "60" if interval == "h" else str(interval)
    if not minutes_str.isdecimal() or int(minutes_str) == 0:
        raise ValueError(
            f"The interval must be h or a positive number of minutes, not {interval!r}."
        )
    return series.filter(on_grid(int(minutes_str)))


def daily_mean(series: DataFrame, sliced: bool = False) -> DataFrame:
    """Compute the mean per series and GMT day, with counts that indicate each day's completeness.

    Set ``sliced`` if the readings still have the ``slice`` from deduplication. A day never spans
    slices, so it can then be averaged without a shuffle.
    """
    grouped = series.groupBy(
        *SERIES_KEY,
        *(["slice"] if sliced else []),
        truncate_to_day("t").alias("obs_date"),
    )
    means = grouped.agg(
        F.count("*").alias("n_readings"),
        F.count("v").alias("n_values"),
        F.avg("v").alias("mean_v"),
    )
    return means.drop("slice")


def estimate_level_percentiles(
    values: DataFrame, percentiles: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles per series using a mergeable sketch, with a relative rank error of at most 0.1%."""
    estimates = F.percentile_approx(
        "v", [percentile / 100 for percentile in percentiles], accuracy=2000
    )
    percentile_cols = (
        F.col("estimates")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    )
    aggregated = values.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_values"), estimates.alias("estimates")
    )
    return aggregated.select(*SERIES_KEY, "n_values", *percentile_cols)


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations, station days and readings per product and year, per product, and overall.

    HyperLogLog sketches are built map-side, so readings are never shuffled. The standard error is about 0.6%.
    """
    key_hashes = {
        "n_stations": F.xxhash64("station_id"),
        "n_station_days": F.xxhash64("station_id", truncate_to_day("t")),
        # xxhash64 skips nulls, so add a null flag to distinguish a null datum from a null bin.
        "n_readings": F.xxhash64(*READING_KEY, F.isnull("bin_num")),
    }
    yearly_sketches = (
        normalize_readings(readings)
        .groupBy(
            "product",
            F.year("t").alias("obs_year"),
            F.spark_partition_id() % _MERGE_TASKS,
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, 15).alias(name)
                for name, key in key_hashes.items()
            ),
        )
    )

    def estimate_cardinality(name: str) -> Column:
        # Force a union, because the estimate from an unmerged sketch depends on row order.
        merged = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(name)

    rolled_up = yearly_sketches.rollup("product", "obs_year").agg(
        F.sum("n_rows").alias("n_rows"), *map(estimate_cardinality, key_hashes)
    )
    # A rollup over empty input has no grand total, so add a row of zeros.
    count_cols = ["n_rows", *key_hashes]
    zero_row = readings.sparkSession.range(1, numPartitions=1).select(
        *(F.col("id").alias(name) for name in count_cols)
    )
    with_total = rolled_up.unionByName(zero_row, allowMissingColumns=True)
    return with_total.groupBy("product", "obs_year").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
