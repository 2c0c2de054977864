"""Cache of downloaded records and the periods they cover, so that no period is fetched twice."""

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.times import (
    add_minutes,
    truncate_to_day,
    minutes_between,
    truncate_to_month,
)
from tideway.operators.download import (
    STATION_PRODUCT_KEY,
    split_responses_and_records,
    decode_to_rows,
)
from tideway.operators.records import (
    ARRIVAL_ORDER,
    DEDUP_STATUS_COLUMN,
    STRAY,
    standing,
    with_month_starts,
)
from tideway.operators.requests import ARGUMENT_COLUMNS, normalize_arguments
from tideway.operators.responses import is_ok
from tideway.operators.sharing import with_leaders
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.staging import checkpoint
from tideway.sources.files import escape_glob
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.output import Output, stage
from tideway.sources.transport import BLOCK_KEY, Transport
from tideway.sources.waves import NOT_BEFORE, with_waves

_CALL_SCHEMA = """station_id string, product string, datum string, bin_num int, interval_code string, units string,
    time_zone string"""
# Response columns that the cache needs in addition to those every download carries.
_PASSTHROUGH_COLUMNS = (
    *ARGUMENT_COLUMNS[len(STATION_PRODUCT_KEY) :],
    "needs_datum",
    "needs_bin",
    "attempt",
    "fetched_at",
    NOT_BEFORE,
)
# These products are precomputed, so their responses are final even for future dates.
_PREDICTION_PRODUCTS = ("predictions", "currents_predictions")
# The cache is keyed by station and time, so this order limits each wave to its own key range.
_WAVE_ORDER = (*STATION_PRODUCT_KEY, "block_begin", *BLOCK_KEY)


def _call() -> Column:
    """Pack the normalized arguments into a single null-safe join key."""
    return F.struct(*ARGUMENT_COLUMNS).alias("call")


def _zip_periods(starts: Column, ends: Column) -> Column:
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("last")),
    )


def _find_gaps(start: Column, end: Column, periods: Column) -> Column:
    """Return the gaps that the sorted, disjoint ``periods`` leave between ``start`` and ``end``."""
    overlapping = F.filter(
        periods, lambda period: (period["first"] <= end) & (start <= period["last"])
    )
    candidates = _zip_periods(
        F.concat(F.array(start), overlapping["last"]),
        F.concat(overlapping["first"], F.array(end)),
    )
    gaps = F.filter(candidates, lambda gap: gap["first"] < gap["last"])
    return F.when(F.array_size(overlapping) > 0, gaps).otherwise(
        _zip_periods(F.array(start), F.array(end))
    )


def _merge_adjacent_gaps(gaps: Column) -> Column:
    """Merge sorted ``gaps`` that share an endpoint."""
    first_in_group = F.filter(
        gaps, lambda gap, i: ~gap["first"].eqNullSafe(F.get(gaps, i - 1)["last"])
    )
    last_in_group = F.filter(
        gaps, lambda gap, i: ~gap["last"].eqNullSafe(F.get(gaps, i + 1)["first"])
    )
    return _zip_periods(first_in_group["first"], last_in_group["last"])


class PeriodIndex:
    """Index of the fetched periods for each set of normalized arguments. Both bounds are inclusive.

    Each row holds the disjoint periods of one argument set within one calendar year. This makes a lookup
    an equi-join regardless of the length of the history, and keeps the row size bounded.
    """

    def __init__(self, output: Output):
        schema = f"{_CALL_SCHEMA}, new_year date, periods array<struct<first timestamp_ntz, last timestamp_ntz>>"
        keys = [*ARGUMENT_COLUMNS, "new_year"]
        self.table = KeyedTable(
            output.spark, output.path("fetched_periods"), schema, keys, time="new_year"
        )

    def add(self, blocks: DataFrame) -> None:
        """Record the periods of ``blocks``, merging overlapping or adjacent ones."""
        segments = checkpoint(self._by_year(blocks).distinct())
        self.table.recompute(
            segments,
            lambda stored: self._joined(segments.unionByName(self._unpacked(stored))),
        )

    def flag_covered(self, blocks: DataFrame) -> DataFrame:
        """Add each block's uncached ``gaps`` and a ``covered`` flag that is true when there are none.

        Gaps are sorted and share their ``first`` and ``last`` endpoints with the adjacent periods.
        """
        segments = self._by_year(blocks, *BLOCK_KEY)
        index = Lookup(
            self.table.read(near=segments).select(_call(), "new_year", "periods"),
            "call",
            "new_year",
        )
        segment_gaps = _find_gaps(F.col("first"), F.col("last"), F.col("periods"))
        coverage = (
            index.join(segments.select("*", _call()), "left", spread_by="request_id")
            .groupBy(*BLOCK_KEY)
            .agg(F.sort_array(F.flatten(F.collect_list(segment_gaps))).alias("gaps"))
            .select(
                *BLOCK_KEY,
                (F.size("gaps") == 0).alias("covered"),
                _merge_adjacent_gaps(F.col("gaps")).alias("gaps"),
            )
        )
        return blocks.join(coverage, BLOCK_KEY)

    def read(self) -> DataFrame:
        """Return one row per argument set and period (``first`` to ``last``), split at year boundaries."""
        return self._unpacked(self.table.read()).drop("new_year")

    def with_counts(self, records: DataFrame) -> DataFrame:
        """Return the periods merged across years (``first_t`` to ``last_t``) with the count of ``records`` in each.

        Only segments on a year boundary, at most two per year, share a window partition within an argument set.
        """
        start = F.col("first")
        end = F.col("last")
        t = F.col("t")
        segments = checkpoint(self.read().select(_call(), start, end))
        months = F.explode(
            F.sequence(
                truncate_to_month(start),
                truncate_to_month(end),
                F.expr("INTERVAL 1 MONTH"),
            )
        )
        month_lookup = Lookup(
            segments.withColumn("month", months).filter(
                F.year("month") == F.year(start)
            ),
            "call",
            "month",
        )
        joined = month_lookup.join(
            records.select(_call(), truncate_to_month(t).alias("month"), t),
            spread_by=None,
        )
        in_range = joined.filter(t.between(start, end)).select(
            *segments.columns, F.lit(1).alias("n")
        )
        counts = (
            in_range.union(segments.withColumn("n", F.lit(0)))
            .groupBy(segments.columns)
            .agg(F.sum("n").alias("n"))
        )

        on_year_boundary = F.exists(
            F.array(start, end),
            lambda bound: bound == F.trunc(truncate_to_day(bound), "year"),
        )
        window = Window.partitionBy("call", F.when(~on_year_boundary, start)).orderBy(
            start
        )
        return (
            counts.withColumn(
                "opening", F.when(~start.eqNullSafe(F.lag(end).over(window)), start)
            )
            .withColumn("first_t", F.max("opening").over(window))
            .groupBy("call", "first_t")
            .agg(F.max(end).alias("last_t"), F.sum("n").alias("n_records"))
            .select("call.*", "first_t", "last_t", "n_records")
        )

    @staticmethod
    def _by_year(blocks: DataFrame, *passthrough_columns: str) -> DataFrame:
        def year_start(year: Column) -> Column:
            return F.make_date(year, F.lit(1), F.lit(1))

        years = F.explode(F.sequence(F.year("block_begin"), F.year("block_end")))
        start, end = (
            year_start(F.col("year") + offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        bounds = F.greatest("block_begin", start).alias("first"), F.least(
            "block_end", end
        ).alias("last")
        exploded = normalize_arguments(blocks).withColumn("year", years)
        return exploded.select(
            *passthrough_columns,
            *ARGUMENT_COLUMNS,
            year_start(F.col("year")).alias("new_year"),
            *bounds,
        )

    def _unpacked(self, df: DataFrame) -> DataFrame:
        return df.select(*self.table.keys, F.inline("periods"))

    def _joined(self, segments: DataFrame) -> DataFrame:
        """Merge overlapping or adjacent segments. A window partition has at most one row per minute of a year."""
        keys, start = self.table.keys, F.col("first")
        window = Window.partitionBy(*keys).orderBy("first")
        max_previous_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            segments.groupBy(*keys, "first")
            .agg(F.max("last").alias("last"))
            .withColumn("opens", F.coalesce(start > max_previous_end, F.lit(True)))
            .withColumn("first", F.max(F.when(F.col("opens"), start)).over(window))
            .groupBy(*keys, "first")
            .agg(F.max("last").alias("last"))
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("first", "last"))).alias("periods")
            )
        )


class DeferredCalls:
    """The latest retry time for each call that the service has deferred. It applies across all requests."""

    def __init__(self, output: Output):
        schema = f"{_CALL_SCHEMA}, block_begin timestamp_ntz, block_end timestamp_ntz, {NOT_BEFORE} timestamp_ntz"
        keys = [*ARGUMENT_COLUMNS, "block_begin", "block_end"]
        self.table = KeyedTable(
            output.spark, output.path("put_off_calls"), schema, keys
        )

    def add(self, responses: DataFrame) -> None:
        """Record the retry times of the ``responses`` that specify one."""
        deferred = normalize_arguments(
            responses.filter(F.isnotnull(NOT_BEFORE))
        ).select(*self.table.schema.names)
        if not deferred.isEmpty():
            self.table.merge(deferred, F.struct(F.max(NOT_BEFORE).alias(NOT_BEFORE)))

    def with_times(self, blocks: DataFrame) -> DataFrame:
        """Add the ``not_before`` retry time, which is null if the block's call was never deferred."""
        if not self.table.is_stored():
            return blocks.withColumn(NOT_BEFORE, F.lit(None).cast("timestamp_ntz"))
        join_key = F.struct(*self.table.keys).alias("_key")
        calls = normalize_arguments(
            blocks.withColumn("_as_typed", F.struct(*blocks.columns))
        )
        retry_times = Lookup(
            self.table.read(near=calls.select(*ARGUMENT_COLUMNS)).select(
                join_key, NOT_BEFORE
            ),
            "_key",
        )
        return retry_times.join(
            calls.select("_as_typed.*", join_key), "left", spread_by="request_id"
        ).drop("_key")


class DownloadCache:
    """Read-through cache that serves blocks from earlier downloads with the same normalized arguments.

    Every successful response covers its period, even if empty, so only failed blocks are retried, and never before
    the service allows. Each wave of calls is persisted before the next starts, so an interruption loses at most one.

    Later runs never overwrite a record, but the service still adds and revises recent ones. With ``settle_days``,
    a response is therefore cached only up to that many full days before its fetch date, or up to the month
    before that for monthly means. Blocks that extend past this cutoff are refetched. Predictions are cached in full.

    With ``trim``, a partially covered block is fetched only from its first gap to its last, and the rest is served
    from the cache even if that call fails. Monthly means, at one or two per block, are always fetched in full.

    With ``share``, a block contained in another block of the same run waits until that one is persisted. It is
    fetched only if it still has gaps afterwards, so one request's failed call never causes another to lose data.
    """

    def __init__(
        self,
        output: Output,
        settle_days: int | None = None,
        trim: bool = False,
        share: bool = False,
    ):
        self.periods = PeriodIndex(output)
        self.put_off = DeferredCalls(output)
        self.settle_days = settle_days
        self.trim = trim
        self.share = share
        record_schema = "t timestamp_ntz, is_month boolean, run bigint, request_id bigint, fields map<string,string>"
        keys = [*ARGUMENT_COLUMNS, "t", "is_month"]
        self.records = KeyedTable(
            output.spark,
            output.path("fetched_records"),
            f"{_CALL_SCHEMA}, {record_schema}",
            keys,
            time="t",
        )

    def plan(self, blocks: DataFrame) -> DataFrame:
        """Return the blocks with their ``gaps`` and a ``covered`` flag for those that need no call."""
        return (
            blocks
            if "covered" in blocks.columns
            else checkpoint(self.periods.flag_covered(blocks))
        )

    def gaps(self, blocks: DataFrame) -> DataFrame:
        """Return one row per contiguous uncached period of a block, with the gap and block lengths in minutes."""
        exploded = self.plan(blocks).select(
            "*", F.inline("gaps").alias("gap_begin", "gap_end")
        )
        lengths = (
            minutes_between(f"{prefix}_begin", f"{prefix}_end").alias(
                f"{prefix}_minutes"
            )
            for prefix in ("gap", "block")
        )
        return exploded.select(
            *BLOCK_KEY, *STATION_PRODUCT_KEY, "gap_begin", "gap_end", *lengths
        )

    def pending(self, blocks: DataFrame, calls_per_wave: int) -> DataFrame:
        """Return the pending calls, each with its ``wave`` or, if deferred, its retry time."""
        calls = self._calls(blocks).select(
            *BLOCK_KEY, *STATION_PRODUCT_KEY, "block_begin", "block_end", NOT_BEFORE
        )
        ready_calls = with_waves(
            calls.filter(F.isnull(NOT_BEFORE)), calls_per_wave, *_WAVE_ORDER
        )
        return ready_calls.unionByName(
            calls.filter(F.isnotnull(NOT_BEFORE)), allowMissingColumns=True
        )

    def contents(self) -> DataFrame:
        """Return the cached periods and their record counts; see :meth:`PeriodIndex.with_counts`."""
        return self.periods.with_counts(self.records.read())

    def load(
        self, blocks: DataFrame, transport: Transport
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch and cache the uncovered blocks. Return the latest response for each, and their records."""
        calls = self._calls(blocks)
        temp_output = Output(blocks.sparkSession)
        run_id = time.time_ns()
        for wave_index, wave in enumerate(
            transport.series_in_waves(calls, _WAVE_ORDER)
        ):
            self._keep(
                *split_responses_and_records(
                    temp_output.write(
                        str(wave_index), decode_to_rows(wave, *_PASSTHROUGH_COLUMNS)
                    )
                ),
                run_id,
            )
        deferred = decode_to_rows(
            _as_failed_calls(calls.filter(F.isnotnull(NOT_BEFORE))),
            *_PASSTHROUGH_COLUMNS,
        )
        fetched = temp_output.spark.read.schema(deferred.schema).parquet(
            escape_glob(temp_output.folder), recursiveFileLookup=True
        )
        responses, records = split_responses_and_records(fetched)
        latest = first_row_per_key(
            responses.union(split_responses_and_records(deferred)[0]),
            BLOCK_KEY,
            [F.desc_nulls_last("attempt")],
        )
        return latest.drop(*_PASSTHROUGH_COLUMNS), records

    def fetch_records(
        self, blocks: DataFrame, transport: Transport
    ) -> tuple[DataFrame, DataFrame]:
        """Cached version of :func:`tideway.operators.download.fetch_records`. Covered blocks count as successful.

        Records also carry their ``origin`` (``stored`` or ``fetched``) and the ``source_request_id`` that
        downloaded them. Cached records get block number -1 because they arrived before all others.
        """
        plan = self.plan(blocks)
        if not self.share:
            return self._answer(plan, transport)
        uncovered = checkpoint(with_leaders(plan.filter("NOT covered")))
        leaders, followers = (
            uncovered.filter(F.col("is_leader") == is_leader).select(plan.columns)
            for is_leader in (True, False)
        )
        responses, records = self._answer(
            plan.filter("covered").union(leaders), transport
        )
        if followers.isEmpty():
            return responses, records
        follower_responses, follower_records = self._answer(
            self.plan(followers.drop("covered", "gaps")), transport
        )
        return responses.unionByName(follower_responses), records.unionByName(
            follower_records
        )

    def _answer(
        self, plan: DataFrame, transport: Transport
    ) -> tuple[DataFrame, DataFrame]:
        """Read the cached records for the planned blocks, then fetch the rest."""
        covered = plan.filter("covered")
        cached = stage(
            self._stored_records(plan.filter(F.col("covered") | self._is_trimmed()))
        )
        responses, fetched = self.load(plan, transport)

        cached_counts = cached.groupBy(*BLOCK_KEY).agg(
            F.count("*").cast("int").alias("n_stored")
        )
        cache_hits = covered.select(
            *BLOCK_KEY,
            *STATION_PRODUCT_KEY,
            "n_blocks",
            "block_begin",
            "block_end",
            F.lit("ok").alias("outcome"),
        )
        all_responses = responses.unionByName(
            cache_hits.withColumn("n_records", F.lit(0)), True
        ).join(cached_counts, BLOCK_KEY, "left")
        n_records = F.coalesce(
            F.col("n_records") + F.col("n_stored"), "n_records", "n_stored"
        )
        tagged_cached = cached.withColumns(
            {"block_no": F.lit(-1), "pos": F.lit(0), "origin": F.lit("stored")}
        )
        tagged_fetched = fetched.withColumns(
            {"origin": F.lit("fetched"), "source_request_id": F.col("request_id")}
        )
        return all_responses.withColumn("n_records", n_records).drop(
            "n_stored"
        ), tagged_fetched.unionByName(tagged_cached, True)

    def _calls(self, blocks: DataFrame) -> DataFrame:
        """Return the uncovered blocks with the bounds to request and their ``not_before`` retry time."""
        bounds = {
            name: F.when(self._is_trimmed(), bound).otherwise(F.col(name))
            for name, bound in _get_gap_bounds().items()
        }
        calls = self.plan(blocks).filter("NOT covered").withColumns(bounds).drop("gaps")
        return checkpoint(self.put_off.with_times(calls))

    def _is_trimmed(self) -> Column:
        bounds = _get_gap_bounds()
        return (
            F.lit(self.trim)
            & (F.col("product") != "monthly_mean")
            & (F.array(*bounds) != F.array(*bounds.values()))
        )

    def _keep(self, responses: DataFrame, records: DataFrame, run_id: int) -> None:
        """Persist records before periods, so an interruption never leaves a covered period without its records.

        Within a run the lowest request ID takes precedence in any wave, so the result is independent of wave size.
        """
        self.put_off.add(responses)
        successful = responses.filter(is_ok()).withColumn(
            "until", self._settled_until()
        )
        cutoff = F.col("until")
        call_lookup = Lookup(
            normalize_arguments(successful).select(
                *BLOCK_KEY, *ARGUMENT_COLUMNS, cutoff
            ),
            *BLOCK_KEY,
        )
        monthly_records = with_month_starts(records.filter(F.isnull("t")))
        all_records = records.withColumn("is_month", F.lit(False)).union(
            monthly_records.withColumn("is_month", F.lit(True))
        )
        joined = call_lookup.join(
            all_records.filter(F.isnotnull("t")).drop(*STATION_PRODUCT_KEY),
            spread_by=None,
        )
        settled = joined.filter(cutoff.isNull() | (F.col("t") <= cutoff)).withColumn(
            "run", F.lit(run_id)
        )
        self.records.keep_first(
            settled, F.col("run") == run_id, "request_id", *ARRIVAL_ORDER, bulk=True
        )
        self.periods.add(
            successful.withColumn("block_end", F.least("block_end", cutoff)).filter(
                "block_begin <= block_end"
            )
        )

    def _settled_until(self) -> Column:
        """Return the last minute for which a response is final, or null if the whole response is final."""
        product = F.col("product")
        cutoff_day = F.date_sub(
            truncate_to_day("fetched_at"), F.lit(self.settle_days).cast("int")
        )
        unsettled_from = F.when(
            product == "monthly_mean", truncate_to_month(cutoff_day)
        ).when(~product.isin(*_PREDICTION_PRODUCTS), cutoff_day)
        return add_minutes(unsettled_from.cast("timestamp_ntz"), -1)

    def _stored_records(self, blocks: DataFrame) -> DataFrame:
        """Return the cached records in each block. Monthly means match their whole month and have a null timestamp.

        Records of a trimmed block are marked ``STRAY`` so that they are deduplicated against the fetched ones.
        """
        t, is_month = F.col("t"), F.col("is_month")
        first_day = F.when(
            F.col("product") == "monthly_mean", truncate_to_month("block_begin")
        ).otherwise(truncate_to_day("block_begin"))
        block_days = normalize_arguments(blocks).withColumn(
            "day", F.explode(F.sequence(first_day, truncate_to_day("block_end")))
        )
        block_days = block_days.select(
            _call(),
            "day",
            *BLOCK_KEY,
            "n_blocks",
            "block_begin",
            "block_end",
            "covered",
        )
        day_lookup = Lookup(block_days, "call", "day")
        candidates = self.records.read(
            near=day_lookup.table.select(
                "call.*", F.col("day").cast("timestamp_ntz").alias("t")
            )
        )
        keyed = candidates.select(
            "*", _call(), truncate_to_day(t).alias("day")
        ).withColumnRenamed("request_id", "source_request_id")
        return (
            day_lookup.join(keyed, spread_by=None)
            .filter(is_month | t.between(F.col("block_begin"), F.col("block_end")))
            .withColumn("t", F.when(~is_month, t))
            .withColumn(
                DEDUP_STATUS_COLUMN,
                F.when(F.col("covered"), standing()).otherwise(STRAY),
            )
            .select(
                *BLOCK_KEY,
                *STATION_PRODUCT_KEY,
                "t",
                "fields",
                DEDUP_STATUS_COLUMN,
                "source_request_id",
            )
        )


def _get_gap_bounds() -> dict[str, Column]:
    """Return the narrowest bounds that contain all ``gaps`` of a block."""
    return {
        "block_begin": F.array_min("gaps.first"),
        "block_end": F.array_max("gaps.last"),
    }


def _as_failed_calls(blocks: DataFrame) -> DataFrame:
    """Build placeholder failed calls for deferred blocks, used unless their retry time is reached during the run."""
    null_columns = {
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    }
    reason = F.concat(F.lit("put off until "), F.col(NOT_BEFORE).cast("string"))
    return blocks.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in null_columns.items()}
        | {"reason": reason}
    )
