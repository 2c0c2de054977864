"""Stores for fetched data: a resumable download and a permanent series archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.answers import classify_answers
from tideway.operators.records import (
    ARRIVAL_ORDER,
    extract_records,
    number_field,
    text_field,
)
from tideway.operators.requests import normalize_arguments, split_ranges
from tideway.operators.responses import is_ok
from tideway.operators.series import READING_KEY
from tideway.patterns.staging import checkpoint, run_concurrently
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.output import Output
from tideway.sources.transport import BLOCK_KEY, Transport
from tideway.sources.waves import NOT_BEFORE
from tideway.stores.readings import SLOT_SCHEMA, get_archive_table, with_year


class ResumableDownload:
    """A bulk download that can be interrupted at any point and resumed from its output directory alone.

    A block is finished once a successful response is stored for it. That happens only after its records are
    written to the series table, and that write is idempotent, so an interruption cannot lose or duplicate rows.
    """

    def __init__(self, output: Output):
        self.answers = KeyedTable(
            output.spark,
            output.path("answers"),
            f"""request_id bigint, block_no int, fetched_at timestamp_ntz, outcome string, status int, body string,
                {NOT_BEFORE} timestamp_ntz""",
            [*BLOCK_KEY, "fetched_at", "outcome"],
        )
        self.series = KeyedTable(
            output.spark,
            output.path("series"),
            "request_id bigint, t timestamp_ntz, block_no int, pos int, fields map<string,string>",
            ["request_id", "t"],
            time="t",
        )

    def load(self, valid_requests: DataFrame, transport: Transport) -> DataFrame:
        """Fetch the failed and unstarted blocks, and return all blocks with a ``reused`` flag.

        Each wave of calls is persisted before the next starts, so an interruption loses at most one wave.
        A wave spans a range of requests, or a time range within a long request, so it touches only its own key
        range of the store. A block deferred by the service waits for its retry time, even after a restart.
        """
        plan = checkpoint(self._flag_finished(split_ranges(valid_requests), "reused"))
        for wave in transport.series_in_waves(plan.filter(~F.col("reused"))):
            responses = checkpoint(
                classify_answers(wave.filter(F.isnotnull("fetched_at")))
            )
            self.series.keep_first(
                extract_records(responses).filter(F.isnotnull("t")), *ARRIVAL_ORDER
            )
            self.answers.insert(responses)
        return plan

    def read(self) -> DataFrame:
        """Return the series downloaded so far: one record per request and timestamp, from the lowest block number."""
        return self.series.read()

    def report(self, plan: DataFrame) -> DataFrame:
        """Summarize reused, fetched and missing blocks and stored rows per request, for a ``plan`` from :meth:`load`."""
        block_counts = (
            self._flag_finished(plan.drop(NOT_BEFORE), "finished")
            .groupBy("request_id")
            .agg(
                F.count_if("reused").cast("int").alias("blocks_reused"),
                F.count_if(~F.col("reused")).cast("int").alias("blocks_fetched"),
                F.count_if(~F.col("finished")).cast("int").alias("blocks_missing"),
            )
        )
        series_aggs = (
            F.count("*").alias("n_rows"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )
        return block_counts.join(
            self.read().groupBy("request_id").agg(*series_aggs), "request_id", "left"
        ).fillna({"n_rows": 0})

    def _flag_finished(self, blocks: DataFrame, flag_column: str) -> DataFrame:
        progress_aggs = F.bool_or(is_ok()).alias(flag_column), F.max_by(
            NOT_BEFORE, "fetched_at"
        ).alias(NOT_BEFORE)
        return blocks.join(
            self.answers.read().groupBy(*BLOCK_KEY).agg(*progress_aggs),
            BLOCK_KEY,
            "left",
        ).fillna({flag_column: False})


class SeriesArchive:
    """Insert-only archive of fetched series, keyed by station, product, bin, datum, units and timestamp.

    Local timestamps are ambiguous, so series in local time are stored in a separate table, keyed by request.
    """

    def __init__(self, output: Output):
        record_schema = "request_id bigint, fetched_at timestamp_ntz, v double, f string, q string, fields map<string,string>"
        self.archive = get_archive_table(output, record_schema)
        local_schema = f"{SLOT_SCHEMA}, {record_schema}, time_zone string"
        self.local = KeyedTable(
            output.spark,
            output.path("local_time_series"),
            local_schema,
            ["request_id", "t"],
            time="t",
        )

    def load(self, records: DataFrame) -> None:
        """Insert records with new keys. Where requests overlap, the earliest submitted takes precedence."""
        timestamped = normalize_arguments(records).filter(F.isnotnull("t"))
        parsed = with_year(timestamped).select(
            "*", number_field("v"), text_field("f"), text_field("q")
        )
        is_gmt = F.col("time_zone") == "gmt"
        run_concurrently(
            records.sparkSession,
            [
                lambda: self.archive.insert(
                    parsed.filter(is_gmt), "submitted_at", "request_id", *ARRIVAL_ORDER
                ),
                lambda: self.local.insert(parsed.filter(~is_gmt), *ARRIVAL_ORDER),
            ],
        )

    def read(self) -> DataFrame:
        """Return the archive. Filters on ``product`` and ``year`` prune partitions."""
        return self.archive.read()

    def as_readings(self) -> DataFrame:
        """Return the archive with the ``readings`` table schema, so that any job on stored series can use it.

        IDs are hashed from the keys and start at 2**62, so delivered readings take precedence over fetched ones.
        """
        reading_id = F.shiftrightunsigned(F.xxhash64(*READING_KEY), 2) + (1 << 62)
        value_columns = "v", *map(number_field, ("s", "d", "g")), "f", "q"
        loaded_at = F.col("fetched_at").alias("loaded_at")
        return self.read().select(
            reading_id.alias("reading_id"), *READING_KEY, *value_columns, loaded_at
        )
