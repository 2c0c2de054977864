"""The transport interface for calling the service, the retry policy, and a transport that replays response logs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.times import timestamp
from tideway.patterns.lookup import Lookup
from tideway.sources.tables import read_table
from tideway.sources.waves import NOT_BEFORE, iter_waves

BLOCK_KEY = ["request_id", "block_no"]

# Retry policy: the retryable status codes, and the backoff in seconds after the first, second and third
# attempts unless the service sends Retry-After. Calls that get no response are also retried.
RETRY_STATUSES = (429, 500, 502, 503, 504)
BACKOFF_SECONDS = (0, 1, 2)
MAX_ATTEMPTS = len(BACKOFF_SECONDS) + 1

ResponseReducer = Callable[[DataFrame], DataFrame]


class Transport(Protocol):
    """Fetches responses for DataFrames of calls. Failed calls yield rows with an error or null status and never raise.

    Every result has ``fetched_at``, ``status``, ``reason`` and ``body``, and can be read any number
    of times without calling the service again.
    """

    # Batch size: the number of responses to persist before sending more calls.
    calls_per_wave: int

    def series(
        self, blocks: DataFrame, reducer: ResponseReducer | None = None
    ) -> DataFrame:
        """Return each block with its final response, the ``attempt`` that produced it and ``wait_seconds``.

        ``reducer`` replaces ``body`` with only the data the caller needs, before any body is shuffled.
        """

    def series_in_waves(
        self, blocks: DataFrame, order: Sequence[str] = BLOCK_KEY
    ) -> Iterator[DataFrame]:
        """Like :meth:`series`, but yield waves to persist one at a time, each a range of blocks sorted by ``order``.

        The response for a deferred block has its retry time in ``not_before``, and a later wave may return that
        block again. An input block with ``not_before`` set is not fetched before that time.
        """

    def catalog(self) -> DataFrame:
        """Return the station list responses, with ``area_id`` and ``response_id`` (higher is newer)."""

    def metadata(self, stations: DataFrame) -> DataFrame:
        """Return metadata responses per distinct ``station_id``, with ``response_id`` and the requested ``units``."""

    def metadata_in_waves(self, stations: DataFrame) -> Iterator[DataFrame]:
        """Like :meth:`metadata`, but yield waves that each cover a range of ``station_id``.

        ``stations`` must have one row per station, and its other columns are preserved.
        Both ``stations`` and the responses have ``not_before``, as in :meth:`series_in_waves`.
        """

    def inventory(self, stations: DataFrame) -> DataFrame:
        """Return responses listing the data periods of each distinct ``station_id``, with ``response_id``."""


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the response logs in ``data_dir`` to reprocess a download offline.

    ``until`` excludes series responses fetched at or after that time. ``selective`` filters out unrequested
    blocks before the shuffle, which helps when only a few of the logged blocks are requested.
    """

    spark: SparkSession
    data_dir: str
    until: str | None = None
    selective: bool = False
    calls_per_wave: int = 10_000_000

    def series(
        self, blocks: DataFrame, reducer: ResponseReducer | None = None
    ) -> DataFrame:
        log = self._log("series_responses")
        if self.selective:
            log = Lookup(blocks.select(*BLOCK_KEY), *BLOCK_KEY).prefilter(log)
        responses = deciding_answers(reducer(log) if reducer else log)
        if self.until:
            responses = responses.filter(F.col("fetched_at") < timestamp(self.until))
        # Force a sort-merge join: bodies compress so well that their on-disk size looks safe to broadcast.
        return blocks.join(responses.hint("merge"), BLOCK_KEY, "left").fillna(
            {"wait_seconds": 0}
        )

    def series_in_waves(
        self, blocks: DataFrame, order: Sequence[str] = BLOCK_KEY
    ) -> Iterator[DataFrame]:
        """Replay responses in waves, setting ``not_before`` from the logged Retry-After without waiting for it."""
        waves = iter_waves(blocks.drop(NOT_BEFORE), self.calls_per_wave, *order)
        return (
            replace(self, selective=True).series(wave, _with_not_before)
            for wave in waves
        )

    def catalog(self) -> DataFrame:
        return self._log("catalog_responses")

    def metadata(self, stations: DataFrame) -> DataFrame:
        return self._log_of(stations, "metadata_responses")

    def metadata_in_waves(self, stations: DataFrame) -> Iterator[DataFrame]:
        log = self._log("metadata_responses").withColumn(
            NOT_BEFORE, F.lit(None).cast("timestamp_ntz")
        )
        waves = iter_waves(
            stations.drop(NOT_BEFORE, "units"), self.calls_per_wave, "station_id"
        )
        return (
            Lookup(wave, "station_id").join(log, spread_by="response_id")
            for wave in waves
        )

    def inventory(self, stations: DataFrame) -> DataFrame:
        return self._log_of(stations, "inventory_responses")

    def _log(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)

    def _log_of(self, stations: DataFrame, table_name: str) -> DataFrame:
        station_lookup = Lookup(stations.select("station_id").distinct(), "station_id")
        return station_lookup.join(
            self._log(table_name), "semi", spread_by="response_id"
        )


def _with_not_before(log: DataFrame) -> DataFrame:
    is_deferred = F.col("status").isin(*RETRY_STATUSES) & (F.col("retry_after") > 0)
    return log.withColumn(
        NOT_BEFORE,
        F.when(is_deferred, F.expr("fetched_at + INTERVAL 1 SECOND * retry_after")),
    )


def deciding_answers(log: DataFrame) -> DataFrame:
    """Apply the retry policy to the logged attempts and return the final response for each block.

    The final response is the first attempt with a non-retryable status, or else the last attempt within
    ``MAX_ATTEMPTS``. ``wait_seconds`` is the total delay the policy would have applied before that attempt.
    """
    attempt = F.col("attempt")
    status = F.col("status")
    retry_after = F.col("retry_after")
    rank = F.when(~status.isin(*RETRY_STATUSES), attempt).otherwise(
        2 * MAX_ATTEMPTS + 1 - attempt
    )
    final_response = F.min_by(
        F.struct(*log.drop(*BLOCK_KEY, "retry_after", "elapsed_ms").columns), rank
    )
    total_wait = F.lit(0).cast("long")
    for attempt_no, backoff in enumerate(BACKOFF_SECONDS, start=1):
        delay = F.max(
            F.when(attempt != attempt_no, 0)
            .when(retry_after > 0, retry_after)
            .otherwise(backoff)
        )
        total_wait += F.when(final_response["attempt"] > attempt_no, delay).otherwise(0)
    return (
        log.filter(attempt.between(1, MAX_ATTEMPTS))
        .groupBy(*BLOCK_KEY)
        .agg(final_response.alias("answer"), total_wait.alias("wait_seconds"))
        .select(*BLOCK_KEY, "answer.*", "wait_seconds")
    )
