"""HTTP transport that calls the live service from the executors. Requires the ``requests`` package."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideway.sources.endpoints import Endpoints
from tideway.sources.files import escape_glob
from tideway.sources.output import Output
from tideway.sources.transport import (
    BACKOFF_SECONDS,
    BLOCK_KEY,
    MAX_ATTEMPTS,
    RETRY_STATUSES,
    ResponseReducer,
)
from tideway.sources.waves import NOT_BEFORE, RetryQueue, iter_waves

_RESPONSE_SCHEMA = f"""attempt int, fetched_at timestamp_ntz, status int, reason string, body string, wait_seconds bigint,
    {NOT_BEFORE} timestamp_ntz"""
_SOAP_HEADERS = {"Content-Type": "text/xml; charset=utf-8", "SOAPAction": '""'}

# Response bodies can be megabytes, so tasks emit small batches and write small files that can be read in parallel.
_RESPONSES_PER_BATCH = 16
_RESPONSES_PER_FILE = 32

# A Retry-After of more than 30 days is treated as a service error. The call fails, and any later run may retry it.
_MAX_WAIT_SECONDS = 30 * 24 * 3600


def _new_session() -> Any:
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "HttpTransport needs the requests package on every executor."
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class HttpTransport:
    """Calls the service with at most ``max_in_flight`` concurrent calls across the cluster.

    Calls are sent in waves of ``calls_per_wave``. Within a wave, each of ``max_in_flight`` tasks makes sequential
    calls over its own connection pool and writes the responses to Parquet in the shared directory. Losing an
    executor therefore repeats only its share of one wave, and parsing can use the whole cluster.

    Tasks sleep through retry delays of up to ``sleep_seconds``. Calls with a longer Retry-After are queued and
    retried between later waves once due. After the last wave, the job waits up to ``patience_seconds`` for queued
    calls. Any that remain keep their failed response, with the earliest retry time in ``not_before``.
    """

    endpoints: Endpoints
    max_in_flight: int = 4
    connect_seconds: float = 5.0
    read_seconds: float = 30.0
    document_units: str = "metric"
    calls_per_wave: int = 2048
    sleep_seconds: float = 60.0
    patience_seconds: float = 600.0
    new_session: Callable[[], Any] = _new_session
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time

    def series(
        self, blocks: DataFrame, reducer: ResponseReducer | None = None
    ) -> DataFrame:
        responses = self.fetch(
            blocks.withColumn("url", self.endpoints.series_url())
        ).drop("url")
        return reducer(responses) if reducer else responses

    def series_in_waves(
        self, blocks: DataFrame, order: Sequence[str] = BLOCK_KEY
    ) -> Iterator[DataFrame]:
        calls = blocks.withColumn("url", self.endpoints.series_url())
        return (
            responses.drop("url")
            for responses in _ManifestFetch(self, calls, order).waves()
        )

    def catalog(self) -> DataFrame:
        call = (
            SparkSession.active()
            .range(1)
            .toDF("area_id")
            .withColumn("url", F.lit(self.endpoints.catalog))
        )
        return _with_response_id(self.fetch(call))

    def metadata(self, stations: DataFrame) -> DataFrame:
        units = F.col("units") if "units" in stations.columns else F.lit(None)
        calls = stations.groupBy("station_id").agg(
            F.coalesce(F.min(units), F.lit(self.document_units)).alias("units")
        )
        return _with_response_id(
            self.fetch(
                calls.withColumn("url", self.endpoints.metadata_url(F.col("units")))
            )
        )

    def metadata_in_waves(self, stations: DataFrame) -> Iterator[DataFrame]:
        units = F.coalesce(
            F.col("units") if "units" in stations.columns else F.lit(None),
            F.lit(self.document_units),
        )
        calls = stations.withColumns(
            {"units": units, "url": self.endpoints.metadata_url(units)}
        )
        return map(
            _with_response_id, _ManifestFetch(self, calls, ["station_id"]).waves()
        )

    def inventory(self, stations: DataFrame) -> DataFrame:
        call_cols = {
            "url": F.lit(self.endpoints.inventory),
            "soap_message": self.endpoints.inventory_message(),
        }
        return _with_response_id(
            self.fetch(stations.select("station_id").distinct().withColumns(call_cols))
        )

    def fetch(self, calls: DataFrame) -> DataFrame:
        """Fetch a response for each call in a manifest: GET its ``url``, or POST its ``soap_message`` if present."""
        return _ManifestFetch(self, calls, ["url"]).deciding_answers()

    def call(
        self,
        session: Any,
        url: str,
        soap_message: str | None = None,
        prior_attempts: int = 0,
        total_wait: int = 0,
    ) -> dict[str, Any]:
        """Start or resume one call, applying the retry policy until it gets a final response or is deferred."""
        for attempt in range(prior_attempts + 1, MAX_ATTEMPTS + 1):
            response, retry_after = self._attempt(session, url, soap_message)
            is_retryable = response["status"] in (None, *RETRY_STATUSES)
            if (
                attempt == MAX_ATTEMPTS
                or not is_retryable
                or retry_after > min(self.sleep_seconds, _MAX_WAIT_SECONDS)
            ):
                break
            delay = (
                math.ceil(retry_after)
                if retry_after > 0
                else BACKOFF_SECONDS[attempt - 1]
            )
            self.sleep(delay)
            total_wait += delay
        now = datetime.fromtimestamp(self.clock(), UTC).replace(tzinfo=None)
        is_deferred = (
            is_retryable and self.sleep_seconds < retry_after <= _MAX_WAIT_SECONDS
        )
        not_before = (
            now + timedelta(seconds=math.ceil(retry_after)) if is_deferred else None
        )
        return {
            **response,
            "attempt": attempt,
            "fetched_at": now,
            "wait_seconds": total_wait,
            NOT_BEFORE: not_before,
        }

    def _attempt(
        self, session: Any, url: str, soap_message: str | None
    ) -> tuple[dict[str, Any], float]:
        timeout = (self.connect_seconds, self.read_seconds)
        try:
            if soap_message is None:
                resp = session.get(url, timeout=timeout)
            else:
                resp = session.post(
                    url,
                    data=soap_message.encode(),
                    headers=_SOAP_HEADERS,
                    timeout=timeout,
                )
        except OSError as error:
            # All requests exceptions inherit from OSError.
            return {
                "status": None,
                "reason": f"{type(error).__name__}: {error}",
                "body": None,
            }, 0
        record = {
            "status": resp.status_code,
            "reason": resp.reason,
            "body": resp.content.decode(errors="replace"),
        }
        return record, _parse_retry_after(
            resp.headers.get("Retry-After", ""), self.clock()
        )


def _with_response_id(answers: DataFrame) -> DataFrame:
    """Add a timestamp-based ``response_id``, so responses from a later wave or run take precedence."""
    return answers.drop("url", "soap_message").withColumn(
        "response_id", F.lit(time.time_ns())
    )


class _ManifestFetch:
    """Fetches one manifest in waves. Calls that already have a ``not_before`` start in the retry queue."""

    def __init__(
        self, transport: HttpTransport, calls: DataFrame, order: Sequence[str]
    ):
        self.transport = transport
        self.order = order
        self.spark = calls.sparkSession
        self.answer = StructType.fromDDL(_RESPONSE_SCHEMA)
        self.schema = StructType(
            calls.drop(NOT_BEFORE).schema.fields + self.answer.fields
        ).toNullable()
        self.folder = Output(self.spark).path("answers")
        self.n_waves = 0
        self.queue = RetryQueue(self.spark, self.schema)
        if NOT_BEFORE in calls.columns:
            self.queue.add(calls.to(self.schema))
        self.calls = calls.to(self.schema).where(F.isnull(NOT_BEFORE))

    def waves(self) -> Iterator[DataFrame]:
        """Yield the responses of each wave. Waves are sent lazily, as the iterator advances."""
        transport = self.transport
        for wave in iter_waves(self.calls, transport.calls_per_wave, *self.order):
            yield self._send(wave)
            yield from self._send_due(transport.clock())
        deadline = transport.clock() + min(
            transport.patience_seconds, _MAX_WAIT_SECONDS
        )
        while self.queue.next <= max(deadline, transport.clock()):
            transport.sleep(max(self.queue.next - transport.clock(), 0))
            yield from self._send_due(max(self.queue.next, transport.clock()))

    def deciding_answers(self) -> DataFrame:
        """Send all waves and return the last response for each call."""
        if not sum(1 for _ in self.waves()):
            return self.queue.waiting()
        return (
            self._read(self.folder)
            .where(~_should_retry_later())
            .unionByName(self.queue.waiting())
        )

    def _send_due(self, now: float) -> Iterator[DataFrame]:
        if self.queue.next <= now:
            yield from map(
                self._send,
                iter_waves(
                    self.queue.take(now), self.transport.calls_per_wave, *self.order
                ),
            )

    def _send(self, wave: DataFrame) -> DataFrame:
        self.n_waves += 1
        wave_dir = f"{self.folder}/{self.n_waves}"
        fetch_partition = partial(
            _fetch_batches, self.transport, to_arrow_schema(self.answer)
        )
        fetched = wave.repartition(self.transport.max_in_flight).mapInArrow(
            fetch_partition, self.schema
        )
        fetched.write.option("maxRecordsPerFile", _RESPONSES_PER_FILE).parquet(wave_dir)
        responses = self._read(wave_dir)
        self.queue.add(responses.where(_should_retry_later()))
        return responses

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            escape_glob(path), recursiveFileLookup=True
        )


def _should_retry_later() -> Column:
    """Build a predicate for deferred calls that have attempts left."""
    return F.isnotnull(NOT_BEFORE) & (F.col("attempt") < MAX_ATTEMPTS)


def _fetch_batches(
    transport: HttpTransport, answer: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Execute each call and overwrite its response columns (``answer``), which are null unless it was deferred."""

    def execute_call(call: dict[str, Any]) -> dict[str, Any]:
        attempts = call["attempt"] or 0
        total_wait = attempts and call["wait_seconds"] + round(
            (call[NOT_BEFORE] - call["fetched_at"]).total_seconds()
        )
        return transport.call(
            session, call["url"], call.get("soap_message"), attempts, total_wait
        )

    with transport.new_session() as session:
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                calls = batch.slice(offset, _RESPONSES_PER_BATCH)
                responses = pa.RecordBatch.from_pylist(
                    list(map(execute_call, calls.to_pylist())), answer
                )
                inputs = calls.drop_columns(answer.names)
                yield pa.record_batch(
                    inputs.columns + responses.columns,
                    inputs.schema.names + answer.names,
                )


def _parse_retry_after(retry_after: str, now: float) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds. Return 0 if it is invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        return parsedate_to_datetime(retry_after).timestamp() - now
    except (ValueError, OverflowError):
        return 0
