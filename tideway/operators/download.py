"""End-to-end download pipeline from a table of requests to series, gap report and status."""

import warnings
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.errors import InvalidRequestError, ServiceError
from tideway.operators.answers import classify_answers, missing_blocks, request_status
from tideway.operators.field_types import coerce_by_product, to_typed_field_rows
from tideway.operators.records import (
    ARRIVAL_ORDER,
    DEDUP_STATUS_COLUMN,
    decode_bodies,
    dedup_first,
    dropped_records,
    explode_with_dedup_status,
    untimed_records,
    with_month_starts,
)
from tideway.operators.requests import (
    rejected_requests,
    split_ranges,
    validate_requests,
)
from tideway.patterns.staging import checkpoint
from tideway.sources.output import stage
from tideway.sources.transport import BLOCK_KEY, Transport

# A request's station and product. Included in records and reports to avoid a lookup by request id.
STATION_PRODUCT_KEY = ("station_id", "product")

_RESPONSE_COLUMNS = (
    "n_blocks",
    "block_begin",
    "block_end",
    "outcome",
    "status",
    "reason",
    "message",
    "suggest_other_product",
)


def fetch_records(
    blocks: DataFrame, transport: Transport
) -> tuple[DataFrame, DataFrame]:
    """Fetch and decode ``blocks`` once. Return the classified responses, without bodies, and all their records."""
    return split_responses_and_records(stage(decode_to_rows(transport.series(blocks))))


def decode_to_rows(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode responses and records into separate columns of one table, so response reports skip the record data."""
    rows = explode_with_dedup_status(decode_bodies(classify_answers(responses)))
    response = F.when(
        F.coalesce("pos", F.lit(0)) == 0,
        F.struct(*_RESPONSE_COLUMNS, "n_records", *passthrough_cols),
    ).alias("answer")
    unparsed_time = F.when(F.isnull("t"), F.col("t_text")).alias("t_text")
    return rows.select(
        *BLOCK_KEY,
        *STATION_PRODUCT_KEY,
        response,
        "pos",
        unparsed_time,
        "t",
        "fields",
        DEDUP_STATUS_COLUMN,
    )


def split_responses_and_records(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the stored output of :func:`decode_to_rows` into responses and records."""
    responses = stored.filter(F.isnotnull("answer.outcome")).select(
        *BLOCK_KEY, *STATION_PRODUCT_KEY, "answer.*"
    )
    return responses, stored.filter(F.isnotnull("pos")).drop("answer")


class Download:
    """Validate requests, fetch every block of the valid ones once, and expose the results.

    A failed block affects only its own time range. With ``strict``, an invalid request raises
    :class:`InvalidRequestError` before anything is fetched, instead of going to ``rejected_requests``. With
    ``month_starts``, monthly means, which have no timestamp, are assigned the start of their month.
    ``records`` holds every record received. ``fetch`` may be the ``fetch_records`` of a ``DownloadCache``.
    """

    def __init__(
        self,
        requests: DataFrame,
        rules: DataFrame,
        transport: Transport,
        strict: bool = False,
        month_starts: bool = False,
        fetch: Callable[
            [DataFrame, Transport], tuple[DataFrame, DataFrame]
        ] = fetch_records,
    ):
        self.checked = checkpoint(validate_requests(requests, rules))
        if strict:
            self._refuse_invalid()
        self.answers, records = fetch(
            split_ranges(self.checked.filter("is_valid")), transport
        )
        self.records = with_month_starts(records) if month_starts else records

    @cached_property
    def series(self) -> DataFrame:
        """The series in long format: one row per request, timestamp and field. Supports any mix of products."""
        return to_typed_field_rows(self.records)

    @cached_property
    def wide_series(self) -> DataFrame:
        """One row per request and timestamp, with a typed column for every field; see :func:`coerce_by_product`."""
        return self.limited_series(None)

    def limited_series(self, max_columns: int | None) -> DataFrame:
        """Return :attr:`wide_series` with columns for each product's most common fields and the rest in a variant."""
        records = self.records.select(
            "request_id",
            *STATION_PRODUCT_KEY,
            "t",
            *ARRIVAL_ORDER,
            "fields",
            DEDUP_STATUS_COLUMN,
        )
        return coerce_by_product(dedup_first(records), max_columns, judged_by=records)

    @property
    def untimed_records(self) -> DataFrame:
        """The records excluded because they have no valid timestamp."""
        return untimed_records(self.records, *STATION_PRODUCT_KEY)

    @property
    def dropped_records(self) -> DataFrame:
        """The records dropped as duplicates of an earlier one with the same timestamp, and how they differ from it."""
        return dropped_records(self.records, *STATION_PRODUCT_KEY)

    @property
    def rejected_requests(self) -> DataFrame:
        """The invalid requests with their ``error_code``."""
        return rejected_requests(self.checked)

    @property
    def missing_blocks(self) -> DataFrame:
        """The time ranges that could not be fetched, with their station and product."""
        return missing_blocks(self.answers, *STATION_PRODUCT_KEY)

    @property
    def status(self) -> DataFrame:
        """The status of each request, with its station and product."""
        return request_status(self.checked, self.answers, *STATION_PRODUCT_KEY)

    def raise_for_status(self) -> None:
        """Raise :class:`ServiceError` if a request produces no series, and warn if one has gaps.

        A request whose records all lack a timestamp counts as ``untimed``.
        """
        timed_requests = (
            self.records.filter(F.isnotnull("t"))
            .select("request_id", F.lit(True).alias("timed"))
            .distinct()
        )
        status = F.when(
            (F.col("n_records") > 0) & F.isnull("timed"), "untimed"
        ).otherwise(F.col("status"))
        status_counts = (
            self.status.join(timed_requests, "request_id", "left")
            .groupBy(status)
            .agg(F.count("*"), F.min("station_id"))
        )
        summary = {
            name: (count, station) for name, count, station in status_counts.collect()
        }
        error_statuses = [
            name
            for name in ("failed", "empty", "untimed", "partial")
            if name in summary
        ]
        if not error_statuses:
            return
        message = ", ".join(f"{summary[name][0]} {name}" for name in error_statuses)
        message += (
            f" request(s), such as that for station {summary[error_statuses[0]][1]}"
        )
        if gap := self.missing_blocks.orderBy(*BLOCK_KEY).first():
            message += f"; station {gap.station_id} lacks {gap.block_begin} to {gap.block_end}: {gap.error}"
        if error_statuses != ["partial"]:
            raise ServiceError(message)
        warnings.warn(message, RuntimeWarning, stacklevel=3)

    def _refuse_invalid(self) -> None:
        example = F.min(F.struct("request_id", "station_id", "error_code"))
        count, first = self.rejected_requests.agg(F.count("*"), example).first()
        if count:
            request_label = f"request {first.request_id} for station {first.station_id}"
            raise InvalidRequestError(
                f"{count} invalid request(s); {request_label}: {first.error_code}"
            )
