"""Classify API responses to series calls and report missing data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.payloads import (
    PAYLOAD,
    keys_at,
    length_at,
    value_at,
    with_payload,
)
from tideway.functions.times import format_bound, truncate_to_day, format_iso_timestamp
from tideway.operators.requests import (
    ARGUMENT_COLUMNS,
    RAW_REQUEST_COLUMNS,
    split_ranges,
)
from tideway.operators.responses import call_outcome, is_ok
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import evaluate_once
from tideway.sources.transport import BLOCK_KEY, RETRY_STATUSES, Transport

ATTEMPT_KEY = [*BLOCK_KEY, "attempt"]

_OLDER_LEVELS_HINT = (
    "six-minute levels do not reach back as far as hourly_height and high_low"
)


def choose_by_record_key(predictions: Column, data: Column) -> Column:
    """Select the column for the product's record key: ``predictions`` for that product, otherwise ``data``."""
    return F.when(F.col("product") == "predictions", predictions).otherwise(data)


def with_product(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's ``product`` to each logged response, or null if the request is unknown."""
    products = Lookup(requests.select("request_id", "product"), "request_id")
    return products.join(log, "left", spread_by=ATTEMPT_KEY)


def classify_answers(answers: DataFrame) -> DataFrame:
    """Add ``outcome``, ``message``, ``suggest_other_product`` and ``n_records``.

    The outcome is ``ok``, ``transport_error`` (no response), ``http_error`` (status not 200),
    ``api_error`` (the body reports an error) or ``malformed`` (the body has no array of records).
    """
    return _with_outcome(_with_body_summary(answers))


def _with_body_summary(answers: DataFrame) -> DataFrame:
    """Add ``_outline``, a struct summarizing the body with the fields needed to classify it for any product."""
    summary = F.struct(
        F.array_contains(keys_at(""), "error").alias("refused"),
        length_at(".predictions").alias("predictions"),
        length_at(".data").alias("data"),
        value_at(".error.message", "string").alias("message"),
    )
    return evaluate_once(with_payload(answers), _outline=summary).drop(PAYLOAD)


def _with_outcome(summarized: DataFrame) -> DataFrame:
    summary = F.col("_outline")
    outcome = F.col("outcome")
    n_records = choose_by_record_key(summary["predictions"], summary["data"])
    body_outcome = (
        F.when(summary["refused"], "api_error")
        .when(n_records.isNull(), "malformed")
        .otherwise("ok")
    )
    return (
        summarized.withColumns(
            {"message": summary["message"], "outcome": call_outcome(body_outcome)}
        )
        .withColumn(
            "suggest_other_product",
            (outcome == "api_error") & F.col("product").eqNullSafe("water_level"),
        )
        .withColumn("n_records", F.when(outcome == "ok", n_records))
        .drop("_outline")
    )


def fetch_classified_responses(
    valid_requests: DataFrame, transport: Transport
) -> DataFrame:
    """Fetch and classify one response per block of the valid requests."""
    return classify_answers(transport.series(split_ranges(valid_requests)))


def fetch_outcomes(valid_requests: DataFrame, transport: Transport) -> DataFrame:
    """Like :func:`fetch_classified_responses`, but drop each ``body`` as it is read, since reports do not need it."""
    return _with_outcome(
        transport.series(
            split_ranges(valid_requests),
            lambda answers: _with_body_summary(answers).drop("body"),
        )
    )


def missing_blocks(answers: DataFrame, *more_columns: str) -> DataFrame:
    """Build the gap report: one row per failed block, with its time range and an error message."""
    outcome = F.col("outcome")
    hint = F.when(F.col("suggest_other_product"), _OLDER_LEVELS_HINT)
    error = (
        F.when(
            outcome == "transport_error",
            F.concat_ws(": ", F.lit("no answer"), "reason"),
        )
        .when(
            outcome == "http_error",
            F.concat_ws(" ", F.lit("HTTP status"), "status", "reason"),
        )
        .when(
            outcome == "api_error",
            F.concat_ws(" - ", F.lit("the service refused the call"), "message", hint),
        )
        .otherwise("the body is not JSON with an array of records")
    )
    return answers.filter(~is_ok()).select(
        *BLOCK_KEY,
        *more_columns,
        "n_blocks",
        format_iso_timestamp("block_begin").alias("block_begin"),
        format_iso_timestamp("block_end").alias("block_end"),
        "outcome",
        "status",
        error.alias("error"),
    )


def request_status(
    checked_requests: DataFrame, answers: DataFrame, *more_columns: str
) -> DataFrame:
    """Return each request's counts and status: ``invalid``, ``failed``, ``empty``, ``partial`` or ``ok``."""
    counts = answers.groupBy("request_id").agg(
        F.count("*").cast("int").alias("n_blocks"),
        F.count_if(~is_ok()).cast("int").alias("n_failed"),
        F.sum("n_records").alias("n_records"),
    )
    n_failed = F.col("n_failed")
    status = (
        F.when(F.isnotnull("error_code"), "invalid")
        .when(n_failed == F.col("n_blocks"), "failed")
        .when(F.col("n_records") == 0, "empty")
        .when(n_failed > 0, "partial")
        .otherwise("ok")
    )
    return (
        checked_requests.select("request_id", "error_code", *more_columns)
        .join(counts, "request_id", "left")
        .fillna(0, ["n_blocks", "n_failed", "n_records"])
        .withColumn("status", status)
        .select(
            "request_id",
            *more_columns,
            "status",
            "error_code",
            "n_blocks",
            "n_failed",
            "n_records",
        )
    )


def refetch_plan(answers: DataFrame) -> DataFrame:
    """Build a new request for each run of consecutive blocks with retryable failures.

    API errors and 404s are skipped because they would fail again. Each window partition holds one
    small row per failed block of one request, at most about twelve per year requested.
    """
    is_retryable = F.col("outcome").isin("transport_error", "malformed") | F.col(
        "status"
    ).isin(*RETRY_STATUSES)
    island_id = F.col("block_no") - F.row_number().over(
        Window.partitionBy("request_id").orderBy("block_no")
    )
    return (
        answers.filter(is_retryable)
        .withColumn("stretch", island_id)
        .groupBy("request_id", "stretch", *ARGUMENT_COLUMNS)
        .agg(
            F.min("block_no").alias("first_block"),
            F.count("*").cast("int").alias("n_blocks"),
            format_bound(F.min("block_begin")).alias("begin_date"),
            format_bound(F.max("block_end")).alias("end_date"),
        )
        .select("request_id", "first_block", "n_blocks", *RAW_REQUEST_COLUMNS[1:])
    )


def service_health(
    series_log: DataFrame, other_logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute call counts, failures, response bytes and exact p95 latency per endpoint and day.

    Each day's calls are pre-aggregated into a histogram with one row per millisecond of latency.
    """
    call_columns = [
        truncate_to_day("fetched_at").alias("call_date"),
        "status",
        F.octet_length("body").alias("bytes"),
    ]
    series_calls = (
        series_log.select(*ATTEMPT_KEY, *call_columns, "elapsed_ms")
        .distinct()
        .drop(*ATTEMPT_KEY)
    )
    logs = {"series": series_calls} | {
        endpoint: log.select(*call_columns, F.lit(None).cast("int").alias("elapsed_ms"))
        for endpoint, log in other_logs.items()
    }
    calls = reduce(
        DataFrame.unionByName,
        (log.withColumn("endpoint", F.lit(name)) for name, log in logs.items()),
    )

    status = F.col("status")
    counters = {
        "n_calls": F.count("*"),
        "n_ok": F.count_if(status == 200),
        "n_throttled": F.count_if(status == 429),
        "n_server_error": F.count_if(status.between(500, 599)),
        "n_no_answer": F.count_if(status.isNull()),
    }
    histogram = calls.groupBy("endpoint", "call_date", "elapsed_ms").agg(
        *(counter.alias(name) for name, counter in counters.items()),
        F.sum("bytes").alias("bytes"),
        F.count("elapsed_ms").alias("n_timed"),
    )
    day_window = Window.partitionBy("endpoint", "call_date")
    in_tail = 100 * F.sum("n_timed").over(
        day_window.orderBy("elapsed_ms")
    ) >= 95 * F.sum("n_timed").over(day_window)
    return (
        histogram.withColumn("tail_ms", F.when(in_tail, F.col("elapsed_ms")))
        .groupBy("endpoint", "call_date")
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            (1 - F.sum("n_ok") / F.sum("n_calls")).alias("failure_rate"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("body_bytes"),
            F.min("tail_ms").alias("p95_ms"),
        )
    )
