"""Response handling shared by all four endpoints: ``outcome`` classification and response selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.patterns.ordered import first_row_per_key

RESPONSE_COLUMNS = ["response_id", "fetched_at", "status", "reason", "body"]


def call_outcome(body_outcome: Column) -> Column:
    """Classify a call by its HTTP ``status``, using ``body_outcome`` only if the status is 200."""
    status = F.col("status")
    return (
        F.when(status.isNull(), "transport_error")
        .when(status != 200, "http_error")
        .otherwise(body_outcome)
    )


def is_ok() -> Column:
    """Return whether a classified response is successful."""
    return F.col("outcome") == "ok"


def select_best_responses(responses: DataFrame, key: str) -> DataFrame:
    """Return the latest successful response for each ``key``, or the latest failure if none succeeded."""
    return first_row_per_key(responses, [key], [is_ok().desc(), F.desc("response_id")])


def get_latest_per_outcome(responses: DataFrame, key: str) -> DataFrame:
    """Return the latest successful response and the latest failure for each ``key``, where they exist."""
    return first_row_per_key(
        responses.withColumn("_ok", is_ok()), [key, "_ok"], [F.desc("response_id")]
    ).drop("_ok")


def get_latest_failures(latest_responses: DataFrame, key: str) -> DataFrame:
    """Return the failures from :func:`get_latest_per_outcome` that have no later successful response.

    ``used_older`` is true if an older successful response serves as a fallback.
    """
    successes = latest_responses.filter(is_ok()).select(
        key, F.col("response_id").alias("usable_id")
    )
    joined = (
        failed_answers(latest_responses, key)
        .join(successes, key, "left")
        .withColumn("used_older", F.isnotnull("usable_id"))
    )
    return joined.filter("NOT used_older OR usable_id < response_id").drop("usable_id")


def failed_answers(responses: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Return the failed responses, with their reason and body, for quarantine."""
    return responses.filter(~is_ok()).select(
        key, *RESPONSE_COLUMNS, "outcome", *extra_cols
    )


def add_missing_response_failures(
    failures: DataFrame, requests: DataFrame, responses: DataFrame, key: str
) -> DataFrame:
    """Append a ``transport_error`` to ``failures`` for each requested ``key`` that has no response."""
    missing_keys = (
        requests.select(key).distinct().join(responses.select(key), key, "anti")
    )
    return failures.unionByName(
        missing_keys.withColumn("outcome", F.lit("transport_error")),
        allowMissingColumns=True,
    )
