"""Decode responses into series as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.answers import ATTEMPT_KEY, classify_answers
from tideway.operators.records import extract_records, decode_bodies, untimed_records
from tideway.operators.requests import with_block_count
from tideway.operators.responses import is_ok
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint, run_concurrently
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.output import Output

_ATTEMPT_SCHEMA = "request_id bigint, block_no int, attempt int"


class IngestedSeries:
    """One record per request and timestamp, from the responses to the planned blocks of ``valid_requests``.

    All attempts are ingested, so a successful retry fills a gap. Deduplication keeps the lowest block, attempt
    and position, regardless of arrival order. Failed or unplanned responses and records without a timestamp
    are quarantined.
    """

    def __init__(self, output: Output, valid_requests: DataFrame):
        self.plan = Lookup(
            with_block_count(valid_requests).select(
                "request_id", "product", "n_blocks"
            ),
            "request_id",
        )
        record_schema = f"{_ATTEMPT_SCHEMA}, pos int, fields map<string,string>"
        self.series = KeyedTable(
            output.spark,
            output.path("series"),
            f"{record_schema}, t timestamp_ntz",
            ["request_id", "t"],
            time="t",
        )
        self.untimed = KeyedTable(
            output.spark,
            output.path("untimed_records"),
            f"{record_schema}, t_text string",
            [*ATTEMPT_KEY, "pos"],
        )
        self.failed = KeyedTable(
            output.spark,
            output.path("failed_answers"),
            f"{_ATTEMPT_SCHEMA}, outcome string, status int, reason string, body string",
            ATTEMPT_KEY,
        )

    def load(self, responses: DataFrame) -> None:
        is_planned = F.col("block_no").between(0, F.col("n_blocks") - 1)
        classified = classify_answers(
            self.plan.join(responses, "left", spread_by=ATTEMPT_KEY)
        )
        validated = classified.withColumn(
            "outcome", F.when(is_planned, F.col("outcome")).otherwise("unplanned")
        )
        decoded = checkpoint(
            decode_bodies(
                validated.withColumn("failed_body", F.when(~is_ok(), F.col("body")))
            )
        )
        records = extract_records(decoded)
        run_concurrently(
            responses.sparkSession,
            [
                lambda: self.series.keep_first(
                    records.filter(F.isnotnull("t")), "block_no", "attempt", "pos"
                ),
                lambda: self.untimed.insert(untimed_records(records, "attempt")),
                lambda: self.failed.insert(
                    decoded.filter(~is_ok()).withColumnRenamed("failed_body", "body")
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.series.read()
