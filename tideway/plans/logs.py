"""Jobs that analyze every logged call, whether or not a download would use its response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators import answers, records
from tideway.operators.answers import ATTEMPT_KEY
from tideway.operators.responses import is_ok
from tideway.patterns.staging import checkpoint
from tideway.plans.inputs import Inputs
from tideway.sources.answer_files import read_responses, write_responses
from tideway.sources.output import Output, compact_report


def _read_logged_responses(inputs: Inputs) -> DataFrame:
    return answers.with_product(
        inputs.table("series_responses"), inputs.table("data_requests")
    )


def classify_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each logged response as usable or by failure type. Writes ``failed_answers``, including bodies."""
    classified = answers.classify_answers(
        _read_logged_responses(Inputs(spark, data_dir))
    )
    columns = [
        *ATTEMPT_KEY,
        "status",
        "outcome",
        "message",
        "suggest_other_product",
        "n_records",
    ]
    # Successful response bodies make up nearly all of the log, so drop them before the deduplication shuffle.
    failed_body = F.when(~is_ok(), F.col("body")).alias("body")
    deduplicated = checkpoint(
        classified.select(*columns, "reason", failed_body).distinct()
    )
    Output(spark, output).write("failed_answers", deduplicated.filter(~is_ok()))
    return deduplicated.select(*columns)


def decode_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the logged responses as JSON files and decode them into raw records, one row per field.

    Writes ``answer_files``, ``records`` and ``unreadable_answers``.
    """
    out = Output(spark, output)
    write_responses(
        _read_logged_responses(Inputs(spark, data_dir)).dropDuplicates(ATTEMPT_KEY),
        out.path("answer_files"),
    )
    responses = answers.classify_answers(
        read_responses(spark, out.path("answer_files"))
    )
    fields = records.explode_fields(records.extract_records(responses))
    written = out.write_all(
        records=fields.select(*ATTEMPT_KEY, "pos", "field_name", "t", "field_value"),
        unreadable_answers=compact_report(
            responses.filter(~is_ok()).select(*ATTEMPT_KEY, "status", "outcome", "body")
        ),
    )
    return written["records"]


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily reliability, traffic and latency of the service's four endpoints."""
    inputs = Inputs(spark, data_dir)
    endpoint_logs = {
        endpoint: inputs.table(f"{endpoint}_responses")
        for endpoint in ("metadata", "inventory", "catalog")
    }
    return answers.service_health(inputs.table("series_responses"), endpoint_logs)
