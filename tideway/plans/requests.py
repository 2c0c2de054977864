"""Jobs that prepare requests before anything is fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.times import timestamp
from tideway.operators import requests, top_up
from tideway.operators.series import SERIES_KEY
from tideway.plans.inputs import Inputs
from tideway.sources.endpoints import Endpoints
from tideway.sources.output import Output, stage
from tideway.sources.transport import BLOCK_KEY


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the first validation rule each request fails. Writes ``valid_requests`` and ``rejected_requests``."""
    checked_requests = Inputs(spark, data_dir).checked_requests
    Output(spark, output).write_all(
        valid_requests=checked_requests.filter("is_valid").select(
            *requests.RAW_REQUEST_COLUMNS, "submitted_at"
        ),
        rejected_requests=requests.rejected_requests(checked_requests),
    )
    return checked_requests.select("request_id", "is_valid", "error_code")


def parse_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's mixed-format date bounds into timestamps and canonical strings."""
    parsed = requests.parse_request_dates(
        Inputs(spark, data_dir).table("data_requests")
    )
    return parsed.select(
        "request_id", "begin_ts", "end_ts", "begin_text", "end_text", "bad_bound"
    )


def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid request's date range into blocks within the service's limits."""
    blocks = requests.split_ranges(Inputs(spark, data_dir).valid_requests)
    return blocks.select(*BLOCK_KEY, "n_blocks", "block_begin", "block_end")


def build_request_urls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_url: str = Endpoints.series,
    application: str = Endpoints.application,
) -> DataFrame:
    """Build the encoded URL for each block. Writes ``manifest``."""
    url = Endpoints(series=base_url, application=application).series_url()
    blocks = requests.split_ranges(Inputs(spark, data_dir).valid_requests)
    return Output(spark, output).write(
        "manifest", blocks.select(*BLOCK_KEY, url.alias("url"))
    )


def coalesce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate and overlapping requests, and count the calls saved."""
    return requests.coalesce_requests(Inputs(spark, data_dir).valid_requests)


def plan_incremental_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: str = "2025-01-01 00:00",
) -> DataFrame:
    """Plan incremental requests for data after each series' latest value and for levels awaiting verification.

    Writes ``top_up_requests``, which has the columns of ``data_requests``, and ``unrequestable_series``.
    """
    inputs = Inputs(spark, data_dir)
    planned_requests = top_up.top_up_requests(
        inputs.readings, inputs.table("product_rules"), timestamp(as_of)
    )
    checked_requests = stage(
        planned_requests.withColumn("request_id", F.monotonically_increasing_id())
    )
    written = Output(spark, output).write_all(
        top_up_requests=checked_requests.filter("is_valid").select(
            *requests.RAW_REQUEST_COLUMNS, "submitted_at", "reason", "n_blocks"
        ),
        unrequestable_series=checked_requests.filter("NOT is_valid")
        .select(*SERIES_KEY, "error_code")
        .distinct(),
    )
    return written["top_up_requests"].select(
        *SERIES_KEY, "reason", "begin_date", "end_date", "time_zone", "n_blocks"
    )


def most_requested_stations(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find the most frequently requested station and product pairs, as candidates for caching."""
    return requests.find_most_requested(
        Inputs(spark, data_dir).table("data_requests"), one_in
    )
