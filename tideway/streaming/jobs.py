"""Jobs that stream an input table from ``data_dir`` into a store and return the store's final contents.

When rerun with the same ``output``, a job resumes after its last completed micro-batch and
picks up the files that have arrived since. A micro-batch holds files totaling at most ``bytes_per_batch``.
Each file's rows are split across ``passes``. For a table with many files use 1, which opens each file once.
"""

from pyspark.sql import DataFrame, SparkSession

from tideway.operators.records import number_field
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output
from tideway.stores.readings import ReadingArchive
from tideway.streaming.feeds import BYTES_PER_BATCH, backfill
from tideway.streaming.ingest import IngestedSeries
from tideway.streaming.monitors import (
    FloodAlerts,
    HourlySummary,
    LatestConditions,
    SurgeResiduals,
)

# Two passes produce multiple micro-batches even for a single-file table.
PASSES = 2


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = PASSES,
) -> DataFrame:
    """Decode logged responses into series as they arrive, with one row per request and timestamp."""
    out = Output(spark, output)
    series = IngestedSeries(out, Inputs(spark, data_dir).valid_requests)
    backfill(data_dir, "series_responses", series.load, out, bytes_per_batch, passes)
    return series.read().select(
        "request_id", "t", "block_no", "attempt", "pos", number_field("v")
    )


def stream_archive_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = PASSES,
) -> DataFrame:
    """Stream readings into an archive partitioned by product and year, with one row per series and timestamp."""
    out = Output(spark, output)
    archive = ReadingArchive(out)
    backfill(data_dir, "readings", archive.load, out, bytes_per_batch, passes)
    return archive.read().drop("year")


def stream_hourly_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = PASSES,
) -> DataFrame:
    """Maintain the hourly count, mean, min and max of every series, including arbitrarily late readings."""
    out = Output(spark, output)
    summary = HourlySummary(out)
    backfill(data_dir, "readings", summary.load, out, bytes_per_batch, passes)
    return summary.read()


def stream_latest_conditions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = PASSES,
) -> DataFrame:
    """Maintain the latest value and trend of every measured series."""
    out = Output(spark, output)
    conditions = LatestConditions(out)
    backfill(data_dir, "readings", conditions.load, out, bytes_per_batch, passes)
    return conditions.read()


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = PASSES,
) -> DataFrame:
    """Raise one alert per gauge, day and flood threshold as water levels arrive."""
    out = Output(spark, output)
    alerts = FloodAlerts(out, Inputs(spark, data_dir).documents)
    backfill(data_dir, "readings", alerts.load, out, bytes_per_batch, passes)
    return alerts.read()


def stream_surge_residuals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = PASSES,
) -> DataFrame:
    """Publish observed minus predicted water levels as soon as both have arrived, in either order."""
    out = Output(spark, output)
    residuals = SurgeResiduals(out)
    backfill(data_dir, "readings", residuals.load, out, bytes_per_batch, passes)
    return residuals.read()
