"""Read and write responses as plain files, for exchange with tools that do not support Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.functions.times import from_epoch_minutes
from tideway.sources.files import escape_glob

# Keep the body as a raw string to preserve malformed payloads and avoid per-product schemas.
_SCHEMA = "request_id bigint, block_no int, attempt int, product string, status int, reason string, body string"


def write_responses(responses: DataFrame, path: str) -> None:
    """Write series responses to a new directory as JSON Lines."""
    responses.select(*StructType.fromDDL(_SCHEMA).names).write.json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of saved responses. A malformed line fails the read; a malformed ``body`` value does not."""
    return spark.read.json(escape_glob(path), _SCHEMA, mode="FAILFAST")


def read_bodies(
    spark: SparkSession, path: str, key_column: str = "station_id"
) -> DataFrame:
    """Read raw metadata, inventory or catalog bodies, one per file, as a log of successful responses.

    ``key_column`` holds the file name without its extension. If the same name appears in several
    subdirectories, the most recently modified file is treated as the latest response.
    """
    modified_at = F.col("_metadata.file_modification_time")
    return spark.read.text(
        escape_glob(path), wholetext=True, recursiveFileLookup=True
    ).select(
        F.regexp_replace("_metadata.file_name", r"\.[^.]*\z", "").alias(key_column),
        F.unix_micros(modified_at).alias("response_id"),
        from_epoch_minutes(F.floor(F.unix_seconds(modified_at) / 60)).alias(
            "fetched_at"
        ),
        F.lit(200).alias("status"),
        F.lit("OK").alias("reason"),
        F.col("value").alias("body"),
    )
