"""Helpers for writing a job's tables to its output directory."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tideway.patterns.staging import run_concurrently, get_shared_dir
from tideway.sources.files import exists, escape_glob, temporary_folder


def compact_report(report: DataFrame) -> DataFrame:
    """Rebalance a small report filtered from a large table, to avoid writing one file per input split."""
    return report.hint("rebalance")


class Output:
    """Writes named tables under one directory, which defaults to a temporary directory.

    Tables are never overwritten: writing one that already exists raises an error.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir)
            if output_dir
            else temporary_folder(spark, get_shared_dir(spark))
        )

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}"

    def without(self, name: str) -> Self:
        """Raise if table ``name`` already exists, otherwise return ``self``. Jobs call this before fetching data."""
        if exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} already exists; choose a new output folder."
            )
        return self

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back to truncate its lineage."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(escape_glob(self.path(name)))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently using :meth:`write`."""
        written = run_concurrently(
            self.spark, (partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written))


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory for the lifetime of the application.

    Like a checkpoint, the result survives executor loss. Unlike a checkpoint, it is compressed, gives
    Spark accurate size statistics, and supports column pruning and predicate pushdown.
    """
    return Output(df.sparkSession).write("staged", df, *partition_by)
