"""Spark session setup for running the jobs in local mode."""

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", memory: str = "8g", **overrides: str
) -> SparkSession:
    """Get or create a local session tuned to its core count. Jobs run in any session and never modify its config.

    ``overrides`` are additional Spark properties, keyed by their full names.
    """
    defaults = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Readings and responses compress about 10x, so the default minimum partition sizes leave cores idle.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    spark = (
        SparkSession.builder.appName("tideway")
        .config(map=defaults | overrides)
        .getOrCreate()
    )
    if "spark.sql.shuffle.partitions" not in overrides:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
