"""Size shuffle partitions by row count.

Readings are about 20 times larger in memory than on disk, so Spark's byte-based sizing gives a task millions of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000


def estimate_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a narrow DataFrame. Triggers a count, so ``df`` should be cheap to read."""
    return estimate_partitions_for_count(df.sparkSession, df.count())


def estimate_partitions_for_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for ``n_rows`` narrow rows."""
    sc = spark.sparkContext
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    # Above this partition count, shuffle writers buffer rows in memory, so fewer, larger partitions are cheaper.
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if n_rows <= bypass_threshold * _MAX_ROWS_PER_TASK:
        n_partitions = min(n_partitions, bypass_threshold)
    return max(
        n_partitions, min(sc.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK), 1
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys``, with at least one partition per core.

    The partition count comes from :func:`estimate_partitions` on ``sized_like`` if given, otherwise on ``df``.
    """
    n_partitions = estimate_partitions(df if sized_like is None else sized_like)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
