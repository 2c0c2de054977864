"""A shuffle join that handles skew by salting only the hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the most frequent keys are broadcast. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 500


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
    sizes: DataFrame | None = None,
    never_broadcast: bool = False,
    min_tasks: int = 1,
) -> DataFrame:
    """Join a skewed ``df`` to ``table``; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    ``sizes`` (default: ``table``) has one row per key, with the key's approximate row count in ``df``
    as ``n_rows``. It only affects performance: wrong or missing counts give the same result.
    Each hot key gets salt buckets in proportion to its count, and only hot-key rows of ``table`` are
    replicated. The salt is a hash of ``spread_by`` and the partition ID, which spreads exact duplicates
    and is stable across task retries. Set ``never_broadcast`` if Spark may underestimate the table's size.
    The join uses ``min_tasks`` partitions if the session has fewer shuffle partitions.
    """
    on = list(on)
    session_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(session_partitions, min_tasks)
    key_hash = F.xxhash64(
        *(F.col(name).cast(table.schema[name].dataType) for name in on)
    )
    hot_keys = F.broadcast(
        (table if sizes is None else sizes)
        .filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .agg(
            F.collect_list(F.struct(key_hash.alias("_hot"), "n_rows")).alias("keys"),
            F.sum("n_rows").alias("total"),
        )
        .select(
            F.inline("keys"),
            F.greatest(F.col("total") / n_partitions, F.lit(ROWS_PER_SALT)).alias(
                "share"
            ),
        )
        .groupBy("_hot")
        .agg(F.ceil(F.max(F.col("n_rows") / F.col("share"))).alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    left = with_salt(
        df, F.pmod(F.xxhash64(*spread_by, F.spark_partition_id()), n_salts)
    )
    right = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    if n_partitions > session_partitions:
        left, right = (
            side.repartition(n_partitions, *on, "_salt") for side in (left, right)
        )
    return left.join(
        right.hint("merge") if never_broadcast else right, [*on, "_salt"], how
    ).drop("_salt")
