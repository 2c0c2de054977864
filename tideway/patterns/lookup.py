"""Join a large, skewed table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tideway.patterns.bloom import might_contain
from tideway.patterns.sizing import estimate_partitions_for_count
from tideway.patterns.skew import salted_join
from tideway.patterns.staging import checkpoint

BROADCAST_BYTES_SETTING = "spark.tideway.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """The smaller side of a join, materialized once and measured to choose a join strategy.

    Station and request tables grow with the data, and Spark's size estimates are unreliable after
    JSON parsing or an explode. The table is therefore checkpointed and its actual size measured.
    Up to ``spark.tideway.broadcastBytes`` it is broadcast. Above that (or if the session disables
    broadcast joins), both sides are shuffled and only the hot keys are salted.
    """

    def __init__(self, table: DataFrame, *on: str):
        self.on = list(on)
        self.table = checkpoint(table)
        range_keys = [
            key
            for key in on
            if isinstance(self.table.schema[key].dataType, StringType | IntegralType)
        ]
        range_aggs = (F.array(F.min(key), F.max(key)) for key in range_keys)
        size_bytes, *ranges = self.table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*")))), *range_aggs
        ).first()
        self.key_ranges = dict(zip(range_keys, ranges))
        self.is_empty = size_bytes is None
        self.is_small = (size_bytes or 0) <= _get_broadcast_threshold(
            table.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        *,
        spread_by: str | Sequence[str] | None,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

        ``spread_by`` names columns of ``df`` that vary within a join key and are used to derive the salt.
        Pass None if no key can be hot. Detecting hot keys requires a scan of the key columns of ``df``, or
        of ``skewed_like``, a proxy table that is cheaper to read. ``skewed_like`` is read eagerly, and its
        row count also sets the partition count of a shuffle join.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        if spread_by is None:
            return df.join(self.table.hint("merge"), self.on, how)
        counts = (
            (df if skewed_like is None else skewed_like)
            .groupBy(*self.on)
            .agg(F.count("*").alias("n_rows"))
        )
        n_tasks = 1
        if skewed_like is not None:
            counts = checkpoint(counts)
            n_tasks = estimate_partitions_for_count(
                df.sparkSession, counts.agg(F.sum("n_rows")).first()[0] or 0
            )
        salt_cols = [spread_by] if isinstance(spread_by, str) else spread_by
        return salted_join(
            df,
            self.table,
            self.on,
            how,
            spread_by=salt_cols,
            sizes=counts,
            never_broadcast=True,
            min_tasks=n_tasks,
        )

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows before expensive work, as far as possible without an extra shuffle.

        Each key's range becomes a pushdown filter that lets the scan skip files and row groups. If the table
        is too large to broadcast, a Bloom filter on its keys drops most of the remaining unmatched rows.
        """
        if self.is_small:
            return self.join(self._in_range(df), "semi", spread_by=None)
        return self._in_range(df).filter(self._might_match)

    def restrict(
        self, df: DataFrame, *, spread_by: str | Sequence[str] | None
    ) -> DataFrame:
        """Drop all unmatched rows, shuffling if necessary, so downstream work scales only with the matches."""
        candidates = self.prefilter(df)
        return (
            candidates
            if self.is_small
            else self.join(candidates, "semi", spread_by=spread_by)
        )

    @cached_property
    def _might_match(self) -> Column:
        n_keys = self.table.agg(F.approx_count_distinct(F.xxhash64(*self.on))).first()[
            0
        ]
        return might_contain(self.table, self.on, n_keys)

    def _in_range(self, df: DataFrame) -> DataFrame:
        for key, (min_value, max_value) in self.key_ranges.items():
            df = df.filter(F.col(key).between(min_value, max_value))
        return df
