"""Batching of service calls into sequential waves, and a retry queue for deferred calls."""

import math
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.functions.times import timestamp
from tideway.patterns.ordered import with_range_slices, with_preceding_aggregate
from tideway.patterns.staging import checkpoint
from tideway.sources.files import escape_glob
from tideway.sources.output import Output

NOT_BEFORE = "not_before"
_DUE, _BATCH = "_due", "_batch"


def with_waves(df: DataFrame, wave_size: int, *order: str) -> DataFrame:
    """Add a zero-based ``wave`` number for every ``wave_size`` rows by ``order``. The last wave may be smaller."""
    sliced = with_range_slices(df.withColumn("_order", F.struct(*order)), "_order")
    indexed = with_preceding_aggregate(
        sliced, "_before", F.sum, F.lit(1), keys=[], order="_order"
    )
    return indexed.select(
        *df.columns, F.floor(F.coalesce("_before", F.lit(0)) / wave_size).alias("wave")
    )


def iter_waves(df: DataFrame, wave_size: int, *order: str) -> Iterator[DataFrame]:
    """Split ``df`` once, as in :func:`with_waves`, and yield each wave in order.

    If ``order`` matches a store's key order, each wave reads and writes only its own key range of the store.
    """
    df = checkpoint(df)
    n_waves = math.ceil(df.count() / wave_size)
    if n_waves <= 1:
        yield from [df] * n_waves
        return
    staging_dir = Output(df.sparkSession).path("waves")
    with_waves(df, wave_size, *order).write.parquet(staging_dir, partitionBy="wave")
    for wave_no in range(n_waves):
        yield df.sparkSession.read.schema(df.schema).parquet(
            escape_glob(f"{staging_dir}/wave={wave_no}")
        )


class RetryQueue:
    """A queue of calls deferred until their ``not_before`` time.

    Each :meth:`add` writes a batch to the shared directory. Only the next due time of each pending batch is kept in
    memory, in epoch seconds, so only batches with a due call are read, regardless of how many were queued earlier.
    """

    def __init__(self, spark: SparkSession, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._folder = Output(spark).path("queue")
        self._taken_until = self._n_batches = 0
        self._next_by_batch: dict[int, int] = {}

    @property
    def next(self) -> float:
        """The earliest due time in epoch seconds, or infinity if the queue is empty."""
        return min(self._next_by_batch.values(), default=math.inf)

    def add(self, calls: DataFrame) -> None:
        """Enqueue the calls that have a non-null ``not_before``."""
        due = F.greatest(_ceil_epoch_seconds(NOT_BEFORE), F.lit(self._taken_until + 1))
        batch = F.lit(self._n_batches)
        deferred = calls.filter(F.isnotnull(NOT_BEFORE)).select(
            *self._schema.names, due.alias(_DUE), batch.alias(_BATCH)
        )
        if earliest_due := _get_earliest_due_by_batch(deferred):
            deferred.write.parquet(f"{self._folder}/{self._n_batches}")
            self._next_by_batch |= earliest_due
            self._n_batches += 1

    def take(self, now: float) -> DataFrame:
        """Dequeue and return the calls that are due by ``now``."""
        cutoff = max(math.floor(now), self._taken_until)
        not_due = {
            batch: due for batch, due in self._next_by_batch.items() if due > cutoff
        }
        candidates = self._pending(self._next_by_batch.keys() - not_due.keys())
        is_due = F.col(_DUE) <= cutoff
        self._taken_until, self._next_by_batch = (
            cutoff,
            not_due | _get_earliest_due_by_batch(candidates.filter(~is_due)),
        )
        return candidates.filter(is_due).drop(_DUE, _BATCH)

    def waiting(self) -> DataFrame:
        """Return the calls that are still queued."""
        return self._pending(self._next_by_batch).drop(_DUE, _BATCH)

    def _pending(self, batch_ids: Collection[int]) -> DataFrame:
        schema = StructType(list(self._schema)).add(_DUE, "long").add(_BATCH, "integer")
        if not batch_ids:
            return self._spark.range(0).select().to(schema)
        paths = (escape_glob(f"{self._folder}/{batch_id}") for batch_id in batch_ids)
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .filter(F.col(_DUE) > self._taken_until)
        )


def _ceil_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to epoch seconds, rounding up so that no call becomes due early."""
    return F.ceil(
        (F.col(timestamp_col) - timestamp("1970-01-01")).cast("decimal(18,6)")
    ).cast("long")


def _get_earliest_due_by_batch(calls: DataFrame) -> dict[int, int]:
    return dict(calls.groupBy(_BATCH).agg(F.min(_DUE)).collect())
