"""Order-dependent operations on groups of any size.

A window partitioned by key alone would sort a hot key in a single task. These functions also partition
by the ``slice`` column of their input (see :mod:`tideway.patterns.slices` and :func:`with_range_slices`)
and pass only one or two rows per slice to a per-key merge step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column
from tideway.patterns.staging import checkpoint

# An aggregate function that can also merge its own partial results: F.sum, F.min or F.max.
AggregateFunction = Callable[[ColumnOrName], Column]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def with_range_slices(df: DataFrame, *order: str) -> DataFrame:
    """Add ``slice`` for a non-time ordering by partitioning into ascending, evenly sized ranges of ``order``.

    The result is checkpointed because the range boundaries are sampled and must not be recomputed.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: AggregateFunction,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Add ``output_col``: ``agg_func(value)`` over all preceding rows of the key, or null for the first row.

    Each slice starts with a seed row holding the aggregate of all preceding slices. ``df`` is read twice.
    """
    df = df.withColumn("_value", as_column(value))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        df.groupBy(*keys, "slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(preceding_slices), "_seed": F.lit(True)}
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(F.desc("_seed"), order)
    return (
        df.withColumn("_seed", F.lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func("_value").over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(~F.col("_seed"))
        .drop("_seed", "_value")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    *,
    order: str = "minute",
    max_gap: int | Column | None = None,
    **measures: tuple[AggregateFunction, ColumnOrName],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``label`` (gaps and islands).

    ``order`` is an integer column that is unique within a key. A gap larger than ``max_gap``
    ends a run, and a row with a null label forms its own run. Besides ``keys`` and ``measures``,
    the result has ``label``, ``first`` and ``last`` (values of ``order``), ``n_rows``, and
    ``previous``, a struct with the ``label`` and ``last`` of the preceding run.
    """

    def continues_run(previous: Column, start_col: str) -> Column:
        is_same_run = previous["label"] == F.col("label")
        if max_gap is not None:
            is_same_run &= F.col(start_col) - previous["last"] <= max_gap
        return F.coalesce(is_same_run, F.lit(False))

    measures = {
        "first": (F.min, order),
        "last": (F.max, order),
        "n_rows": (F.sum, F.lit(1)),
        **measures,
    }

    row_window = Window.partitionBy(*keys, "slice").orderBy(order)
    prev_row = F.lag(F.struct("label", F.col(order).alias("last"))).over(row_window)
    segments = (
        df.withColumn("label", label)
        .withColumn("_starts", ~continues_run(prev_row, order))
        .withColumn(
            "_piece",
            F.count_if("_starts").over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "slice", "_piece", "label")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
    )

    # Only the first and last segments of a slice can be part of a longer run. They are merged per
    # key under a null _group, while interior segments stay partitioned by slice.
    segment_window = Window.partitionBy(*keys, "slice").orderBy("_piece")
    group_window = Window.partitionBy(*keys, "_group").orderBy("first")
    is_first = F.col("_piece") == 1
    is_last = F.lead("_piece").over(segment_window).isNull()
    prev_segment = F.lag(F.struct("label", "last"))
    run_start = F.when(~continues_run(F.col("previous"), "first"), F.col("first"))
    return (
        segments.withColumns(
            {
                "previous": prev_segment.over(segment_window),
                "_group": F.when(~is_first & ~is_last, F.col("slice")),
            }
        )
        .withColumn(
            "previous",
            F.when(is_first, prev_segment.over(group_window)).otherwise(
                F.col("previous")
            ),
        )
        .withColumn(
            "_run",
            F.max(run_start).over(
                group_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_group", "_run", "label")
        .agg(
            F.min_by("previous", "first").alias("previous"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
        .drop("_group", "_run")
    )
