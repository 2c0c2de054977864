"""Split series into time slices so that no window partition holds an entire series.

Readings fall on whole minutes, so a slice of a deduplicated series has at most ``SLICE_MINUTES``
rows, regardless of the series' length or sampling rate.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName, as_column
from tideway.functions.times import (
    MINUTES_PER_DAY,
    truncate_to_day,
    epoch_minutes,
    from_epoch_minutes,
)
from tideway.patterns.lookup import Lookup
from tideway.patterns.sizing import repartition_by_keys

# A whole number of days, so that a calendar day never spans two slices.
SLICE_MINUTES = 8 * MINUTES_PER_DAY

# Range joins clamp timestamps before about 1900 or after about 2050 to the boundary slices. This keeps
# an open-ended request, entered with an end year of 9999, from exploding into a third of a million rows.
_EARLIEST_SLICE, _LATEST_SLICE = (
    (year - 1970) * 365 * MINUTES_PER_DAY // SLICE_MINUTES for year in (1900, 2050)
)


def _slice_at(minute: ColumnOrName) -> Column:
    return F.floor(as_column(minute) / SLICE_MINUTES)


def slice_of(t: ColumnOrName) -> Column:
    """Return the index of the slice containing ``t``."""
    return _slice_at(F.unix_date(truncate_to_day(t)).cast("long") * MINUTES_PER_DAY)


def _clamped_slice(t: ColumnOrName) -> Column:
    return F.least(
        F.greatest(slice_of(t), F.lit(_EARLIEST_SLICE)), F.lit(_LATEST_SLICE)
    )


def slices_between(begin: ColumnOrName, end: ColumnOrName) -> Column:
    """Explode a period into every slice it overlaps, turning a range join into an equi-join."""
    return F.explode(F.sequence(_clamped_slice(begin), _clamped_slice(end)))


def with_join_slice(df: DataFrame) -> DataFrame:
    """Add ``slice``, the join key that matches ``t`` to periods exploded by :func:`slices_between`."""
    return df.withColumn("slice", _clamped_slice("t"))


def filter_by_slices(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Prefilter ``df`` using a lookup whose join keys include a slice from :func:`slices_between`.

    A filter on a computed slice cannot be pushed down to the scan, so the slice range is also applied
    to ``t``, and to ``year`` if the data comes from an archive partitioned by year.
    """
    min_slice, max_slice = lookup.key_ranges["slice"]
    if not lookup.is_empty and min_slice > _EARLIEST_SLICE:
        df = _filter_by_slice_bound(df, operator.ge, min_slice)
    if not lookup.is_empty and max_slice < _LATEST_SLICE:
        df = _filter_by_slice_bound(df, operator.le, max_slice + 1)
    return lookup.prefilter(with_join_slice(df)).drop("slice")


def _filter_by_slice_bound(
    df: DataFrame, compare: Callable[[Column, Column], Column], slice_idx: int
) -> DataFrame:
    boundary = from_epoch_minutes(F.lit(slice_idx * SLICE_MINUTES))
    df = df.filter(compare(F.col("t"), boundary))
    return (
        df.filter(compare(F.col("year"), F.year(boundary)))
        if "year" in df.columns
        else df
    )


def with_slice(df: DataFrame) -> DataFrame:
    """Add ``minute`` (``t`` in epoch minutes) and its ``slice``."""
    return df.withColumn("minute", epoch_minutes("t")).withColumn(
        "slice", _slice_at("minute")
    )


def with_overlapping_slices(
    df: DataFrame, *, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign slices like :func:`with_slice`, but also replicate rows near a boundary into the neighboring slice.

    For each of a slice's own rows, a window over the slice then includes everything up to
    ``look_back`` minutes before and ``look_ahead`` minutes after it. Filter by :func:`is_in_own_slice`
    afterwards to drop the copies.
    """
    minute = F.col("minute")
    target_slices = F.sequence(
        _slice_at(minute - look_ahead), _slice_at(minute + look_back)
    )
    return df.withColumn("minute", epoch_minutes("t")).withColumn(
        "slice", F.explode(target_slices)
    )


def repartition_by_slice(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` and ``slice``, using enough partitions to keep each one small.

    Aggregations and windows within a slice then need no further shuffle, and no task sorts or hashes a whole
    file split before a shuffle. Sizing is based on ``df``, or on ``sized_like``, a proxy that is cheaper to count.
    """
    return repartition_by_keys(df, [*keys, "slice"], sized_like)


def is_in_own_slice() -> Column:
    """Return whether a row is in its own slice rather than a copy replicated into a neighboring one."""
    return F.col("slice") == _slice_at("minute")


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ``slice``, ordered by time."""
    return Window.partitionBy(*keys, "slice").orderBy("minute")
