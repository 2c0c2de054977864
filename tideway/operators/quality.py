"""Data quality checks and repairs for stored series: gaps, duplicates, spikes and stuck sensors."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.measures import to_metres
from tideway.functions.text import is_flagged
from tideway.functions.times import (
    add_minutes,
    epoch_minutes,
    from_epoch_minutes,
    truncate_to_month,
)
from tideway.operators.series import (
    SERIES_KEY,
    READING_KEY,
    normalize_readings,
    repartition_by_series_slice,
)
from tideway.patterns.lookup import Lookup
from tideway.patterns.sizing import repartition_by_keys
from tideway.patterns.slices import (
    repartition_by_slice,
    is_in_own_slice,
    slice_window,
    with_overlapping_slices,
    with_slice,
)
from tideway.patterns.staging import checkpoint


def _find_interval_breakpoints(readings: DataFrame) -> DataFrame:
    """Find the minutes (``end``) where a ``slice`` starts, ends or changes interval, and the previous one (``begin``).

    An evenly sampled slice reduces to its two endpoints, so the result is small and cheap to reuse.
    """
    window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("t")
    end = F.col("end")
    gap = F.col("gap_minutes")
    return checkpoint(
        readings.select(*READING_KEY, "slice", epoch_minutes("t").alias("end"))
        .withColumns(
            {
                "gap_minutes": end - F.lag(end).over(window),
                "next_gap": F.lead(end).over(window) - end,
            }
        )
        .withColumn("on_border", gap.isNull() | F.isnull("next_gap"))
        .filter(F.col("on_border") | (gap != F.col("next_gap")))
        .select(
            F.struct(*SERIES_KEY).alias("series"),
            F.lag(end).over(window).alias("begin"),
            end,
            gap,
            "on_border",
        )
    )


def _build_regular_segments(breakpoints: DataFrame) -> DataFrame:
    """Split each series into segments from minute ``begin`` to minute ``end``, sampled every ``gap_minutes``."""
    end, prev_end = F.col("end"), F.col("before")
    cross_slice_segments = (
        repartition_by_keys(breakpoints.filter("on_border"), ["series"])
        .withColumn(
            "before", F.lag(end).over(Window.partitionBy("series").orderBy(end))
        )
        .filter(F.isnull("begin"))
        .select(
            "series",
            prev_end.alias("begin"),
            end,
            (end - prev_end).alias("gap_minutes"),
        )
    )
    return (
        breakpoints.drop("on_border")
        .unionByName(cross_slice_segments)
        .filter(F.isnotnull("begin"))
    )


def series_gaps(readings: DataFrame, sliced: bool = False) -> DataFrame:
    """Find consecutive readings that are further apart than their series' most frequent sampling interval.

    Set ``sliced`` if the readings still have the ``slice`` column by which they were counted.
    """
    breakpoints = _find_interval_breakpoints(
        readings if sliced else with_slice(readings)
    )
    segments = _build_regular_segments(breakpoints)
    gap = F.col("gap_minutes")
    modal_steps = (
        segments.groupBy("series", gap)
        .agg(F.sum((F.col("end") - F.col("begin")) / gap).alias("frequency"))
        .groupBy("series")
        .agg(F.min_by(gap, F.struct(-F.col("frequency"), gap)).alias("step_minutes"))
    )
    return (
        Lookup(modal_steps, "series")
        .join(segments, spread_by="begin", skewed_like=breakpoints)
        .filter(gap > F.col("step_minutes"))
        .withColumn("minute", F.explode(F.sequence("begin", F.col("end") - gap, gap)))
        .select(
            "series.*",
            from_epoch_minutes("minute").alias("gap_begin"),
            from_epoch_minutes(F.col("minute") + gap).alias("gap_end"),
            "gap_minutes",
            "step_minutes",
            (F.ceil(gap / F.col("step_minutes")) - 1).alias("n_missing"),
        )
    )


def fill_short_gaps(readings: DataFrame, max_gap: int = 30, grid: int = 6) -> DataFrame:
    """Add linearly interpolated rows, flagged ``filled``, at grid points in gaps of up to ``max_gap`` minutes."""
    minute = F.col("minute")
    start = F.col("start")
    point = F.col("point")
    first_grid_point = (F.floor(start / grid) + 1) * grid
    is_short_gap = (minute - start <= max_gap) & (first_grid_point < minute)
    missing_points = F.when(
        is_short_gap, F.sequence(first_grid_point, minute - 1, F.lit(grid))
    )
    interpolated = F.col("start_v") + (F.col("v") - F.col("start_v")) * (
        point - start
    ) / (minute - start)
    window = slice_window(SERIES_KEY)
    return (
        with_overlapping_slices(readings, look_back=max_gap)
        .withColumns(
            {"start": F.lag(minute).over(window), "start_v": F.lag("v").over(window)}
        )
        .filter(is_in_own_slice())
        .withColumn(
            "point",
            F.explode(F.concat(F.coalesce(missing_points, F.array()), F.array(minute))),
        )
        .select(
            *SERIES_KEY,
            from_epoch_minutes(point).alias("t"),
            F.when(point < minute, interpolated).otherwise(F.col("v")).alias("v"),
            (point < minute).alias("filled"),
        )
    )


def screen_levels(
    readings: DataFrame,
    spike_m: float = 0.3,
    flat_length: int = 6,
    max_step: int = 12,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``fault``, which is null for a valid reading. Readings up to ``max_step`` minutes apart are adjacent.

    The fault is ``flat`` for every reading in a run of ``flat_length`` or more adjacent equal values, and
    otherwise ``spike`` for a reading more than ``spike_m`` metres from the mean of its two adjacent values.
    ``sized_like`` goes to :func:`repartition_by_slice`. Pass the raw readings to avoid recomputation when counting.
    """
    window = slice_window(SERIES_KEY)
    minute = F.col("minute")
    v = F.col("v")
    prev_value = F.when(
        minute - F.lag(minute).over(window) <= max_step, F.lag(v).over(window)
    )
    next_value = F.when(
        F.lead(minute).over(window) - minute <= max_step, F.lead(v).over(window)
    )
    deviation = F.round(
        to_metres(F.abs(v - (F.col("before") + F.col("after")) / 2), "units"), 9
    )

    n_steps = flat_length - 1
    completes_flat_run = (
        F.count_if(v == F.col("before")).over(window.rowsBetween(1 - n_steps, 0))
        == n_steps
    )
    in_flat_run = F.bool_or("completes_chain").over(window.rowsBetween(0, n_steps))
    overlapping_slices = with_overlapping_slices(
        readings, look_back=n_steps * max_step, look_ahead=n_steps * max_step
    )
    return (
        repartition_by_slice(overlapping_slices, SERIES_KEY, sized_like)
        .withColumns({"before": prev_value, "after": next_value})
        .withColumn("completes_chain", completes_flat_run)
        .withColumn(
            "fault", F.when(in_flat_run, "flat").when(deviation > spike_m, "spike")
        )
        .filter(is_in_own_slice())
        .select(*readings.columns, "fault")
    )


def remove_spikes(
    readings: DataFrame, keys: Sequence[str], threshold: float = 0.3, radius: int = 240
) -> DataFrame:
    """Drop readings that deviate by more than ``threshold`` from the cubic through two neighbors on each side.

    Unlike the mean of two neighbors, a cubic tracks the tide even at hourly intervals. A spike also inflates
    its neighbors' residuals, so only the reading with the largest residual is dropped. Readings without all
    four neighbors within ``radius`` minutes are kept.
    """
    window = slice_window(keys)
    point = F.struct("minute", "v")
    neighbors = [F.lag(point, offset).over(window) for offset in (2, 1, -1, -2)]
    time_deltas = [neighbor["minute"] - F.col("minute") for neighbor in neighbors]
    weights = (
        prod(other / (other - delta) for other in time_deltas if other is not delta)
        for delta in time_deltas
    )
    expected = sum(
        neighbor["v"] * weight for neighbor, weight in zip(neighbors, weights)
    )
    residual = F.when(
        F.greatest(-time_deltas[0], time_deltas[-1]) <= radius,
        F.abs(F.col("v") - expected),
    )
    is_spike = (F.col("off") > threshold) & (
        F.col("off") >= F.max("off").over(window.rowsBetween(-2, 2))
    )
    return (
        with_overlapping_slices(readings, look_back=2 * radius, look_ahead=2 * radius)
        .withColumn("off", F.coalesce(residual, F.lit(0)))
        .withColumn("is_spike", is_spike)
        .filter(is_in_own_slice() & ~F.col("is_spike"))
        .select(*readings.columns)
    )


def quality_flag_report(readings: DataFrame, late_hours: int = 48) -> DataFrame:
    """Count rows, slots (distinct series and time) and slots with each quality flag per station, product and month."""
    first_row_checks = {
        "empty": F.isnull("v"),
        "flagged": is_flagged("f"),
        "late": F.col("loaded_at") > add_minutes("t", late_hours * 60),
    }
    slot_flags = {name: F.min_by(name, "reading_id") for name in first_row_checks} | {
        "verified": F.bool_or("verified"),
        "conflicting": F.min("v") < F.max("v"),
    }
    return (
        repartition_by_series_slice(
            normalize_readings(readings).withColumns(
                first_row_checks | {"verified": F.col("q") == "v"}
            )
        )
        .groupBy(*READING_KEY, "slice")
        .agg(
            F.count("*").alias("n_rows"),
            *(flag.alias(name) for name, flag in slot_flags.items()),
        )
        .groupBy("station_id", "product", truncate_to_month("t").alias("month_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_slots"),
            *(F.count_if(name).alias(f"n_{name}") for name in slot_flags),
        )
    )
