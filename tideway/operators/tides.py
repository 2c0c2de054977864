"""High and low water detection, and the tidal statistics and tide tables derived from it."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.measures import from_metres
from tideway.functions.times import (
    add_minutes,
    truncate_to_day,
    from_epoch_minutes,
    truncate_to_month,
)
from tideway.operators.series import (
    SERIES_KEY,
    get_deduplicated_values,
    normalize_readings,
)
from tideway.patterns.lookup import Lookup
from tideway.patterns.slices import is_in_own_slice, with_overlapping_slices
from tideway.patterns.staging import evaluate_once

# A quarter of a semidiurnal period: wide enough to ignore noise, narrow enough not to mask the next tide.
RADIUS_MINUTES = 180


def with_turns(
    values: DataFrame,
    keys: Sequence[str],
    *extra_cols: str,
    radius: int = RADIUS_MINUTES,
) -> DataFrame:
    """Return ``keys``, ``t``, ``v`` and ``extra_cols`` with ``turn``: ``H`` at high water, ``L`` at low, else null.

    A high is greater than all values up to ``radius`` minutes before it and not less than any up to
    ``radius`` minutes after it, with at least one value on each side. A plateau is therefore flagged
    at its first point. Lows are defined symmetrically.

    A sliding window would scan every neighbor of every value, 360 of them in one-minute data. This
    instead searches outward in each slice's sorted array and short-circuits for most values.
    """
    intervals = F.transform(
        "minutes", lambda minute, idx: minute - F.get("minutes", idx - 1)
    )
    max_offset = F.ceil(radius / F.greatest(F.array_min(intervals), F.lit(1))).cast(
        "int"
    )
    turns = F.transform("heights", lambda v, idx: _classify_extremum(v, idx, radius))
    return (
        with_overlapping_slices(values, look_back=radius, look_ahead=radius)
        .groupBy(*keys, "slice")
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", "v", *extra_cols))).alias(
                "points"
            )
        )
        .transform(
            evaluate_once, minutes=F.col("points.minute"), heights=F.col("points.v")
        )
        .transform(evaluate_once, offsets=F.sequence(F.lit(1), max_offset))
        .select(*keys, "slice", F.inline(F.arrays_zip("points", turns.alias("turn"))))
        .select(*keys, "slice", "points.*", "turn")
        .filter(is_in_own_slice())
        .withColumn("t", from_epoch_minutes("minute"))
        .drop("minute")
    )


def _classify_extremum(v: Column, idx: Column, radius: int) -> Column:
    """Classify the point at ``idx`` in ``heights`` and ``minutes`` by comparing it with neighbors at ``offsets``."""

    def is_within_radius(other_idx: Column) -> Column:
        return F.abs(F.get("minutes", other_idx) - F.get("minutes", idx)) <= radius

    def is_extremum(compare: Callable[[Column, Column], Column]) -> Column:
        def is_dominated_at(offset: Column) -> Column:
            left_idx, right_idx = idx - offset, idx + offset
            matched_or_exceeded_before = ~compare(
                v, F.get("heights", left_idx)
            ) & is_within_radius(left_idx)
            exceeded_after = compare(F.get("heights", right_idx), v) & is_within_radius(
                right_idx
            )
            return matched_or_exceeded_before | exceeded_after

        is_candidate = ~F.coalesce(F.exists("offsets", is_dominated_at), F.lit(False))
        return is_candidate & is_within_radius(idx - 1) & is_within_radius(idx + 1)

    is_monotonic = (v - F.get("heights", idx - 1)) * (F.get("heights", idx + 1) - v) > 0
    return (
        F.when(is_monotonic, None)
        .when(is_extremum(operator.gt), "H")
        .when(is_extremum(operator.lt), "L")
    )


def high_low(
    values: DataFrame,
    keys: Sequence[str] = tuple(SERIES_KEY),
    radius: int = RADIUS_MINUTES,
) -> DataFrame:
    """Return high and low waters. ``ty`` is ``HH`` or ``LL`` for each GMT day's extremes, else ``H`` or ``L``."""
    extrema = with_turns(values, keys, radius=radius).filter(F.isnotnull("turn"))
    return extrema.select(*keys, "t", "v", tide_type([*keys, "slice"]).alias("ty"))


def tide_type(keys: Sequence[str], tie_breaker: str = "t") -> Column:
    """Return ``HH`` for the highest high and ``LL`` for the lowest low on each date of ``t``, else ``turn``."""
    turn = F.col("turn")
    most_extreme_first = F.when(turn == "H", -F.col("v")).otherwise(F.col("v"))
    day_window = Window.partitionBy(*keys, truncate_to_day("t"), turn).orderBy(
        most_extreme_first, tie_breaker
    )
    return F.when(F.row_number().over(day_window) == 1, F.concat(turn, turn)).otherwise(
        turn
    )


def aggregate_daily_tides(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the counts, sums and extremes per series and GMT ``day`` used by :func:`tidal_mean_aggregates`."""
    high, low = (F.when(F.col("turn") == turn, F.col("v")) for turn in "HL")
    return (
        with_turns(values, keys)
        .groupBy(*keys, "slice", truncate_to_day("t").alias("day"))
        .agg(
            F.count("v").alias("n_values"),
            F.sum("v").alias("total"),
            F.min("v").alias("lowest"),
            F.max("v").alias("highest"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(t))"))).alias("n_hours"),
            F.count(high).alias("n_highs"),
            F.sum(high).alias("total_of_highs"),
            F.max(high).alias("higher_high"),
            F.count(low).alias("n_lows"),
            F.sum(low).alias("total_of_lows"),
            F.min(low).alias("lower_low"),
        )
        .drop("slice")
    )


def tidal_mean_aggregates(prefix: str = "") -> dict[str, Column]:
    """Build aggregate expressions over :func:`aggregate_daily_tides` for mean levels, midpoints and tidal ranges.

    ``prefix`` is prepended to the input column names so they can be read from a struct.
    """

    def mean(sum_col: str, count_col: str) -> Column:
        return F.try_divide(F.sum(prefix + sum_col), F.sum(prefix + count_col))

    mhhw = F.avg(prefix + "higher_high")
    mllw = F.avg(prefix + "lower_low")
    mhw = mean("total_of_highs", "n_highs")
    mlw = mean("total_of_lows", "n_lows")
    return {
        "msl": mean("total", "n_values"),
        "mhhw": mhhw,
        "mhw": mhw,
        "mlw": mlw,
        "mllw": mllw,
        "mtl": (mhw + mlw) / 2,
        "dtl": (mhhw + mllw) / 2,
        "gt": mhhw - mllw,
        "mn": mhw - mlw,
    }


def monthly_mean(values: DataFrame) -> DataFrame:
    """Compute monthly mean sea level, mean high and low waters, tidal ranges and extremes for each series."""
    msl, *tidal_aggs = (
        expr.alias(name) for name, expr in tidal_mean_aggregates().items()
    )
    extremes = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    return (
        aggregate_daily_tides(values, SERIES_KEY)
        .groupBy(*SERIES_KEY, truncate_to_month("day").alias("month_start"))
        .agg(F.sum("n_values").alias("n_values"), msl, *extremes, *tidal_aggs)
    )


def subordinate_tide_tables(
    readings: DataFrame, offset_stations: DataFrame
) -> DataFrame:
    """Derive subordinate stations' highs and lows by applying time and height offsets to reference predictions."""
    offset_cols = [
        "offset_mode",
        "high_minutes",
        "low_minutes",
        "high_height",
        "low_height",
    ]
    station_offsets = offset_stations.select("reference_id", "station_id", *offset_cols)
    stations = Lookup(
        station_offsets.toDF("station_id", "subordinate_id", *offset_cols), "station_id"
    )
    predicted = get_deduplicated_values(
        stations.restrict(
            normalize_readings(readings, "predictions"), spread_by="reading_id"
        )
    )
    extrema = with_turns(predicted, SERIES_KEY, "reading_id").filter(
        F.isnotnull("turn")
    )

    minutes, height = (
        F.when(F.col("turn") == "H", F.col(f"high_{suffix}")).otherwise(
            F.col(f"low_{suffix}")
        )
        for suffix in ("minutes", "height")
    )
    mode, v = F.col("offset_mode"), F.col("v")
    return (
        stations.join(extrema, spread_by="t", skewed_like=readings)
        .select(
            F.col("subordinate_id").alias("station_id"),
            "reading_id",
            "datum",
            "units",
            add_minutes("t", minutes).alias("t"),
            F.when(mode == "ratio", v * height)
            .when(mode == "add", v + from_metres(height, "units"))
            .alias("v"),
            F.col("turn").alias("ty"),
        )
        .dropna(subset=["t", "v"])
    )
