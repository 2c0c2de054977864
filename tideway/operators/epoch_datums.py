"""Estimate tidal datums for gauges with short records by simultaneous comparison with a control station.

A few weeks of tides are a poor estimate of a 19-year mean, but their deviation from it is similar at
a gauge and at its control station, whose 19-year datums are known. Mean levels are therefore transferred
by their difference and ranges by their ratio (Marmer, "Tidal Datum Planes", 1951).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import LEVEL_DECIMALS, lookup_first_match, to_metres
from tideway.functions.times import add_minutes
from tideway.operators.levels import GAUGE_FIELDS, gauge_levels, build_gauge_lookup
from tideway.operators.networks import get_control_stations
from tideway.operators.quality import remove_spikes
from tideway.operators.tides import aggregate_daily_tides, tidal_mean_aggregates
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.staging import checkpoint

# Below this mean range, as on lakes, highs and lows are noise and range ratios are meaningless.
MIN_RANGE_M = 0.03
# One spring-neap cycle. A shorter overlap may be biased towards spring or neap tides.
MIN_DAYS = 15

_MEAN_LEVELS = ("msl", "mtl", "dtl")
_RANGES = ("mn", "gt")
_MIN_DIVISOR_M = 1e-6


def compute_epoch_tidal_datums(
    readings: DataFrame, documents: DataFrame, surveys: DataFrame | None = None
) -> DataFrame:
    """Return one row per gauge with its datums in metres above station zero, using the standard comparison.

    Levels are averaged per station and hour, with ``surveys`` taking precedence over readings.
    ``n_days`` counts the GMT dates on which gauge and control both have all 24 hours, and only those are
    compared. ``status`` is ``primary`` (no control), ``no_overlap``, ``incomplete`` (a datum is null) or ``ok``.
    """
    documents = checkpoint(documents.select(*GAUGE_FIELDS, "kind"))
    gauges = get_control_stations(documents)
    daily_tides = aggregate_daily_tides(
        _compute_hourly_means(
            gauge_levels(readings, build_gauge_lookup(documents)), surveys
        ),
        ["station_id"],
    )
    complete_days = checkpoint(
        daily_tides.filter("n_hours = 24").select(
            "station_id", "day", F.struct("*").alias("own")
        )
    )
    comparison = _compare_with_control(
        complete_days, Lookup(gauges.filter(F.isnotnull("control_id")), "station_id")
    )

    def get_published_datum(name: str) -> Column:
        value = lookup_first_match(
            F.col("datums.datums.name"), F.col("datums.datums.value"), name.upper()
        )
        return to_metres(value, "datums.units").alias(name)

    published = documents.select(
        "station_id", F.struct(*map(get_published_datum, (*_MEAN_LEVELS, *_RANGES)))
    )
    accepted, gauge, control = map(F.col, ("accepted", "own", "control"))
    msl, mtl, dtl = (
        accepted[name] + gauge[name] - control[name] for name in _MEAN_LEVELS
    )
    mn, gt = (
        F.when(
            control[name] >= _MIN_DIVISOR_M,
            accepted[name] * gauge[name] / control[name],
        )
        for name in _RANGES
    )
    datums = {"msl": msl, "mtl": mtl, "dtl": dtl, "mn": mn, "gt": gt}
    datums |= {
        "mhw": mtl + mn / 2,
        "mlw": mtl - mn / 2,
        "mhhw": dtl + gt / 2,
        "mllw": dtl - gt / 2,
    }
    status = (
        F.when(F.isnull("control_id"), "primary")
        .when(F.isnull("n_days"), "no_overlap")
        .when((msl + mtl + dtl + mn + gt).isNull(), "incomplete")
        .otherwise("ok")
    )
    return (
        Lookup(published.toDF("control_id", "accepted"), "control_id")
        .join(gauges, "left", spread_by="station_id")
        .join(comparison, "station_id", "left")
        .select(
            *("station_id", "control_id", status.alias("status")),
            F.coalesce("n_days", F.lit(0)).cast("int").alias("n_days"),
            *(datum.alias(name) for name, datum in datums.items()),
        )
    )


def compute_screened_tidal_datums(
    readings: DataFrame,
    documents: DataFrame,
    surveys: DataFrame | None = None,
    min_hours: int = 22,
) -> DataFrame:
    """Compute epoch datums for gauges with a control, screening for spikes, short overlaps and non-tidal water.

    Levels are sampled hourly, preferring ``surveys`` to readings, and spikes are removed. A day is
    compared if both stations have a high, a low, and levels in at least ``min_hours`` of its hours.
    ``status`` is ``ok``, or ``short_overlap`` for provisional datums based on fewer than ``MIN_DAYS``
    days. Any other status explains why the datums are null: ``control_unknown``,
    ``control_without_datums``, ``no_simultaneous_days`` or ``no_measurable_tide``. ``n_days`` and
    ``msl_std_error``, the standard error of the mean daily difference, indicate how reliable a result is.
    """
    documents = checkpoint(documents.select(*GAUGE_FIELDS, "kind"))
    gauges = build_gauge_lookup(documents, "datums.epoch")
    station_pairs = Lookup(
        get_control_stations(documents).filter(F.isnotnull("control_id")), "station_id"
    )

    hourly_levels = _sample_hourly_levels(gauge_levels(readings, gauges), surveys)
    daily_tides = aggregate_daily_tides(
        remove_spikes(hourly_levels, ["station_id"]), ["station_id"]
    )
    complete_days = daily_tides.filter(
        (F.col("n_hours") >= min_hours) & (F.col("n_highs") > 0) & (F.col("n_lows") > 0)
    )
    comparison = _compare_with_control(
        checkpoint(
            complete_days.select("station_id", "day", F.struct("*").alias("own"))
        ),
        station_pairs,
    )

    controls = Lookup(
        gauges.table.select(
            F.col("station_id").alias("control_id"), "epoch", "heights"
        ),
        "control_id",
    )
    datums = _transfer_datums()
    status = (
        F.when(F.isnull("heights"), "control_unknown")
        .when(
            sum(_accepted_control_datums().values()).isNull(), "control_without_datums"
        )
        .when(F.isnull("n_days"), "no_simultaneous_days")
        .when(
            F.least("own.mn", "control.mn", _accepted_control_datums()["mn"])
            < MIN_RANGE_M,
            "no_measurable_tide",
        )
        .when(F.col("n_days") < MIN_DAYS, "short_overlap")
        .otherwise("ok")
    )
    has_datums = F.col("status").isin("ok", "short_overlap")
    datums["msl_std_error"] = F.col("msl_std_error")
    return (
        controls.join(station_pairs.table, "left", spread_by="station_id")
        .join(comparison, "station_id", "left")
        .withColumn("status", status)
        .select(
            *("station_id", "control_id", "epoch", "status"),
            F.coalesce("n_days", F.lit(0)).alias("n_days"),
            *(F.when(has_datums, datum).alias(name) for name, datum in datums.items()),
        )
    )


def _union_level_sources(levels: DataFrame, surveys: DataFrame | None) -> DataFrame:
    """Union surveyed and merged levels. The lowest ``source``, then the lowest ``arrival``, takes precedence."""
    ranked = levels.selectExpr(
        "station_id", "t", "level", "1 AS source", "reading_id AS arrival"
    )
    if surveys is None:
        return ranked
    return ranked.union(
        surveys.selectExpr("station_id", "t", "level", "0", "level_id").dropna(
            subset="level"
        )
    )


def _compute_hourly_means(levels: DataFrame, surveys: DataFrame | None) -> DataFrame:
    """Average deduplicated levels per hour. Summing whole nanometres makes the rounded result order-independent."""
    deduplicated = first_row_per_key(
        _union_level_sources(levels, surveys),
        ["station_id", "t"],
        ["source", "arrival"],
    )
    scaled_mean = F.sum(F.rint(F.col("level") * 1e9)) / (
        F.count("*") * 10 ** (9 - LEVEL_DECIMALS)
    )
    by_hour = deduplicated.groupBy(
        "station_id", add_minutes("t", -F.minute("t")).alias("t")
    )
    return by_hour.agg((F.round(scaled_mean) / 10**LEVEL_DECIMALS).alias("v"))


def _sample_hourly_levels(levels: DataFrame, surveys: DataFrame | None) -> DataFrame:
    """Keep each hour's first level, preferring surveys, so densely sampled hours do not bias the daily mean."""
    by_hour = _union_level_sources(levels, surveys).withColumn(
        "hour_start", add_minutes("t", -F.minute("t"))
    )
    first_per_hour = first_row_per_key(
        by_hour, ["station_id", "hour_start"], ["source", "t", "arrival"]
    )
    return first_per_hour.selectExpr("station_id", "t", "level AS v")


def _compare_with_control(daily_tides: DataFrame, station_pairs: Lookup) -> DataFrame:
    """Compute tidal means for each gauge (``own``) and its ``control`` over their overlapping days."""
    control_days = daily_tides.toDF("control_id", "day", "control").hint("merge")

    def aggregate_means(side: str) -> Column:
        return F.struct(
            *(
                mean.alias(name)
                for name, mean in tidal_mean_aggregates(f"{side}.").items()
            )
        ).alias(side)

    daily_difference = F.col("own.total") / F.col("own.n_values") - F.col(
        "control.total"
    ) / F.col("control.n_values")
    return (
        station_pairs.join(daily_tides, spread_by="day")
        .join(control_days, ["control_id", "day"])
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_days"),
            aggregate_means("own"),
            aggregate_means("control"),
            (F.stddev_samp(daily_difference) / F.sqrt(F.count("*"))).alias(
                "msl_std_error"
            ),
        )
    )


def _accepted_control_datums() -> dict[str, Column]:
    """Return the control station's 19-year levels and ranges, derived from the ``heights`` in its document."""
    msl, mhhw, mhw, mlw, mllw = (
        F.col("heights")[name] for name in ("MSL", "MHHW", "MHW", "MLW", "MLLW")
    )
    return {
        "msl": msl,
        "mtl": (mhw + mlw) / 2,
        "dtl": (mhhw + mllw) / 2,
        "mn": mhw - mlw,
        "gt": mhhw - mllw,
    }


def _transfer_datums() -> dict[str, Column]:
    """Estimate the gauge's 19-year levels and ranges from the control station's accepted datums."""
    accepted = _accepted_control_datums()
    gauge = F.col("own")
    control = F.col("control")
    msl, mtl, dtl = (
        accepted[name] + gauge[name] - control[name] for name in ("msl", "mtl", "dtl")
    )
    mn, gt = (
        accepted[name] * F.try_divide(gauge[name], control[name])
        for name in ("mn", "gt")
    )
    mhw, mlw = mtl + mn / 2, mtl - mn / 2
    # The two ranges are transferred separately, so a short overlap could otherwise give MHHW < MHW or MLLW > MLW.
    mhhw = F.greatest(dtl + gt / 2, mhw)
    mllw = F.least(dtl - gt / 2, mlw)
    levels = {
        "mhhw": mhhw,
        "mhw": mhw,
        "msl": msl,
        "mtl": mtl,
        "dtl": (mhhw + mllw) / 2,
        "mlw": mlw,
        "mllw": mllw,
    }
    return levels | {"mn": mn, "gt": mhhw - mllw}
