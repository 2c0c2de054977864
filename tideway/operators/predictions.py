"""Harmonic tide prediction, based on Schureman, "Manual of Harmonic Analysis and Prediction of Tides" (1958).

The water level is mean sea level above the requested datum plus, for each constituent,
``node_factor * amplitude * cos(speed * hours + v0u - phase)``, with hours counted from the start of
the year. Node factors and equilibrium arguments vary by year and come from a lookup table.
Times are GMT, except in the local predictions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import datum_heights, metres_per_unit, to_metres
from tideway.functions.times import (
    MINUTES_PER_DAY,
    add_minutes,
    epoch_minutes,
    from_epoch_minutes,
    minutes_between,
)
from tideway.operators.conversions import (
    TIME_ZONE_COLUMNS,
    uses_daylight_saving,
    to_requested_time_zone,
)
from tideway.operators.tides import RADIUS_MINUTES, with_turns
from tideway.patterns.lookup import Lookup
from tideway.patterns.staging import checkpoint, evaluate_once, fan_out

DEFAULT_STEP_MINUTES = 6

# Long requests are split into chunks of this many points and distributed across the cluster.
_POINTS_PER_CHUNK = 2048
_CHUNKS_PER_TASK = 4096
_CHUNKS_PER_BATCH = 128

_TABLE_DECIMALS = 3


def plan_prediction_years(
    requests: DataFrame,
    documents: DataFrame,
    arguments: DataFrame,
    margin_minutes: int | Column = 0,
    *extra_cols: str
) -> DataFrame:
    """Return one row per request and year, with its harmonic ``terms`` or the ``reason`` it cannot be predicted.

    Each period is padded by ``margin_minutes`` on both sides. ``extra_cols`` are passed through from the requests.
    """
    stations = Lookup(_extract_station_harmonics(documents), "station_id")
    arguments_by_name = F.map_from_entries(
        F.collect_set(F.struct("constituent", F.struct("node_factor", "v0u")))
    )
    yearly_arguments = arguments.groupBy("tide_year").agg(
        arguments_by_name.alias("arguments")
    )

    def build_term(constituent: Column) -> Column:
        argument = F.col("arguments")[constituent["name"]]
        return F.struct(
            (argument["node_factor"] * constituent["amplitude"]).alias("amplitude"),
            F.radians(constituent["speed"] / 60).alias("speed"),
            F.radians(argument["v0u"] - constituent["phase"]).alias("phase"),
        )

    terms = F.filter(
        F.transform("waves", build_term),
        lambda x: (x["amplitude"] + x["speed"] + x["phase"]).isNotNull(),
    )
    reason = (
        F.when(F.isnull("heights"), "no_document")
        .when(F.isnull("mean_level"), "no_datum_height")
        .when(F.isnull("arguments"), "year_without_arguments")
        .when(F.isnull("terms") | (F.array_size("terms") == 0), "no_usable_constituent")
    )
    interval = F.col("interval_code")
    step = F.coalesce(
        F.when(interval == "h", 60),
        interval.try_cast("int"),
        F.lit(DEFAULT_STEP_MINUTES),
    )
    padded_begin = add_minutes("begin_ts", -margin_minutes)
    padded_end = add_minutes("end_ts", margin_minutes)
    return checkpoint(
        stations.join(requests, "left", spread_by="request_id")
        .withColumn(
            "tide_year", F.explode(F.sequence(F.year(padded_begin), F.year(padded_end)))
        )
        .join(F.broadcast(yearly_arguments), "tide_year", "left")
        .withColumns(
            {
                "terms": terms,
                "mean_level": F.col("heights")["MSL"]
                - F.col("heights")[F.upper("datum")],
            }
        )
        .select(
            *(
                "request_id",
                "station_id",
                "begin_ts",
                "end_ts",
                "units",
                "tide_year",
                "mean_level",
                "terms",
            ),
            epoch_minutes(padded_begin).alias("first_minute"),
            epoch_minutes(padded_end).alias("last_minute"),
            step.alias("step"),
            reason.alias("reason"),
            *extra_cols,
        )
    )


def _extract_station_harmonics(documents: DataFrame) -> DataFrame:
    def normalize_constituent(constituent: Column) -> Column:
        return F.struct(
            constituent["name"].alias("name"),
            to_metres(constituent["amplitude"], "tidal_constituents.units").alias(
                "amplitude"
            ),
            constituent["speed"].alias("speed"),
            constituent["phase_GMT"].alias("phase"),
        )

    constituents = F.transform(
        "tidal_constituents.HarmonicConstituents", normalize_constituent
    )
    return documents.select(
        "station_id",
        datum_heights("datums").alias("heights"),
        constituents.alias("waves"),
    )


def find_unpredictable_requests(request_years: DataFrame) -> DataFrame:
    """Return the requests that cannot be predicted for some or all of their years, with the reason."""
    return (
        request_years.filter(F.isnotnull("reason"))
        .groupBy("request_id", "station_id", "reason")
        .agg(
            F.min("tide_year").alias("first_year"),
            F.max("tide_year").alias("last_year"),
        )
    )


def _compute_tide_curve(
    request_years: DataFrame, *extra_cols: str, for_turns: bool | Column = False
) -> DataFrame:
    """Return one row per step, with time ``t`` and level ``v``. Points are indexed from the start of the period.

    ``for_turns`` prunes the points that cannot affect :func:`_find_extrema`.
    """
    origin = F.col("first_minute")
    step = F.col("step")

    def get_year_start_minute(year: Column) -> Column:
        return (
            F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long")
            * MINUTES_PER_DAY
        )

    year_start = F.col("year_start")
    year_end = get_year_start_minute(F.col("tide_year") + 1) - 1
    first_point = F.col("first_point")
    last_point = F.col("last_point")
    chunk_start = F.col("piece")
    chunks = (
        request_years.filter(F.isnull("reason"))
        .withColumn("year_start", get_year_start_minute(F.col("tide_year")))
        .withColumn(
            "first_point", F.ceil((F.greatest(origin, year_start) - origin) / step)
        )
        .withColumn(
            "last_point", F.floor((F.least("last_minute", year_end) - origin) / step)
        )
        .filter(first_point <= last_point)
        .withColumn(
            "piece",
            F.explode(F.sequence(first_point, last_point, F.lit(_POINTS_PER_CHUNK))),
        )
    )
    chunk_spec = F.struct(
        *("terms", "mean_level", "year_start", "step"),
        (origin + chunk_start * step).alias("start"),
        F.least(F.lit(_POINTS_PER_CHUNK), last_point - chunk_start + 1).alias(
            "n_points"
        ),
        metres_per_unit("units").alias("unit"),
        F.lit(for_turns).alias("for_turns"),
    )
    request_cols = ["request_id", "begin_ts", "end_ts"]
    return (
        _evaluate_chunks(
            fan_out(
                chunks.select(*request_cols, *extra_cols, chunk_spec.alias("piece")),
                _CHUNKS_PER_TASK,
            )
        )
        .select(*request_cols, *extra_cols, F.inline("points"))
        .select(
            *request_cols,
            from_epoch_minutes("minute").alias("t"),
            "v",
            "may_turn",
            *extra_cols,
        )
    )


def _evaluate_chunks(chunks: DataFrame) -> DataFrame:
    """Replace each ``piece`` with its ``points``. Uses NumPy because Spark would interpret the sum term by term."""

    def build_extrema_masks(
        v: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of candidate extrema and of the points needed to check candidates in this and adjacent chunks.

        A point inside a strictly monotonic run is not an extremum. The min and max within ``radius`` of a point
        are adjacent to it, at the window edge, or outside such runs. A run must hold whichever way values round.
        """
        scaled = v * 10**_TABLE_DECIMALS
        tolerance = 1e-9 * (1 + np.abs(scaled))
        low = np.rint(scaled - tolerance)
        high = np.rint(scaled + tolerance)
        is_rising = low[1:] > high[:-1]
        is_falling = high[1:] < low[:-1]
        is_candidate = np.ones(len(v), bool)
        is_needed = np.zeros(len(v), bool)
        is_candidate[1:-1] = ~(
            is_rising[:-1] & is_rising[1:] | is_falling[:-1] & is_falling[1:]
        )
        is_needed[
            np.add.outer(
                np.flatnonzero(is_candidate), [-radius, -1, 0, 1, radius]
            ).clip(0, len(v) - 1)
        ] = True
        is_needed[: radius + 1] = is_needed[-radius - 1 :] = True
        return is_candidate, is_needed

    def compute_points(chunk: dict) -> tuple[np.ndarray, ...]:
        minutes = chunk["start"] + chunk["step"] * np.arange(
            chunk["n_points"], dtype=np.int64
        )
        elapsed = (minutes - chunk["year_start"]).astype(float)
        level = np.full(len(minutes), chunk["mean_level"])
        for term in chunk["terms"]:
            level += term["amplitude"] * np.cos(term["speed"] * elapsed + term["phase"])
        v = level / chunk["unit"]
        if not chunk["for_turns"]:
            return minutes, v, np.ones(len(v), bool)
        is_candidate, is_needed = build_extrema_masks(
            v, RADIUS_MINUTES // chunk["step"]
        )
        return minutes[is_needed], v[is_needed], is_candidate[is_needed]

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNKS_PER_BATCH):
                sub_batch = batch.slice(start, _CHUNKS_PER_BATCH)
                fields = list(zip(*map(compute_points, sub_batch["piece"].to_pylist())))
                values = pa.StructArray.from_arrays(
                    list(map(np.concatenate, fields)), ["minute", "v", "may_turn"]
                )
                offsets = pa.array(np.cumsum([0, *map(len, fields[0])]), pa.int32())
                yield sub_batch.drop_columns("piece").append_column(
                    "points", pa.ListArray.from_arrays(offsets, values)
                )

    null_points = F.lit(None).cast(
        "array<struct<minute bigint, v double, may_turn boolean>>"
    )
    return chunks.mapInArrow(
        evaluate_batches, chunks.drop("piece").withColumn("points", null_points).schema
    )


def _find_extrema(curve: DataFrame, keys: list[str], *extra_cols: str) -> DataFrame:
    """Find the high and low waters in the output of :func:`_compute_tide_curve`, comparing rounded heights."""
    labeled = with_turns(
        curve.withColumn("v", F.round("v", _TABLE_DECIMALS)),
        keys,
        "may_turn",
        *extra_cols,
    )
    return labeled.filter(F.col("may_turn") & F.isnotnull("turn"))


def predict_tides(request_years: DataFrame) -> DataFrame:
    """Predict the water level at every step of every request, in the request's datum and units."""
    return _compute_tide_curve(request_years).select("request_id", "t", "v")


def plan_tide_table_years(
    requests: DataFrame, documents: DataFrame, arguments: DataFrame
) -> DataFrame:
    """Run :func:`plan_prediction_years` with enough padding to detect extrema at the boundaries of a period."""
    return plan_prediction_years(requests, documents, arguments, RADIUS_MINUTES)


def tide_tables(request_years: DataFrame) -> DataFrame:
    """Return the high and low waters on the six-minute curves of :func:`plan_tide_table_years`, to three decimals."""
    return (
        _find_extrema(
            _compute_tide_curve(request_years, for_turns=True),
            ["request_id", "begin_ts", "end_ts"],
        )
        .filter(F.col("t").between(F.col("begin_ts"), F.col("end_ts")))
        .select("request_id", "t", "v", F.col("turn").alias("ty"))
    )


def plan_local_prediction_years(
    requests: DataFrame, documents: DataFrame, arguments: DataFrame
) -> DataFrame:
    """Run :func:`plan_prediction_years` for bounds in the zone given by ``time_zone`` and ``TIME_ZONE_COLUMNS``."""
    fixed_offset = F.when(F.col("time_zone") == "gmt", 0).otherwise(
        F.coalesce(F.abs("timezone_corr") * 60, F.lit(0))
    )
    max_offset = F.when(uses_daylight_saving(), MINUTES_PER_DAY).otherwise(fixed_offset)
    margin = max_offset + F.when(F.col("is_table"), RADIUS_MINUTES).otherwise(0)
    flagged = requests.withColumn("is_table", F.col("interval_code").eqNullSafe("hilo"))
    return plan_prediction_years(
        flagged,
        documents,
        arguments,
        margin,
        "is_table",
        "time_zone",
        *TIME_ZONE_COLUMNS,
    )


def predict_local_tides(request_years: DataFrame, *extra_cols: str) -> DataFrame:
    """Predict curves and tide tables on a grid aligned to each request's start time in its own time zone.

    Rows have ``t_gmt``, the local ``t`` and, for tide tables, ``ty``. An hour skipped by a DST transition
    yields no rows, and a repeated hour yields them twice. ``extra_cols`` are passed through from the requests.
    """
    step, start = F.col("step"), F.col("first_minute")

    def get_offset_for_week(week: Column) -> Column:
        year_start = F.make_date("tide_year", F.lit(1), F.lit(1)).cast("timestamp_ntz")
        sample_ts = add_minutes(year_start, week * 7 * MINUTES_PER_DAY)
        return minutes_between(sample_ts, to_requested_time_zone(sample_ts))

    # The local grid maps to one GMT grid per UTC offset used during the year. These grids usually coincide.
    offsets = F.transform(F.sequence(F.lit(0), F.lit(53)), get_offset_for_week)
    origins = F.transform(
        offsets,
        lambda offset: start + F.pmod(epoch_minutes("begin_ts") - offset - start, step),
    )
    valid_years = evaluate_once(
        request_years.filter(F.isnull("reason")),
        origins=F.array_compact(F.array_distinct(origins)),
    )
    grids = valid_years.withColumn("first_minute", F.explode("origins"))

    def compute_points(is_table: bool) -> DataFrame:
        # Prune only with a single grid. With several, each covers part of the year, so neighbors are not yet known.
        for_turns = F.col("is_table") & (F.size("origins") == 1)
        selected_grids = grids.filter(F.col("is_table") == is_table)
        return (
            _compute_tide_curve(
                selected_grids,
                *extra_cols,
                "step",
                "time_zone",
                *TIME_ZONE_COLUMNS,
                for_turns=for_turns,
            )
            .transform(evaluate_once, local=to_requested_time_zone())
            .filter(minutes_between("begin_ts", "local") % step == 0)
            .withColumn(
                "in_period", F.col("local").between(F.col("begin_ts"), F.col("end_ts"))
            )
        )

    extrema = _find_extrema(
        compute_points(True), ["request_id", *extra_cols], "local", "in_period"
    )
    combined = compute_points(False).unionByName(extrema, allowMissingColumns=True)
    return combined.filter("in_period").selectExpr(
        "request_id", *extra_cols, "t AS t_gmt", "local AS t", "v", "turn AS ty"
    )
