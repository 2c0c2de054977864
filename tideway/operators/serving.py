"""Serve requests from stored data in the requested datum, units, interval and time zone."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property, partial, reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import HOURLY_DATUMS, from_metres, to_metres
from tideway.functions.times import (
    MINUTES_PER_DAY,
    add_minutes,
    truncate_to_day,
    truncate_to_month,
)
from tideway.operators import predictions
from tideway.operators.conversions import (
    TIME_ZONE_COLUMNS,
    time_zone_error,
    convert_units,
    to_requested_time_zone,
    with_station_time_zones,
)
from tideway.operators.currents import max_slack
from tideway.operators.levels import (
    GAUGE_FIELDS,
    gauge_levels,
    build_gauge_lookup,
    get_datum_height,
    get_convertible_levels,
)
from tideway.operators.records import union_blocks
from tideway.operators.requests import normalize_arguments, interval_minutes
from tideway.operators.series import (
    deduplicate_keeping_column_order,
    minute_of_day,
    on_grid,
)
from tideway.operators.tides import RADIUS_MINUTES, tide_type, with_turns
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import first_row_per_key
from tideway.patterns.slices import filter_by_slices, slices_between, with_join_slice
from tideway.patterns.staging import checkpoint, run_concurrently, evaluate_once
from tideway.sources.output import stage


class RequestHandler(ABC):
    """Base handler holding valid requests with their station time zone, ``step`` in minutes and any rejection ``reason``."""

    def __init__(
        self,
        valid_requests: DataFrame,
        stations: Lookup,
        step: Column,
        rejection_rules: Mapping[str, Column],
        *own: Column
    ):
        self.requests = checkpoint(
            stations.join(
                normalize_arguments(valid_requests), "left", spread_by="request_id"
            ).select(
                *(
                    "request_id",
                    "station_id",
                    "product",
                    "begin_ts",
                    "end_ts",
                    "time_zone",
                    *TIME_ZONE_COLUMNS,
                    *own,
                ),
                F.col("units").alias("wanted_units"),
                step.alias("step"),
                F.coalesce(
                    *(
                        F.when(condition, reason)
                        for reason, condition in rejection_rules.items()
                    )
                ).alias("reason"),
            )
        )

    @abstractmethod
    def answers(self, readings: DataFrame, *, named: Sequence[str] = ()) -> DataFrame:
        """Return one row per request and value, with ``t_gmt`` in GMT and ``t`` in the requested time zone.

        ``named`` lists the request columns to include: ``station_id``, ``product`` or both.
        """

    def unanswered(self, results: DataFrame) -> DataFrame:
        """Return the requests with no rows in ``results`` and the ``reason``. These must be sent to the service."""
        return _find_unanswered_requests(self.explained(), results)

    def explained(self) -> DataFrame:
        """Return every request with the ``reason`` to report if it produces no rows."""
        reason = F.coalesce("reason", time_zone_error(), F.lit("no_stored_data"))
        return self.requests.select(
            "request_id", "station_id", "product", reason.alias("reason")
        )

    def _wanted(
        self, *keys: str, margin: int | Column = 0, only: Column | str = "true"
    ) -> Lookup:
        """Build a request lookup keyed by ``keys`` and slice, with ``earliest`` and ``latest`` bounds in GMT.

        Request bounds are in local time, so they are padded by the largest possible time zone offset.
        """
        padding = (
            F.greatest(F.abs("timezone_corr") * 60, F.lit(MINUTES_PER_DAY)) + margin
        )
        bounds = {
            "earliest": add_minutes("begin_ts", -padding),
            "latest": add_minutes("end_ts", padding),
        }
        requests = (
            self.requests.filter(F.isnull("reason")).filter(only).withColumns(bounds)
        )
        return Lookup(
            requests.withColumn("slice", slices_between(*bounds)), *keys, "slice"
        )

    @staticmethod
    def _pair(request_lookup: Lookup, stored: DataFrame) -> DataFrame:
        """Join requests to the rows aligned to their interval and within their padded period.

        ``t`` is converted to the requested time zone, and the GMT timestamp is kept as ``t_gmt``.
        ``stored`` has no duplicates, so the number of rows per slice is bounded.
        """
        # A row can match many requests. Compute the minute of day once per row and the local time once per match.
        with_minute = evaluate_once(with_join_slice(stored), _minute=minute_of_day())
        matches_request = F.col("t").between(F.col("earliest"), F.col("latest")) & (
            F.col("_minute") % F.col("step") == 0
        )
        joined = evaluate_once(
            request_lookup.join(with_minute, spread_by=None).filter(matches_request),
            _local=to_requested_time_zone(),
        )
        return joined.withColumns({"t_gmt": F.col("t"), "t": F.col("_local")}).drop(
            "_minute", "_local"
        )


def _in_period() -> Column:
    return F.col("t").between(F.col("begin_ts"), F.col("end_ts"))


def _find_unanswered_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    return requests.join(results.select("request_id").distinct(), "request_id", "anti")


def _build_time_zone_lookup(
    documents: DataFrame, zones: DataFrame, *extra_cols: Column | str
) -> Lookup:
    return Lookup(
        with_station_time_zones(documents, zones).select(
            "station_id", *TIME_ZONE_COLUMNS, *extra_cols
        ),
        "station_id",
    )


def _build_gauge_time_zone_lookup(documents: DataFrame, zones: DataFrame) -> Lookup:
    return build_gauge_lookup(
        with_station_time_zones(documents, zones), *TIME_ZONE_COLUMNS
    )


class _GaugeRequestHandler(RequestHandler):
    """Base handler for requests served from all of a gauge's level products, in any datum with a known height.

    ``answers`` also accepts ``levels``: optional precomputed merged gauge levels covering at least the ``wanted`` slices.
    """

    # Maps each supported product to the sampling interval of its input levels, in minutes.
    STEPS: ClassVar[dict[str, int]]

    def __init__(
        self,
        valid_requests: DataFrame,
        documents: DataFrame,
        zones: DataFrame,
        gauges: Lookup | None = None,
    ):
        self.gauges = gauges or _build_gauge_time_zone_lookup(documents, zones)
        step = F.coalesce(
            *(
                F.when(F.col("product") == product, minutes)
                for product, minutes in self.STEPS.items()
            )
        )
        height = get_datum_height(F.col("datum"))
        rejection_rules = {
            "product_not_served": step.isNull(),
            "no_document": F.isnull("heights"),
            "no_height": height.isNull(),
        }
        super().__init__(
            valid_requests, self.gauges, step, rejection_rules, height.alias("height")
        )

    @cached_property
    def wanted(self) -> Lookup:
        """The request lookup, keyed by station and slice."""
        return self._wanted("station_id", margin=self._margin())

    def _margin(self) -> int | Column:
        """Return the minutes of extra data needed on each side of a request's period."""
        return 0

    def _levels(self, readings: DataFrame, levels: DataFrame | None) -> DataFrame:
        source = readings if levels is None else levels
        filtered = filter_by_slices(
            source.filter(on_grid(min(self.STEPS.values()))), self.wanted
        )
        return gauge_levels(filtered, self.gauges) if levels is None else filtered

    @staticmethod
    def _as_asked(level_col: str) -> Column:
        return from_metres(F.col(level_col) - F.col("height"), "wanted_units").alias(
            "v"
        )


class LevelRequestHandler(_GaugeRequestHandler):
    """Serves six-minute and hourly levels."""

    STEPS = {"water_level": 6, "hourly_height": 60}

    def answers(
        self,
        readings: DataFrame,
        levels: DataFrame | None = None,
        *,
        named: Sequence[str] = ()
    ) -> DataFrame:
        matched = self._pair(self.wanted, self._levels(readings, levels)).filter(
            _in_period()
        )
        return matched.select(
            "request_id", *named, "t_gmt", "t", self._as_asked("level")
        )


class AllLevelRequestHandler(LevelRequestHandler):
    """Serves one-minute, six-minute and hourly levels."""

    STEPS = LevelRequestHandler.STEPS | {"one_minute_water_level": 1}


class HighLowRequestHandler(_GaugeRequestHandler):
    """Serves observed high and low waters. ``HH`` and ``LL`` mark the daily extremes in the requested time zone."""

    STEPS = {"high_low": 1}

    def _margin(self) -> int:
        # Finding a day's highest tide requires the full day plus the surrounding hours.
        return MINUTES_PER_DAY + RADIUS_MINUTES

    def answers(
        self,
        readings: DataFrame,
        levels: DataFrame | None = None,
        *,
        named: Sequence[str] = ()
    ) -> DataFrame:
        turns = with_turns(
            self._levels(readings, levels).withColumnRenamed("level", "v"),
            ["station_id"],
        )
        tides = self._pair(self.wanted, turns.filter(F.isnotnull("turn"))).dropna(
            subset="t"
        )
        classified = tides.withColumn("ty", tide_type(["request_id"], "t_gmt"))
        return classified.filter(_in_period()).select(
            "request_id", *named, "t_gmt", "t", self._as_asked("v"), "ty"
        )


class MeanRequestHandler(_GaugeRequestHandler):
    """Serves daily and monthly means, using the first stored mean or falling back to the average of hourly levels."""

    STEPS = {"daily_mean": 60, "monthly_mean": 60}

    def _margin(self) -> Column:
        return (
            F.when(F.col("product") == "monthly_mean", 31).otherwise(1)
            * MINUTES_PER_DAY
        )

    def answers(
        self,
        readings: DataFrame,
        levels: DataFrame | None = None,
        *,
        named: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per request and day or month starting in its period, with the ``origin`` of the mean.

        Stored means keep their date in every time zone. Computed means use the requested time zone's day boundaries.
        """
        is_monthly = F.col("product") == "monthly_mean"
        bucket_start = (
            F.when(is_monthly, truncate_to_month("t"))
            .otherwise(truncate_to_day("t"))
            .cast("timestamp_ntz")
        )
        filtered = filter_by_slices(readings, self.wanted)

        mean_readings = get_convertible_levels(
            filtered, self.gauges, tuple(self.STEPS)
        ).withColumn("t", bucket_start)
        means = first_row_per_key(
            mean_readings, ["station_id", "product", "t"], ["reading_id"]
        )
        means = with_join_slice(
            means.select(
                "station_id", F.col("product").alias("stored_product"), "t", "level"
            )
        )
        stored_means = self.wanted.join(means, spread_by=None).filter(
            "product = stored_product"
        )
        hourly_levels = self._pair(
            self.wanted, self._levels(readings, levels)
        ).withColumn("t", bucket_start)

        def select_candidates(df: DataFrame, origin: str) -> DataFrame:
            return df.filter(_in_period()).select(
                "request_id", *named, "t", self._as_asked("level").alias(origin)
            )

        is_stored = F.count("stored") > 0
        return (
            select_candidates(stored_means, "stored")
            .unionByName(
                select_candidates(hourly_levels, "computed"), allowMissingColumns=True
            )
            .groupBy("request_id", *named, "t")
            .agg(
                F.coalesce(F.max("stored"), F.avg("computed")).alias("v"),
                F.when(is_stored, "stored").otherwise("computed").alias("origin"),
                F.when(~is_stored, F.count("computed")).alias("n_values"),
            )
        )


class PredictionRequestHandler(RequestHandler):
    """Serves tide curves and tide tables from harmonic constituents. No readings are required."""

    def __init__(
        self,
        valid_requests: DataFrame,
        documents: DataFrame,
        zones: DataFrame,
        arguments: DataFrame,
    ):
        rejection_rules = {"product_not_served": F.col("product") != "predictions"}
        step = interval_minutes(predictions.DEFAULT_STEP_MINUTES)
        super().__init__(
            valid_requests,
            _build_time_zone_lookup(documents, zones),
            step,
            rejection_rules,
            "datum",
            "units",
            "interval_code",
        )
        self.years = predictions.plan_local_prediction_years(
            self.requests.filter(F.isnull("reason")), documents, arguments
        )

    def answers(
        self, readings: DataFrame | None = None, *, named: Sequence[str] = ()
    ) -> DataFrame:
        return predictions.predict_local_tides(
            self.years.withColumn("product", F.lit("predictions")), *named
        )

    def explained(self) -> DataFrame:
        failure_reason = F.when(F.every(F.isnotnull("reason")), F.min("reason")).alias(
            "lack"
        )
        requests = (
            super()
            .explained()
            .join(
                self.years.groupBy("request_id").agg(failure_reason),
                "request_id",
                "left",
            )
        )
        return requests.withColumn("reason", F.coalesce("lack", "reason")).drop("lack")


class DatumRequestHandler(RequestHandler):
    """Serves the datums in a station's document, regardless of period and time zone. No readings are required."""

    def __init__(
        self, valid_requests: DataFrame, documents: DataFrame, zones: DataFrame
    ):
        def is_first_and_non_null(entry: Column, index: Column) -> Column:
            return (
                F.array_position("datums.datums.name", entry["name"]) == index + 1
            ) & entry["value"].isNotNull()

        datums = F.struct(
            F.filter("datums.datums", is_first_and_non_null).alias("entries"),
            "datums.units",
        ).alias("listed")
        rejection_rules = {
            "product_not_served": F.col("product") != "datums",
            "no_document": F.isnull("listed"),
            "no_datums": F.get("listed.entries", 0).isNull(),
        }
        super().__init__(
            valid_requests,
            _build_time_zone_lookup(documents, zones, datums),
            F.lit(1),
            rejection_rules,
            "listed",
        )

    def answers(
        self, readings: DataFrame | None = None, *, named: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per request and datum ``name``."""
        value = F.col("value")
        height = from_metres(to_metres(value, "listed.units"), "wanted_units")
        output_value = F.when(F.col("name").isin(*HOURLY_DATUMS), value).otherwise(
            height
        )
        entries = self.requests.filter(F.isnull("reason")).select(
            "*", F.inline("listed.entries")
        )
        return entries.select("request_id", *named, "name", output_value.alias("v"))


class MeasurementRequestHandler(RequestHandler):
    """Serves products without a datum, such as weather and currents, from the first reading received in any units.

    The ``max_slack`` interval returns the floods, ebbs and slacks of predicted currents, labelled in ``event``.
    """

    def __init__(
        self,
        valid_requests: DataFrame,
        documents: DataFrame,
        zones: DataFrame,
        factors: DataFrame,
    ):
        self.factors = factors
        is_event_request = (F.col("product") == "currents_predictions") & F.col(
            "interval_code"
        ).eqNullSafe("max_slack")
        step = F.when(is_event_request, 1).otherwise(interval_minutes(1))
        rejection_rules = {
            "product_not_served": F.col("needs_datum"),
            "interval_not_served": step.isNull(),
        }
        extra_cols = F.col("bin_num").alias("wanted_bin"), is_event_request.alias(
            "wants_events"
        )
        super().__init__(
            valid_requests,
            _build_time_zone_lookup(documents, zones),
            step,
            rejection_rules,
            *extra_cols,
        )

    def answers(self, readings: DataFrame, *, named: Sequence[str] = ()) -> DataFrame:
        columns = [
            "request_id",
            "station_id",
            "product",
            "wanted_units",
            "units",
            "t_gmt",
            "t",
            "v",
        ]
        values = self._values(readings).select(*columns, "s", "d", "g", "f")
        combined = values.unionByName(
            self._events(readings).select(*columns, "event"), allowMissingColumns=True
        )
        converted = convert_units(combined, self.factors, F.col("wanted_units"))
        return converted.select(
            "request_id", *named, "t_gmt", "t", "v", "s", "d", "g", "f", "event"
        )

    def _values(self, readings: DataFrame) -> DataFrame:
        request_lookup = self._wanted("station_id", "product", only="NOT wants_events")
        joined = self._pair(
            request_lookup,
            deduplicate_keeping_column_order(
                filter_by_slices(readings, request_lookup)
            ),
        )
        in_bin = F.isnull("wanted_bin") | (F.col("wanted_bin") == F.col("bin_num"))
        return first_row_per_key(
            joined.filter(_in_period() & in_bin),
            ["request_id", "t_gmt"],
            ["reading_id"],
        )

    def _events(self, readings: DataFrame) -> DataFrame:
        """Detect events over each bin's full history, since a flood or ebb can span a gap of any length."""
        request_lookup = self._wanted("station_id", "product", only="wants_events")
        requested_bins = request_lookup.table.selectExpr(
            "station_id", "wanted_bin AS bin_num"
        ).distinct()
        bin_lookup = Lookup(requested_bins, "station_id", "bin_num")
        predicted = bin_lookup.restrict(
            readings.filter("product = 'currents_predictions'"), spread_by="reading_id"
        )
        deduplicated = first_row_per_key(
            predicted, ["station_id", "bin_num", "t"], ["reading_id"]
        ).filter(F.isnotnull("v"))
        series_key_overrides = {
            "datum": F.lit(None).cast("string"),
            "units": F.lit("metric"),
        }
        events = max_slack(
            convert_units(deduplicated, self.factors, "metric").withColumns(
                series_key_overrides
            )
        )
        return self._pair(request_lookup, events).filter(
            _in_period() & (F.col("wanted_bin") == F.col("bin_num"))
        )


class RequestDispatcher:
    """Serves all products by routing each valid request to exactly one :class:`RequestHandler`."""

    COLUMNS = (
        "request_id",
        "t_gmt",
        "t",
        "label",
        "station_id",
        "product",
        "v",
        "s",
        "d",
        "g",
        "f",
        "n_values",
    )

    def __init__(
        self,
        valid_requests: DataFrame,
        documents: DataFrame,
        zones: DataFrame,
        factors: DataFrame,
        arguments: DataFrame,
    ):
        self.spark = valid_requests.sparkSession
        self.valid = checkpoint(valid_requests)
        time_zone_cols = ("zone_code", "timezone_corr", "observe_dst")
        station_metadata = checkpoint(
            documents.select(*GAUGE_FIELDS, "tidal_constituents", *time_zone_cols)
        )
        self.gauges = _build_gauge_time_zone_lookup(station_metadata, zones)
        gauge_handler_classes = (
            AllLevelRequestHandler,
            HighLowRequestHandler,
            MeanRequestHandler,
        )
        product_routes = [
            *(
                (partial(handler_cls, gauges=self.gauges), list(handler_cls.STEPS))
                for handler_cls in gauge_handler_classes
            ),
            (partial(PredictionRequestHandler, arguments=arguments), ["predictions"]),
            (DatumRequestHandler, ["datums"]),
        ]
        routes = [
            (factory, F.col("product").isin(products))
            for factory, products in product_routes
        ]
        routes.append(
            (
                partial(MeasurementRequestHandler, factors=factors),
                ~reduce(or_, (predicate for _, predicate in routes)),
            )
        )
        builders = (
            partial(factory, self.valid.filter(predicate), station_metadata, zones)
            for factory, predicate in routes
        )
        self.kinds: list[RequestHandler] = run_concurrently(self.spark, builders)

    def answers(self, readings: DataFrame) -> DataFrame:
        """Union the results of all handlers. ``label`` holds the tide type, current event or datum name.

        The result is recomputed on every action, so write or stage it before reusing it.
        """
        levels = self._merged_levels(readings)

        def run_handler(handler: RequestHandler) -> DataFrame:
            sources = (
                (readings, levels)
                if isinstance(handler, _GaugeRequestHandler)
                else (readings,)
            )
            result = handler.answers(*sources, named=("station_id", "product"))
            return result.withColumnsRenamed(
                dict.fromkeys(("ty", "event", "name"), "label")
            )

        combined = union_blocks(
            *run_concurrently(
                self.spark, (partial(run_handler, handler) for handler in self.kinds)
            )
        )
        return combined.select(*self.COLUMNS)

    def unanswered(self, results: DataFrame) -> DataFrame:
        """Return one row per request missing from ``results``, with the ``reason``."""
        return _find_unanswered_requests(
            union_blocks(*(handler.explained() for handler in self.kinds)), results
        )

    def _merged_levels(self, readings: DataFrame) -> DataFrame:
        """Build and stage the gauge levels once, for reuse by the level, high/low and mean handlers."""
        gauge_handlers = [
            handler
            for handler in self.kinds
            if isinstance(handler, _GaugeRequestHandler)
        ]
        request_tables = run_concurrently(
            self.spark,
            (
                lambda handler=handler: handler.wanted.table
                for handler in gauge_handlers
            ),
        )
        slice_lookup = Lookup(
            union_blocks(*request_tables).select("station_id", "slice").distinct(),
            "station_id",
            "slice",
        )
        return stage(
            gauge_levels(filter_by_slices(readings, slice_lookup), self.gauges).select(
                "station_id", "t", "level"
            )
        )
