"""Streaming views of incoming readings. Results are independent of batching and row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.functions.times import add_minutes, truncate_to_day
from tideway.operators.levels import (
    FLOOD_THRESHOLDS,
    build_gauge_lookup,
    get_convertible_levels,
)
from tideway.operators.series import (
    SERIES_KEY,
    READING_KEY,
    deduplicate_readings,
    normalize_readings,
)
from tideway.operators.surges import PAIRED_SERIES_KEY
from tideway.patterns.ordered import top_n_per_key
from tideway.sources.keyed_table import REVISION, KeyedTable
from tideway.sources.output import Output
from tideway.stores.readings import SERIES_SCHEMA, SLOT_SCHEMA

# The products that the service computes instead of measuring.
COMPUTED_PRODUCTS = ("predictions", "currents_predictions", "ofs_water_level")

_READING = [*READING_KEY, "reading_id", "v"]


class HourlySummary:
    """Hourly counts, mean, minimum and maximum for each series.

    Each row also stores its deduplicated readings (at most 60), because a late-arriving reading
    can replace one of them and a running sum alone could not retract the old value.
    """

    def __init__(self, output: Output):
        schema = f"""{SERIES_SCHEMA}, hour_start timestamp_ntz, n_readings bigint, n_values bigint, mean_v double,
            min_v double, max_v double, readings array<struct<t timestamp_ntz, reading_id bigint, v double>>"""
        keys = [*SERIES_KEY, "hour_start"]
        self.table = KeyedTable(
            output.spark, output.path("hourly_summary"), schema, keys, time="hour_start"
        )

    def load(self, readings: DataFrame) -> None:
        incoming_df = normalize_readings(readings).select(
            *_READING, add_minutes("t", -F.minute("t")).alias("hour_start")
        )
        state_aggs = {
            REVISION: F.max(REVISION),
            "stored_id": F.min(F.when(F.isnotnull(REVISION), F.col("reading_id"))),
        }

        def explode_readings(revisions_df: DataFrame) -> DataFrame:
            return revisions_df.select(*self.table.keys, REVISION, F.inline("readings"))

        def aggregate_hourly(combined_df: DataFrame, hour_keys: list[str]) -> DataFrame:
            return (
                deduplicate_readings(combined_df, gathered_by=hour_keys, **state_aggs)
                .groupBy(*dict.fromkeys([*self.table.keys, *hour_keys]))
                .agg(
                    F.count("*").alias("n_readings"),
                    F.count("v").alias("n_values"),
                    F.min("v").alias("min_v"),
                    F.max("v").alias("max_v"),
                    F.sort_array(
                        F.collect_list(F.struct("t", "reading_id", "v"))
                    ).alias("readings"),
                    F.every(F.col("reading_id").eqNullSafe(F.col("stored_id"))).alias(
                        "as_stored"
                    ),
                    F.coalesce(F.max(REVISION) + 1, F.lit(0)).alias(REVISION),
                )
                .filter((F.col(REVISION) == 0) | ~F.col("as_stored"))
                # Sum in time order so the floating-point result is identical regardless of batching.
                .withColumn(
                    "total",
                    F.aggregate(
                        F.array_compact("readings.v"),
                        F.lit(0.0),
                        lambda acc, x: acc + x,
                    ),
                )
                .withColumn("mean_v", F.try_divide("total", "n_values"))
            )

        self.table.fold(incoming_df, aggregate_hourly, explode_readings)

    def read(self) -> DataFrame:
        return self.table.read().drop("readings")


class LatestConditions:
    """The latest value, previous value and trend for each measured series."""

    def __init__(self, output: Output):
        schema = f"""{SLOT_SCHEMA}, reading_id bigint, v double, previous_t timestamp_ntz, previous_id bigint,
            previous_v double, trend string"""
        self.table = KeyedTable(
            output.spark, output.path("latest_conditions"), schema, SERIES_KEY
        )

    def load(self, readings: DataFrame) -> None:
        incoming_df = normalize_readings(readings).filter(
            F.isnotnull("v") & ~F.col("product").isin(*COMPUTED_PRODUCTS)
        )
        previous_cols = {
            "previous_t": "t",
            "previous_id": "reading_id",
            "previous_v": "v",
        }
        newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("t"))
        v, previous_v = F.col("v"), F.col("previous_v")
        trend = (
            F.when(v > previous_v, "rising")
            .when(v < previous_v, "falling")
            .when(v == previous_v, "steady")
        )

        def compute_latest_conditions(stored_df: DataFrame) -> DataFrame:
            combined_df = (
                incoming_df.select(*_READING)
                .union(stored_df.select(*_READING))
                .union(stored_df.select(*SERIES_KEY, *previous_cols))
            )
            return (
                top_n_per_key(
                    deduplicate_readings(combined_df), SERIES_KEY, [F.desc("t")], 2
                )
                .withColumns(
                    {
                        name: F.lead(source).over(newest_first)
                        for name, source in previous_cols.items()
                    }
                )
                .filter(F.col("rank") == 1)
                .withColumn("trend", trend)
            )

        self.table.recompute(incoming_df, compute_latest_conditions)

    def read(self) -> DataFrame:
        return self.table.read().drop("previous_id")


class FloodAlerts:
    """One alert per gauge, GMT day and threshold.

    Any incoming reading can create an alert, extend its time range or increase its peak level.
    Alerts are never retracted.
    """

    def __init__(self, output: Output, documents: DataFrame):
        self.gauges = build_gauge_lookup(documents)
        self.table = KeyedTable(
            output.spark,
            output.path("flood_alerts"),
            """station_id string, alert_date date, threshold string, first_t timestamp_ntz, last_t timestamp_ntz,
                peak_level double""",
            ["station_id", "alert_date", "threshold"],
            time="alert_date",
        )

    def load(self, readings: DataFrame) -> None:
        t, level = F.col("t"), F.col("level")
        exceedances_df = (
            get_convertible_levels(readings, self.gauges)
            .filter(level >= F.least(*FLOOD_THRESHOLDS))
            .unpivot(
                ["station_id", "t", "level"],
                list(FLOOD_THRESHOLDS),
                "threshold",
                "height",
            )
            .filter(level >= F.col("height"))
            .withColumns(
                {
                    "alert_date": truncate_to_day(t),
                    "first_t": t,
                    "last_t": t,
                    "peak_level": level,
                }
            )
        )
        agg_funcs = {"first_t": F.min, "last_t": F.max, "peak_level": F.max}
        self.table.merge(
            exceedances_df,
            F.struct(*(agg(name).alias(name) for name, agg in agg_funcs.items())),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SurgeResiduals:
    """Observed minus predicted levels. An unmatched reading is stored as a partial row until its match arrives."""

    _SIDES = {"observed": "water_level", "predicted": "predictions"}

    def __init__(self, output: Output):
        schema = """station_id string, bin_num int, datum string, units string, t timestamp_ntz, observed double,
            predicted double, residual double, observed_id bigint, predicted_id bigint"""
        self.table = KeyedTable(
            output.spark,
            output.path("residuals"),
            schema,
            [*PAIRED_SERIES_KEY, "t"],
            time="t",
        )

    def load(self, readings: DataFrame) -> None:
        incoming_df = normalize_readings(readings, *self._SIDES.values())
        for side, product in self._SIDES.items():
            reading_id = F.when(F.col("product") == product, F.col("reading_id"))
            incoming_df = incoming_df.withColumns(
                {side: F.col("v"), f"{side}_id": reading_id}
            )
        observed, predicted = (F.min_by(side, f"{side}_id") for side in self._SIDES)
        self.table.merge(
            incoming_df,
            F.struct(
                observed.alias("observed"),
                predicted.alias("predicted"),
                (observed - predicted).alias("residual"),
                *(F.min(f"{side}_id").alias(f"{side}_id") for side in self._SIDES),
            ),
        )

    def read(self) -> DataFrame:
        """Return rows that have both an observed and a predicted reading."""
        id_cols = [f"{side}_id" for side in self._SIDES]
        return self.table.read().dropna(subset=id_cols).drop(*id_cols)
