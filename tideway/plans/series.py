"""Jobs that serve requests from stored readings instead of calling the service.

A series is identified by station, product, bin, datum and unit system. Readings are deduplicated
by series and timestamp, keeping the first one delivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators import (
    conversions,
    currents,
    predictions,
    series,
    stations,
    tides,
)
from tideway.operators.requests import rejected_requests
from tideway.operators.series import (
    OBSERVED_LEVELS,
    READING_KEY,
    deduplicate_readings,
    deduplicate_keeping_column_order,
    get_deduplicated_values,
)
from tideway.operators.serving import (
    RequestDispatcher,
    HighLowRequestHandler,
    LevelRequestHandler,
    MeanRequestHandler,
    MeasurementRequestHandler,
    PredictionRequestHandler,
    RequestHandler,
)
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings matching each valid request's station, product and period, without conversion."""
    inputs = Inputs(spark, data_dir)
    selected = series.select_series(inputs.first_readings, inputs.valid_requests)
    return selected.select("request_id", "reading_id", "datum", "units", "t", "v")


def serve_from_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve water level requests from stored readings in the requested datum, units and time zone.

    Writes ``answers``, ``unanswered_requests`` and ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    return _serve_requests(
        LevelRequestHandler(
            inputs.valid_requests, inputs.documents, inputs.table("zone_names")
        ),
        inputs,
        output,
    )


def serve_high_low(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve high/low water requests from stored levels in the requested datum, units and time zone.

    Writes ``answers``, ``unanswered_requests`` and ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    return _serve_requests(
        HighLowRequestHandler(
            inputs.valid_requests, inputs.documents, inputs.table("zone_names")
        ),
        inputs,
        output,
    )


def serve_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve weather and currents requests from stored readings in the requested units, interval and time zone.

    The ``max_slack`` interval returns floods, ebbs and slacks. Writes ``answers``, ``unanswered_requests``
    and ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    zones = inputs.table("zone_names")
    factors = inputs.table("unit_factors")
    return _serve_requests(
        MeasurementRequestHandler(
            inputs.valid_requests, inputs.documents, zones, factors
        ),
        inputs,
        output,
    )


def serve_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve daily and monthly mean level requests from stored means, falling back to stored hourly levels.

    Writes ``answers``, ``unanswered_requests`` and ``rejected_requests``.
    """
    inputs = Inputs(spark, data_dir)
    valid_requests = inputs.valid_requests.filter(
        F.col("product").isin(*MeanRequestHandler.STEPS)
    )
    return _serve_requests(
        MeanRequestHandler(
            valid_requests, inputs.documents, inputs.table("zone_names")
        ),
        inputs,
        output,
    )


def serve_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute tide curves and tide tables in each request's time zone: GMT, standard or daylight time.

    Writes ``answers``, ``unanswered_requests``, ``rejected_requests``, and ``unpredictable_years``,
    which also includes partially served requests.
    """
    inputs = Inputs(spark, data_dir)
    out = Output(spark, output)
    valid_requests = inputs.valid_requests.filter("product = 'predictions'")
    documents = inputs.documents_for(valid_requests)
    handler = PredictionRequestHandler(
        valid_requests,
        documents,
        inputs.table("zone_names"),
        inputs.table("tide_arguments"),
    )
    requested_years = handler.years.filter(
        "tide_year BETWEEN year(begin_ts) AND year(end_ts)"
    )
    out.write(
        "unpredictable_years", predictions.find_unpredictable_requests(requested_years)
    )
    return _serve_requests(handler, inputs, out.folder)


def serve_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve requests for any product from stored data, and list those that must be fetched.

    Writes ``answers``, ``rejected_requests``, and ``to_fetch``, which has exactly one row per
    valid but unanswered request, with the reason.
    """
    inputs = Inputs(spark, data_dir)
    return _serve_requests(
        inputs.stored_requests(inputs.valid_requests), inputs, output, "to_fetch"
    )


def _serve_requests(
    handler: RequestHandler | RequestDispatcher,
    inputs: Inputs,
    output: str | None,
    report_name: str = "unanswered_requests",
) -> DataFrame:
    out = Output(inputs.spark, output)
    answers = out.write("answers", handler.answers(inputs.readings))
    rejected = rejected_requests(inputs.checked_requests)
    out.write_all(
        **{report_name: handler.unanswered(answers)}, rejected_requests=rejected
    )
    return answers


def convert_datum(spark: SparkSession, data_dir: str, target: str = "MSL") -> DataFrame:
    """Convert all stored levels to the target datum, using each station's datum heights."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.first_readings
    converted = conversions.convert_datum(
        deduplicate_readings(readings), inputs.documents, target, readings
    )
    return converted.select(
        "reading_id", "station_id", "datum", "units", "t", "v", "v_target", "error_code"
    )


def convert_units(
    spark: SparkSession, data_dir: str, target: str = "metric"
) -> DataFrame:
    """Convert the stored readings of all products to the target unit system."""
    inputs = Inputs(spark, data_dir)
    converted = conversions.convert_units(
        deduplicate_readings(inputs.first_readings),
        inputs.table("unit_factors"),
        target,
    )
    return converted.select(
        "reading_id", "station_id", "product", "t", "from_units", "v", "s", "g", "d"
    )


def convert_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reading timestamps to each station's local standard time and wall-clock time."""
    inputs = Inputs(spark, data_dir)
    deduplicated = deduplicate_readings(inputs.first_readings)
    converted = conversions.convert_time_zone(
        deduplicated,
        inputs.documents,
        inputs.table("zone_names"),
        inputs.first_readings,
    )
    return converted.select(
        "reading_id", "station_id", "t_gmt", "t_lst", "t_lst_ldt", "v", "error_code"
    )


def downsample_series(
    spark: SparkSession, data_dir: str, interval: str | int = "h"
) -> DataFrame:
    """Downsample all series to a coarser interval, e.g. sampling hourly heights from six-minute levels."""
    sampled = series.sample_at_interval(
        deduplicate_keeping_column_order(Inputs(spark, data_dir).first_readings),
        interval,
    )
    return sampled.select(*READING_KEY, "reading_id", "v", "s", "f", "q")


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of each series, with reading counts for detecting gaps."""
    return series.daily_mean(
        deduplicate_readings(Inputs(spark, data_dir).first_readings, sliced=True),
        sliced=True,
    )


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's monthly mean sea level, mean high and low waters and tidal ranges."""
    return tides.monthly_mean(
        get_deduplicated_values(
            Inputs(spark, data_dir).first_readings, *OBSERVED_LEVELS
        )
    )


def high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high and low waters of all observed and predicted levels, flagging the daily extremes."""
    return tides.high_low(
        get_deduplicated_values(
            Inputs(spark, data_dir).first_readings, *OBSERVED_LEVELS, "predictions"
        )
    )


def max_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum floods, maximum ebbs and slack waters in the predicted currents."""
    values = get_deduplicated_values(
        Inputs(spark, data_dir).first_readings, "currents_predictions"
    )
    return currents.max_slack(values).drop("reading_id")


def _filter_prediction_requests(inputs: Inputs, hilo: bool) -> DataFrame:
    is_hilo = F.col("interval_code").eqNullSafe("hilo")
    return inputs.valid_requests.filter(
        (F.col("product") == "predictions") & (is_hilo == hilo)
    )


def predict_tides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the requested tide curves from each station's harmonic constituents.

    Writes ``predictions`` and ``unpredictable_requests``.
    """
    inputs = Inputs(spark, data_dir)
    requests = _filter_prediction_requests(inputs, hilo=False)
    years = predictions.plan_prediction_years(
        requests, inputs.documents, inputs.table("tide_arguments")
    )
    written = Output(spark, output).write_all(
        predictions=predictions.predict_tides(years),
        unpredictable_requests=predictions.find_unpredictable_requests(years),
    )
    return written["predictions"]


def tide_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the requested tables of predicted high and low waters.

    Writes ``tide_tables`` and ``unpredictable_requests``.
    """
    inputs = Inputs(spark, data_dir)
    requests = _filter_prediction_requests(inputs, hilo=True)
    years = predictions.plan_tide_table_years(
        requests, inputs.documents, inputs.table("tide_arguments")
    )
    written = Output(spark, output).write_all(
        tide_tables=predictions.tide_tables(years),
        unpredictable_requests=predictions.find_unpredictable_requests(years),
    )
    return written["tide_tables"]


def subordinate_tide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive high and low waters at offset stations from their reference station's stored predictions."""
    inputs = Inputs(spark, data_dir)
    return tides.subordinate_tide_tables(
        inputs.first_readings, stations.tide_offset_stations(inputs.documents)
    )


def subordinate_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive flood, ebb and slack at predicted-current stations from their reference station's stored predictions."""
    inputs = Inputs(spark, data_dir)
    predicted_stations = stations.predicted_current_stations(inputs.documents)
    return currents.subordinate_current_tables(
        inputs.first_readings, predicted_stations
    )
