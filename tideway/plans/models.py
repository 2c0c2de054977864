"""Jobs that fit statistical models to the stored data."""

from pyspark.sql import DataFrame, SparkSession

from tideway.models import harmonics, long_term, regimes, surge_weather, suspects
from tideway.operators.series import deduplicate_readings, get_deduplicated_values
from tideway.patterns.staging import checkpoint, run_concurrently
from tideway.plans.inputs import Inputs
from tideway.sources.output import Output


def fit_constituents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the six main tidal constituents to each gauge's hourly heights. Writes ``fitted_constituents``."""
    constituents = harmonics.fit_constituents(
        get_deduplicated_values(Inputs(spark, data_dir).first_readings, "hourly_height")
    )
    return Output(spark, output).write("fitted_constituents", constituents)


def sea_level_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gauge's long-term sea level trend from its monthly means, adjusted for seasonality."""
    return long_term.sea_level_trends(
        get_deduplicated_values(Inputs(spark, data_dir).first_readings, "monthly_mean")
    )


def flood_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gauge's 10-year and 100-year return levels from its annual maxima."""
    return long_term.estimate_flood_return_levels(
        deduplicate_readings(Inputs(spark, data_dir).first_readings, "monthly_mean")
    )


def fit_surge_weather_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Model each gauge's surge as a function of pressure and wind, and predict it for the held-out hours.

    Writes ``surge_models`` and ``held_out_error``.
    """
    out = Output(spark, output)
    examples = checkpoint(
        surge_weather.build_surge_examples(Inputs(spark, data_dir).readings)
    )
    predictions = surge_weather.predict(
        examples, out.write("surge_models", surge_weather.train(examples))
    )
    out.write("held_out_error", surge_weather.held_out_error(predictions, examples))
    return predictions


def cluster_tide_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster gauges into tidal regimes by their main constituents. Writes ``regime_centres``."""
    clustered = regimes.cluster_regimes(
        regimes.extract_main_amplitudes(Inputs(spark, data_dir).documents), k
    )
    Output(spark, output).write("regime_centres", regimes.regime_centres(clustered))
    return clustered


def score_suspect_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each preliminary water level by its probability of being corrected during verification.

    Writes ``suspect_model`` (loadable with ``PipelineModel.load``) and ``held_out_quality``.
    """
    out = Output(spark, output)
    examples = checkpoint(
        suspects.build_preliminary_examples(Inputs(spark, data_dir).readings)
    )
    model = suspects.train(examples)
    scores = suspects.score(examples, model)
    run_concurrently(
        spark,
        [
            lambda: model.save(out.path("suspect_model")),
            lambda: out.write("held_out_quality", suspects.held_out_quality(scores)),
        ],
    )
    return scores
