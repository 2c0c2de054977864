"""Predict which preliminary water levels will be corrected when they are verified weeks later."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.measures import LEVEL_DECIMALS, to_metres
from tideway.functions.text import is_flagged
from tideway.models import is_held_out
from tideway.operators.series import SERIES_KEY, READING_KEY, normalize_readings
from tideway.patterns.slices import (
    is_in_own_slice,
    slice_window,
    with_overlapping_slices,
)

# A level counts as corrected if verification changes it by more than this many metres.
CORRECTION_THRESHOLD_M = 0.1

FEATURES = ["spike", "off_line", "jump", "scatter", "flagged", "stuck", "one_sided"]

# Maximum gap in minutes between neighbouring readings. Beyond it, comparing them is uninformative.
_NEIGHBORHOOD = 30


def build_preliminary_examples(readings: DataFrame) -> DataFrame:
    """Return the features, ``held_out`` flag and ``corrected`` label (null until verified) per preliminary level."""
    preliminary_id, verified_id = (
        F.when(F.col("q") == quality, F.col("reading_id")) for quality in "pv"
    )
    change_m = F.round(
        to_metres(F.abs(F.col("verified_v") - F.col("v")), "units"), LEVEL_DECIMALS
    )
    paired_levels = (
        normalize_readings(readings, "water_level")
        .groupBy(*READING_KEY)
        .agg(
            F.min(preliminary_id).alias("reading_id"),
            F.min_by("v", preliminary_id).alias("v"),
            F.min_by("s", preliminary_id).alias("s"),
            F.min_by(is_flagged("f"), preliminary_id).alias("is_flagged"),
            F.max_by("v", verified_id).alias("verified_v"),
        )
        .filter(F.isnotnull("v"))
    )
    return (
        with_overlapping_slices(
            paired_levels, look_back=_NEIGHBORHOOD, look_ahead=_NEIGHBORHOOD
        )
        .withColumns(_build_features())
        .filter(is_in_own_slice())
        .select(
            "reading_id",
            (change_m > CORRECTION_THRESHOLD_M).alias("corrected"),
            is_held_out().alias("held_out"),
            *FEATURES
        )
    )


def _build_features() -> dict[str, Column]:
    """Build features from a reading's deviation from adjacent preliminary readings and its own quality fields."""
    window = slice_window(SERIES_KEY)
    minute = F.col("minute")
    v = F.col("v")
    prev_gap = minute - F.lag(minute).over(window)
    next_gap = F.lead(minute).over(window) - minute
    prev_diff = F.when(prev_gap <= _NEIGHBORHOOD, v - F.lag(v).over(window))
    next_diff = F.when(next_gap <= _NEIGHBORHOOD, v - F.lead(v).over(window))
    min_abs_diff = F.least(F.abs(prev_diff), F.abs(next_diff))

    def to_log_cm(height: Column) -> Column:
        """Log-scale the absolute height in centimetres so that a single outlier cannot dominate the fit."""
        return F.log1p(100 * to_metres(F.abs(height), "units"))

    features = {
        "spike": to_log_cm(F.when(prev_diff * next_diff > 0, min_abs_diff)),
        "off_line": to_log_cm(
            (prev_diff * next_gap + next_diff * prev_gap) / (prev_gap + next_gap)
        ),
        "jump": to_log_cm(min_abs_diff),
        "scatter": to_log_cm(F.col("s")),
        "flagged": F.col("is_flagged"),
        "stuck": min_abs_diff == 0,
        "one_sided": prev_diff.isNull() | next_diff.isNull(),
    }
    return {
        name: F.coalesce(features[name].cast("double"), F.lit(0.0)) for name in FEATURES
    }


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the verified examples outside the held-out hours."""
    labelled = examples.filter(F.isnotnull("corrected") & ~F.col("held_out"))
    labelled = labelled.select(
        F.col("corrected").cast("double").alias("label"), *FEATURES
    )
    # Laplace smoothing: one all-zero example per class keeps the fit defined before any correction is seen.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), *[F.lit(0.0)] * len(FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=1e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(labelled.union(prior))


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute ``score``, the probability of a correction. Column arithmetic avoids assembling feature vectors."""
    regression = model.stages[-1]
    weighted_features = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, regression.coefficients)
    )
    probability = 1 / (1 + F.exp(-regression.intercept - sum(weighted_features)))
    return examples.select(
        "reading_id", "corrected", "held_out", probability.alias("score")
    )


def held_out_quality(scores: DataFrame) -> DataFrame:
    """Return one row with class counts for the verified held-out examples, and ROC AUC if both classes occur."""
    holdout = scores.filter(F.col("held_out") & F.isnotnull("corrected"))
    n_corrected, n_confirmed = holdout.agg(
        F.count_if("corrected"), F.count_if(~F.col("corrected"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    labelled = holdout.withColumn("label", F.col("corrected").cast("double"))
    auc = evaluator.evaluate(labelled) if n_corrected and n_confirmed else None
    return scores.sparkSession.range(0, 1, 1, 1).select(
        F.lit(n_corrected).cast("long").alias("n_corrected"),
        F.lit(n_confirmed).cast("long").alias("n_confirmed"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
