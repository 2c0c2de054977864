"""Test estimates and fitted models against exact results, ground truth and held-out data."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.builders import (
    at,
    write_input_tables,
    datums,
    documents,
    make_df,
    metadata,
    reading,
    collect_sorted_rows,
)
from tests.compare import run_sql
from tideway.models import harmonics, regimes, suspects
from tideway.operators.epoch_datums import (
    compute_epoch_tidal_datums,
    compute_screened_tidal_datums,
)
from tideway.operators.series import estimate_distinct_counts
from tideway.operators.weather import compute_sigma_clipped_stats
from tideway.patterns.staging import checkpoint
from tideway.plans import models
from tideway.sources.tables import read_table


def make_dirty_readings(rng: random.Random, row: dict) -> list[dict]:
    """Randomly null a reading's values, duplicate it, or append an outlier redelivery with a lowercase datum."""
    if rng.random() < 0.02:
        row |= {"v": None, "g": None}
    rows = [row] * rng.choice([1, 1, 1, 2])
    if rng.random() < 0.05:
        rows.append(
            row
            | {
                "reading_id": row["reading_id"] + 10**9,
                "v": 99.0,
                "g": 99.0,
                "datum": "mllw",
            }
        )
    return rows


def generate_gauge_data(
    rng: random.Random, days: int, years: int, **series_fields
) -> list[dict]:
    """Generate tides with weather-driven surge, spikes absent from verified readings, and monthly maxima."""
    rows, verified_rows = [], []
    for minute in range(0, days * 1440, 30):
        tide = math.sin(minute / 118.6)
        pressure = 1010 + 20 * math.sin(minute / 1700)
        speed = rng.uniform(0, 12)
        direction = rng.uniform(0, 360)
        level = (
            tide
            - (pressure - 1010) / 100
            + speed * math.sin(math.radians(direction)) / 200
        )
        rows += [
            reading(
                minute,
                level + (3 if rng.random() < 0.06 else 0) * (minute % 120 == 0),
                q="p",
                **series_fields
            ),
            reading(minute, level, product="hourly_height", **series_fields),
            reading(minute, tide, product="predictions", **series_fields),
            reading(minute - 7, pressure, product="air_pressure", **series_fields),
            reading(minute, speed, d=direction, product="wind", **series_fields),
        ]
        verified_rows.append(
            reading(minute, rng.choice([level] * 9 + [None]), q="v", **series_fields)
        )
    for month in range(12 * years):
        t = datetime(2000 + month // 12, month % 12 + 1, 1)
        monthly_max = 400 - 0.1 * math.log(-math.log(rng.random()))
        rows.append(
            reading(
                0, 399.0, t=t, g=monthly_max, product="monthly_mean", **series_fields
            )
        )
    return [
        dirty_row for row in rows for dirty_row in make_dirty_readings(rng, row)
    ] + verified_rows


@pytest.fixture(scope="module", params=["made up", "sample"])
def tables(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    rng = random.Random(8)
    rows = generate_gauge_data(rng, 31, 14, station_id="long") + generate_gauge_data(
        rng, 2, 9, station_id="too short"
    )
    rows += generate_gauge_data(rng, 30, 11, station_id="in feet", units="english")
    for month in range(144):
        t = datetime(2000 + month // 12, month % 12 + 1, 1)
        rows.append(
            reading(0, 1.0, t=t, g=2.0, product="monthly_mean", station_id="constant")
        )
    rows += [
        reading(0, 1.0, station_id="single", q="p"),
        reading(0, None, station_id="empty", q="p"),
    ]
    return write_input_tables(spark, tmp_path_factory.mktemp("made_up"), readings=rows)


def get_series_key(row) -> tuple:
    return row.station_id, row.product, row.datum, row.units


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    exact_counts = run_sql(
        tables,
        """SELECT product, year(t), count(*), count(DISTINCT station_id), count(DISTINCT (station_id, t::DATE)),
                  count(DISTINCT (station_id, product, bin_num, upper(datum), units, t))
           FROM readings GROUP BY ROLLUP (product, year(t)) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""",
    )
    readings_df = read_table(spark, tables, "readings")
    estimates = collect_sorted_rows(estimate_distinct_counts(readings_df))
    for estimate, expected in zip(
        estimates,
        (tuple(row.values()) for row in exact_counts.to_pylist()),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
    estimates_with_duplicates = collect_sorted_rows(
        estimate_distinct_counts(readings_df.union(readings_df).repartition(5))
    )
    assert [row[3:] for row in estimates_with_duplicates] == [
        row[3:] for row in estimates
    ]


def test_harmonic_fit_is_exact_when_daily_sampling_aliases_a_constituent(spark):
    angular_speed = math.radians(harmonics.SPEEDS["M2"])
    daily_readings = [
        reading(day * 1440, 400 + 2 * math.cos(angular_speed * 24 * day))
        for day in range(600)
    ]
    fit_by_constituent = {
        row.constituent: row
        for row in harmonics.fit_constituents(
            make_df(spark, "readings", daily_readings)
        ).collect()
    }
    assert (
        fit_by_constituent["M2"].amplitude,
        fit_by_constituent["M2"].rmse,
    ) == pytest.approx((2, 0), abs=1e-8)


def test_sigma_clipping_iterates_until_convergence(spark):
    heights = [0.0] * 50 + [10.0**power for power in range(12)]
    rows = [reading(minute, v) for minute, v in enumerate(heights)] + [
        reading(0, 0.1, station_id="single")
    ]
    assert collect_sorted_rows(
        compute_sigma_clipped_stats(make_df(spark, "readings", rows)),
        "n_rounds",
        "n_kept",
        "mean_v",
        "sd_v",
    ) == [
        (0, 1, 0.1, 0.0),
        (12, 50, 0.0, 0.0),
    ]


def test_suspect_scores_predict_corrections_without_label_leakage(
    spark, tables, output
):
    scores_pdf = (
        models.score_suspect_readings(spark, tables, output.folder)
        .toPandas()
        .sort_values("reading_id")
    )
    expected_labels = run_sql(
        tables,
        """SELECT p.reading_id, round(abs(p.v - w.v) * if(units = 'english', 0.3048, 1), 7) > 0.1, hour(t) >= 18
           FROM (SELECT units, t, arg_min(r, reading_id) FILTER (q = 'p') AS p,
                        arg_max(r, reading_id) FILTER (q = 'v') AS w
                 FROM readings AS r WHERE product = 'water_level' GROUP BY station_id, bin_num, upper(datum), units, t)
           WHERE p.v IS NOT NULL ORDER BY 1""",
    )
    assert scores_pdf.drop(columns="score").to_numpy().tolist() == [
        list(row.values()) for row in expected_labels.to_pylist()
    ]
    assert scores_pdf["score"].between(0, 1).all()

    held_out_pdf = scores_pdf[scores_pdf["held_out"]].dropna()
    positive_scores, negative_scores = (
        held_out_pdf["score"][held_out_pdf["corrected"] == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert roc_auc >= 0.85
    assert spark.read.parquet(
        output.path("held_out_quality")
    ).first().area_under_roc == pytest.approx(roc_auc, abs=0.01)

    examples_df = checkpoint(
        suspects.build_preliminary_examples(read_table(spark, tables, "readings"))
    )
    flipped_labels_df = examples_df.withColumn(
        "corrected", F.col("corrected") != F.col("held_out")
    )
    for model in (
        PipelineModel.load(output.path("suspect_model")),
        suspects.train(flipped_labels_df),
    ):
        rescored_rows = collect_sorted_rows(
            suspects.score(examples_df, model), "reading_id", "score"
        )
        assert [score for _, score in rescored_rows] == pytest.approx(
            scores_pdf["score"].tolist(), abs=1e-9
        )


def test_suspect_scoring_works_without_verified_readings(spark):
    examples_df = suspects.build_preliminary_examples(
        make_df(spark, "readings", [reading(0, 1.0, q="p")])
    )
    assert collect_sorted_rows(
        suspects.score(examples_df, suspects.train(examples_df)), "corrected", "score"
    ) == [(None, 0.5)]


def assert_good_clusters(clustered_pdf: pd.DataFrame, n_clusters: int) -> None:
    clustered_pdf = clustered_pdf.sort_values(["m2", "station_id"])
    points = clustered_pdf[regimes.AMPLITUDES].to_numpy()
    cluster_ids = clustered_pdf["cluster_no"].to_numpy()
    assert set(cluster_ids) == set(range(n_clusters))
    centroids = np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(n_clusters)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    baseline_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
        if len(quartile)
    )
    assert (assigned_distances**2).sum() <= baseline_sse + 1e-12


@pytest.mark.parametrize(
    ("amplitudes", "n_clusters"),
    [
        ([0.1] * 20 + [1, 2, 3], 4),
        ([0] * 20 + [1e-5, 2e-5, 3e-5], 4),
        ([0.1] * 6 + [1], 2),
        ([1], 1),
    ],
)
def test_no_cluster_is_empty_given_enough_distinct_gauges(
    spark, amplitudes, n_clusters
):
    rows = [
        {"station_id": str(i), "m2": m2, "s2": 0.3, "k1": 0.0, "o1": 0.0}
        for i, m2 in enumerate(amplitudes)
    ]
    gauges_df = make_df(
        spark, "station_id string, m2 double, s2 double, k1 double, o1 double", rows
    )
    assert_good_clusters(regimes.cluster_regimes(gauges_df).toPandas(), n_clusters)


def test_control_station_comparison_removes_short_term_anomalies(spark):
    """Correct for a synthetic 0.3 m sea level offset and 20% larger tidal amplitude shared by both gauges."""
    rows = [
        reading(
            minute,
            mean + 0.3 + 1.2 * amplitude * math.sin(minute * math.pi / 360),
            station_id=station_id,
            datum="STND",
        )
        for station_id, mean, amplitude, days in (
            ("control", 3, 1, 9),
            ("short", 5, 0.5, 4),
            ("brief", 5, 0.5, 0.5),
        )
        for minute in range(0, int(days * 1440), 30)
    ]
    # Inject a spike where the tide crosses its mean, so filtering out that hour does not change any datum.
    next(row for row in rows if row["station_id"] == "short" and row["t"] == at(2160))[
        "v"
    ] += 2
    documents_df = documents(
        spark,
        metadata("control", datums=datums(STND=0, MHHW=4, MHW=4, MSL=3, MLW=2, MLLW=2)),
        metadata("short", datums=datums(control="control", STND=0)),
        metadata("brief", datums=datums(control="control", STND=0)),
        metadata("lost", datums=datums(control="nobody")),
        metadata("second hand", datums=datums(control="short")),
    )
    datums_by_station = {
        row.station_id: row
        for row in compute_screened_tidal_datums(
            make_df(spark, "readings", rows), documents_df
        ).collect()
    }
    short_row = datums_by_station.pop("short")
    assert (short_row.status, short_row.n_days) == ("short_overlap", 4)
    assert (
        short_row.mhhw,
        short_row.mhw,
        short_row.msl,
        short_row.mlw,
        short_row.mn,
    ) == pytest.approx((5.5, 5.5, 5, 4.5, 1), abs=1e-6)
    assert {
        station_id: (row.status, row.msl)
        for station_id, row in datums_by_station.items()
    } == {
        "brief": ("no_simultaneous_days", None),
        "lost": ("control_unknown", None),
        "second hand": ("control_without_datums", None),
    }


def test_standard_comparison_uses_complete_days_and_prefers_survey_levels(spark):
    """The gauge has half the control's tidal amplitude and a 2 m higher mean. Its third day is missing one hour."""
    tide_by_minute = {
        minute: math.sin(minute * math.pi / 360) for minute in range(0, 3 * 1440, 60)
    }
    rows = [
        reading(minute, 3.3 + 1.2 * v, station_id=station_id, datum="STND")
        for minute, v in tide_by_minute.items()
        for station_id in "cg"
    ]
    survey_rows = [
        {"level_id": minute, "station_id": "g", "t": at(minute), "level": 5.3 + 0.6 * v}
        for minute, v in tide_by_minute.items()
    ][:-1]
    survey_rows += [row | {"station_id": "h"} for row in survey_rows] + [
        survey_rows[3] | {"level_id": 9999, "level": 50.0}
    ]
    documents_df = documents(
        spark,
        metadata(
            "c", datums=datums("feet", STND=0, MSL=10, MTL=10, DTL=10, MN=5, GT=10)
        ),
        metadata("g", datums=datums(control="c", STND=0, MSL=5)),
        metadata("h", datums=datums(control="g")),
        metadata("lost", datums=datums(control="nobody")),
    )
    result_df = compute_epoch_tidal_datums(
        make_df(spark, "readings", rows[:-1]),
        documents_df,
        make_df(spark, "survey_levels", survey_rows),
    )
    assert collect_sorted_rows(
        result_df, "station_id", "status", "n_days", "msl", "mhw", "mllw"
    ) == [
        ("c", "primary", 0, None, None, None),
        pytest.approx(("g", "ok", 2, 5.048, 5.048 + 1.524 / 4, 5.048 - 3.048 / 4)),
        pytest.approx(("h", "incomplete", 2, 5.0, None, None)),
        ("lost", "no_overlap", 0, None, None, None),
    ]
