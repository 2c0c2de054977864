"""Test time series operators on handwritten cases and irregular series that cross many slice boundaries."""

import math
import random
from datetime import datetime

import pytest

from tests.builders import (
    STATION_ID,
    at,
    checked,
    write_input_tables,
    datums,
    documents,
    make_df,
    metadata,
    reading,
    request,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows
from tideway.jobs import discover_jobs
from tideway.operators import conversions, predictions, quality, tides
from tideway.operators.currents import max_slack
from tideway.operators.series import (
    deduplicate_readings,
    get_deduplicated_values,
    sample_at_interval,
    select_series,
)
from tideway.patterns.slices import SLICE_MINUTES
from tideway.sources.tables import read_table


def values(spark, heights: dict[int, float | None], **columns):
    return get_deduplicated_values(
        make_df(
            spark,
            "readings",
            [reading(minute, v, **columns) for minute, v in heights.items()],
        )
    )


@pytest.fixture(scope="module")
def ragged_dir(spark, tmp_path_factory) -> str:
    """Write irregular series with ties, plateaus, nulls and duplicates near slice boundaries, leaving some slices empty."""
    rng, rows = random.Random(5), []
    products = [
        "water_level",
        "one_minute_water_level",
        "predictions",
        "currents_predictions",
        "wind",
        "air_pressure",
    ]
    for product in products:
        for datum, units in (("MLLW", "metric"), ("msl", "english"), (None, "metric")):
            for boundary in (-3000, 0, 1, 2, 5):
                minute, v = boundary * SLICE_MINUTES - 600, 0.0
                while minute < boundary * SLICE_MINUTES + 600:
                    minute += rng.choices(
                        [1, 6, 12, 13, 30, 31, 60, 61, 180, 181],
                        [9, 60, 20, 2, 2, 1, 1, 1, 1, 1],
                    )[0]
                    v = v if rng.random() < 0.6 else rng.randint(-2, 3) / 2
                    for _ in range(rng.choice([1, 1, 1, 2])):
                        fields = {
                            "product": product,
                            "datum": datum,
                            "units": units,
                            "q": rng.choice(["p", "v"]),
                        }
                        rows += [
                            reading(
                                minute, None if rng.random() < 0.05 else v, **fields
                            )
                        ] * rng.choice([1, 2])
    constant_values = [
        ("water_level", 1.0),
        ("predictions", 0.5),
        ("currents_predictions", 2.0),
    ]
    for minute in range(-60, 3 * SLICE_MINUTES + 120, 60):
        rows += [
            reading(minute, v, product=product, station_id="steady")
            for product, v in constant_values
        ]
    gauge_metadata = {
        "datums": datums(MLLW=1.0, MSL=1.25, MHHW=2.0),
        "floodlevels": {"nos_minor": 1.5, "nos_major": 2.5},
    }
    responses = [
        metadata(station, **gauge_metadata) for station in (STATION_ID, "steady")
    ]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("ragged"),
        readings=rows,
        metadata_responses=responses,
    )


def test_deduplication_keeps_first_reading_even_if_null(spark):
    first = reading(0, None, datum="mllw", q="p")
    second = reading(0, 2.0, q="v")
    deduplicated_df = deduplicate_readings(
        make_df(spark, "readings", [second, first, first])
    )
    assert collect_sorted_rows(deduplicated_df, "reading_id", "datum", "v", "q") == [
        (first["reading_id"], "MLLW", None, "p")
    ]


def test_high_low_uses_plateau_start_and_excludes_endpoints(spark):
    heights = {
        -120: 9.0,
        61: 1.0,
        120: 2.0,
        180: 2.0,
        300: 0.0,
        480: 3.0,
        660: 1.0,
        841: 0.0,
    }
    assert collect_sorted_rows(tides.high_low(values(spark, heights)), "t", "ty") == [
        (at(120), "H"),
        (at(300), "LL"),
        (at(480), "HH"),
    ]


def test_reading_can_be_both_slack_and_peak(spark):
    velocities = {-12: 1.0, -6: 3.0, 0: 3.0, 6: 0.0, 12: -0.0, 18: -1.0, 50_000: 2.0}
    assert collect_sorted_rows(max_slack(values(spark, velocities)), "t", "event") == [
        (at(-6), "flood"),
        (at(6), "slack"),
        (at(18), "ebb"),
        (at(50_000), "flood"),
        (at(50_000), "slack"),
    ]


def test_only_short_gaps_are_filled(spark):
    filled_df = quality.fill_short_gaps(
        values(spark, {-8: 0.0, -6: None, 8: 16.0, 39: 1.0})
    ).filter("filled")
    assert collect_sorted_rows(filled_df, "t", "v") == [
        (at(-6), 2.0),
        (at(0), 8.0),
        (at(6), 14.0),
    ]


def test_select_series_uses_inclusive_bounds_and_supports_open_ended_ranges(spark):
    times = [datetime(1850, 1, 1), at(-1), at(0), at(1), datetime(2200, 1, 1)]
    readings_df = make_df(spark, "readings", [reading(0, 1.0, t=t) for t in times])
    expected_by_range = {
        ("00010101", "20240310"): times[:3],
        ("20240310", "99991231"): times[2:],
        ("20240309 23:59", "20240310"): times[1:3],
        ("21000101", "21500101"): [],
    }
    for (begin, end), expected in expected_by_range.items():
        selected_df = select_series(
            readings_df, checked(spark, request(begin_date=begin, end_date=end))
        )
        assert collect_sorted_rows(selected_df, "t") == [(t,) for t in expected]


def test_sampling_intervals_are_aligned_to_midnight(spark):
    series_df = values(spark, dict.fromkeys([0, 7, 60, 420, 1440, 1442], 1.0))
    assert collect_sorted_rows(sample_at_interval(series_df, "h"), "t") == [
        (at(minute),) for minute in (0, 60, 420, 1440)
    ]
    assert collect_sorted_rows(sample_at_interval(series_df, 7), "t") == [
        (at(minute),) for minute in (0, 7, 420, 1440)
    ]
    for interval in (0, -6, "hilo"):
        with pytest.raises(ValueError, match="interval"):
            sample_at_interval(series_df, interval)


def test_unit_conversion_round_trips(spark, small_data_dir):
    factors_df = read_table(spark, small_data_dir, "unit_factors")
    metric_df = read_table(spark, small_data_dir, "readings").filter("units = 'metric'")
    english_df = conversions.convert_units(metric_df, factors_df, "english")
    freezing_df = conversions.convert_units(
        values(spark, {0: 0.0}, product="air_temperature"), factors_df, "english"
    )
    assert collect_sorted_rows(freezing_df, "v", "units") == [(32.0, "english")]
    assert_same_rows(
        conversions.convert_units(english_df, factors_df, "metric").select(
            *metric_df.columns
        ),
        metric_df.toArrow(),
    )


def test_datum_conversion_handles_mixed_units_and_reports_errors(spark):
    rows = [
        reading(0, 1.0),
        reading(1, 1.0, units="english", datum="navd"),
        reading(2, 1.0, datum="GT"),
        reading(3, 1.0, datum="MHW"),
        reading(4, 1.0, station_id="unknown"),
        reading(5, 1.0, datum=None),
    ]
    documents_df = documents(
        spark,
        metadata(
            datums=datums("feet", MLLW=2.0, MSL=12.0, NAVD88=3.0, MHW=None, GT=7.0)
        ),
    )
    converted_df = conversions.convert_datum(
        deduplicate_readings(make_df(spark, "readings", rows)), documents_df, "msl"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(converted_df, "t", "v_target", "error_code")
    ] == [
        (pytest.approx(1 - 3.048), None),
        (pytest.approx(-8.0), None),
        (None, "invalid_datum"),
        (None, "no_height"),
        (None, "no_document"),
    ]


def test_time_zone_conversion_keeps_both_readings_in_repeated_dst_hour(spark):
    gmt_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 5, 30),
        datetime(2024, 11, 3, 6, 30),
    ]
    series_df = make_df(spark, "readings", [reading(0, 1.0, t=t) for t in gmt_times])
    documents_df = documents(
        spark, metadata(timezone="EST", timezonecorr=-5, observedst=True)
    )
    zones_df = make_df(
        spark, "zone_names", [{"zone_code": "EST", "iana_name": "America/New_York"}]
    )
    assert collect_sorted_rows(
        conversions.convert_time_zone(series_df, documents_df, zones_df),
        "t_lst",
        "t_lst_ldt",
    ) == [
        (datetime(2024, 3, 9, 21, 30), datetime(2024, 3, 9, 21, 30)),
        (datetime(2024, 11, 3, 0, 30), datetime(2024, 11, 3, 1, 30)),
        (datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 1, 30)),
    ]


def test_single_constituent_prediction_matches_cosine(spark):
    constituent = {"name": "S2", "amplitude": 10.0, "speed": 30.0, "phase_GMT": 90.0}
    harmonics = {
        "units": "feet",
        "HarmonicConstituents": [
            constituent,
            constituent | {"name": "X9"},
            constituent | {"amplitude": None},
        ],
    }
    documents_df = documents(
        spark,
        metadata(datums=datums(MLLW=1.0, MSL=5.0), harmonicConstituents=harmonics),
    )
    tide_argument = {
        "constituent": "S2",
        "tide_year": 2024,
        "node_factor": 0.5,
        "v0u": 30.0,
    }
    arguments_df = make_df(spark, "tide_arguments", [tide_argument])
    params = {
        "product": "predictions",
        "begin_date": "20241231 02:00",
        "end_date": "20250101 12:00",
    }
    requests_df = checked(
        spark, request(1, **params), request(2, **params, datum="CRD")
    )

    curve = collect_sorted_rows(
        predictions.predict_tides(
            predictions.plan_prediction_years(requests_df, documents_df, arguments_df)
        ),
        "t",
        "v",
    )
    assert [v for _, v in curve] == pytest.approx(
        [4 + 1.524 * math.cos(math.radians(3 * n)) for n in range(220)]
    )

    years_df = predictions.plan_tide_table_years(
        requests_df, documents_df, arguments_df
    )
    assert [
        (t.hour, v, ty)
        for t, v, ty in collect_sorted_rows(
            predictions.tide_tables(years_df), "t", "v", "ty"
        )
    ] == [
        (2, 5.524, "H"),
        (8, 2.476, "L"),
        (14, 5.524, "H"),
        (20, 2.476, "L"),
    ]
    assert collect_sorted_rows(
        predictions.find_unpredictable_requests(years_df),
        "request_id",
        "reason",
        "first_year",
    ) == [
        (1, "year_without_arguments", 2025),
        (2, "no_datum_height", 2024),
    ]


def test_serve_from_archive_reports_unserved_requests(spark, tmp_path, output):
    date_range = {"begin_date": "20240309 16:00", "end_date": "20240309 16:06"}
    requests = [
        request(1, **date_range, time_zone="lst", datum="stnd", units="english"),
        request(2, **date_range),
        request(3, **date_range, time_zone="lst_ldt"),
        request(4, **date_range, datum="CRD"),
        request(5, **date_range, station_id="unknown"),
        request(6, **date_range, product="wind"),
    ]
    gauge_metadata = metadata(
        datums=datums(MLLW=2.0, STND=0.0),
        timezonecorr=-8,
        observedst=True,
        timezone="???",
    )
    levels = [reading(minute, 1.048) for minute in (-6, 0, 1, 6, 12)]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        readings=levels,
        data_requests=requests,
        metadata_responses=[gauge_metadata],
    )
    assert collect_sorted_rows(
        discover_jobs()["serve_from_archive"](spark, input_dir, output.folder)
    ) == [(1, at(minute), at(minute - 480), pytest.approx(10.0)) for minute in (0, 6)]
    assert dict(
        collect_sorted_rows(
            spark.read.parquet(output.path("unanswered_requests")),
            "request_id",
            "reason",
        )
    ) == {
        2: "no_stored_data",
        3: "unknown_zone",
        4: "no_height",
        5: "no_document",
        6: "product_not_served",
    }
