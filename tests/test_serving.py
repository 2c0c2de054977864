"""Test serving requests from stored data against hand-calculated results."""

from dataclasses import dataclass, field
from datetime import datetime

import pytest
from pytest import approx

from tests.builders import (
    at,
    attempt,
    write_input_tables,
    datums,
    metadata,
    reading,
    request,
    collect_sorted_rows,
)
from tideway import ReplayTransport
from tideway.jobs import discover_jobs
from tideway.plans.inputs import Inputs

PACIFIC = {"timezone": "PST", "timezonecorr": -8, "observedst": True}
ZONES = [
    {"zone_code": "PST", "iana_name": "America/Los_Angeles"},
    {"zone_code": "LHST", "iana_name": "Australia/Lord_Howe"},
]
# Synthetic constituent with a 1 m amplitude, peaking at midnight and noon GMT.
HARMONIC_CONSTITUENTS = {
    "HarmonicConstituents": [
        {"name": "S2", "amplitude": 1, "speed": 30, "phase_GMT": 0}
    ]
}
TIDE_ARGUMENTS = [
    {"constituent": "S2", "tide_year": 2024, "node_factor": 1.0, "v0u": 0.0}
]


@pytest.fixture
def run(spark, tmp_path, output):
    def run_job(
        name: str, *requests: dict, document: dict = PACIFIC, **tables: list[dict]
    ):
        gauge_metadata = metadata(
            datums=datums(MLLW=1, MSL=2, HWI=5.5, MHW=None),
            harmonicConstituents=HARMONIC_CONSTITUENTS,
            **document,
        )
        common_tables = {
            "metadata_responses": [gauge_metadata],
            "zone_names": ZONES,
            "tide_arguments": TIDE_ARGUMENTS,
        }
        input_dir = write_input_tables(
            spark, tmp_path, data_requests=list(requests), **common_tables, **tables
        )
        return discover_jobs()[name](spark, input_dir, output.folder)

    return run_job


def between(number: int, begin: str, end: str, product: str, **columns) -> dict:
    return request(number, begin_date=begin, end_date=end, product=product, **columns)


def test_daily_highest_tide_uses_full_day_in_request_time_zone(run):
    """Highs of 3, 1 and 2 m occur at 02:00, 14:00 and next-day 02:00 GMT. In GMT-8, the last two share a date."""
    peaks = ((120, 3.0), (840, 1.0), (1560, 2.0))
    levels = [
        reading(minute + offset, v - abs(offset) / 60)
        for minute, v in peaks
        for offset in (-60, 0, 60)
    ]
    result_df = run(
        "serve_high_low",
        between(1, "20240309", "20240312", "high_low"),
        between(2, "20240309", "20240312", "high_low", time_zone="lst"),
        between(
            3, "20240310", "20240310 06:00", "high_low", time_zone="lst", datum="msl"
        ),
        readings=levels,
    )
    assert collect_sorted_rows(result_df, "request_id", "t", "v", "ty") == [
        *((1, at(120), 3, "HH"), (1, at(840), 1, "H"), (1, at(1560), 2, "HH")),
        *((2, at(-360), 3, "HH"), (2, at(360), 1, "H"), (2, at(1080), 2, "HH")),
        (3, at(360), 0, "H"),
    ]


def test_measurements_use_first_reading_regardless_of_units_or_interval(run):
    fields = {"product": "air_temperature", "datum": None}
    rows = [
        reading(0, 50.0, units="english", f="0,1", **fields),
        reading(0, 99.0, **fields),
        reading(6, None, **fields),
    ]
    rows += [
        reading(6, 98.0, **fields),
        reading(60, 20.0, **fields),
        reading(61, 97.0, **fields),
    ]
    result_df = run(
        "serve_measurements",
        between(1, "20240310", "20240310 01:00", "air_temperature"),
        between(
            2,
            "20240310",
            "20240310 01:00",
            "air_temperature",
            units="english",
            interval_code="h",
        ),
        between(
            3, "20240310", "20240311", "air_temperature", interval_code="1" + "0" * 30
        ),
        between(4, "20240310", "20240311", "air_temperature", interval_code="weekly"),
        readings=rows,
        unit_factors=[
            {
                "product": "air_temperature",
                "field_name": "v",
                "factor": 1.8,
                "shift": 32.0,
            }
        ],
    )
    assert collect_sorted_rows(result_df, "request_id", "t", "v", "f") == [
        *((1, at(0), 10, "0,1"), (1, at(6), None, None), (1, at(60), 20, None)),
        *((2, at(0), 50, "0,1"), (2, at(60), 68, None)),
        (3, at(0), 10, "0,1"),
    ]


def test_stored_mean_takes_precedence_and_computed_mean_covers_full_local_day(run):
    rows = [
        reading(minute, v)
        for minute, v in ((0, 1.0), (30, 99.0), (600, 2.0), (1500, 6.0), (2040, 98.0))
    ]
    rows += [
        reading(1500, v, product="daily_mean", datum="msl") for v in (None, 4.0, 97.0)
    ]
    result_df = run(
        "serve_means",
        between(1, "20240310", "20240311", "daily_mean"),
        between(2, "20240309 00:01", "20240311", "daily_mean", time_zone="lst"),
        between(3, "20240301", "20240301", "monthly_mean", datum="MSL"),
        readings=rows,
    )
    assert collect_sorted_rows(result_df) == [
        *((1, at(0), 1.5, "computed", 2), (1, at(1440), 5, "stored", None)),
        *((2, at(0), 4, "computed", 2), (2, at(1440), 5, "stored", None)),
        (3, datetime(2024, 3, 1), 25.75, "computed", 4),
    ]


def test_predictions_skip_hour_at_dst_start_and_repeat_hour_at_dst_end(run):
    params = {"product": "predictions", "time_zone": "lst_ldt", "datum": "MSL"}
    result_df = run(
        "serve_predictions",
        between(1, "20240310 01:00", "20240310 03:00", interval_code="h", **params),
        between(2, "20241103 01:00", "20241103 01:59", interval_code="h", **params),
        between(3, "20240309 16:00", "20240310 05:00", interval_code="hilo", **params),
    )
    ambiguous_time = datetime(2024, 11, 3, 1)
    assert collect_sorted_rows(result_df) == [
        *(
            (1, at(540), at(60), approx(0, abs=1e-9), None),
            (1, at(600), at(180), approx(0.5), None),
        ),
        (2, ambiguous_time.replace(hour=8), ambiguous_time, approx(-0.5), None),
        (2, ambiguous_time.replace(hour=9), ambiguous_time, approx(0, abs=1e-9), None),
        *(
            (3, at(0), at(-480), 1, "H"),
            (3, at(360), at(-120), -1, "L"),
            (3, at(720), at(300), 1, "H"),
        ),
    ]


def test_predictions_stay_aligned_to_local_hours_across_half_hour_dst_shift(run):
    hourly_request = between(
        1,
        "20241006",
        "20241006 04:00",
        "predictions",
        time_zone="lst_ldt",
        interval_code="h",
    )
    result_df = run(
        "serve_predictions",
        hourly_request,
        document={"timezone": "LHST", "observedst": True},
    )
    times = [
        (f"{t:%H:%M}", f"{t_gmt:%H:%M}")
        for t, t_gmt in collect_sorted_rows(result_df, "t", "t_gmt")
    ]
    assert times == [
        ("00:00", "13:30"),
        ("01:00", "14:30"),
        ("03:00", "16:00"),
        ("04:00", "17:00"),
    ]


def test_serve_requests_handles_datums_one_minute_levels_and_current_events(
    spark, run, output
):
    fields = {"product": "currents_predictions", "bin_num": 2, "datum": None}
    result_df = run(
        "serve_requests",
        request(1, product="datums", units="english", time_zone="lst"),
        between(2, "20240310", "20240310 00:01", "one_minute_water_level"),
        between(
            3,
            "20240310",
            "20240311",
            "currents_predictions",
            bin_num=2,
            interval_code="max_slack",
        ),
        request(4, time_zone="lst"),
        request(5, product="predictions"),
        request(6, product="datums", station_id="unknown"),
        document={},
        readings=[
            reading(1, 0.5),
            *(
                reading(minute, v, **fields)
                for minute, v in ((-99_999, 9), (0, 1), (6, -2))
            ),
        ],
    )
    assert collect_sorted_rows(result_df, "request_id", "label", "t", "v") == [
        *(
            (1, "HWI", None, 5.5),
            (1, "MLLW", None, approx(1 / 0.3048)),
            (1, "MSL", None, approx(2 / 0.3048)),
        ),
        (2, None, at(1), 0.5),
        *((3, "ebb", at(6), -2), (3, "slack", at(6), -2)),
    ]
    reasons = collect_sorted_rows(
        spark.read.parquet(output.path("to_fetch")), "request_id", "reason"
    )
    assert reasons == [
        (4, "no_offset"),
        (5, "year_without_arguments"),
        (6, "no_document"),
    ]


def test_each_valid_request_is_served_or_marked_for_fetch_exactly_once(
    spark, data_dir, output
):
    served_df = (
        discover_jobs()["serve_requests"](spark, data_dir, output.folder)
        .select("request_id")
        .distinct()
    )
    to_fetch_df = spark.read.parquet(output.path("to_fetch")).select("request_id")
    assert collect_sorted_rows(served_df.union(to_fetch_df)) == collect_sorted_rows(
        Inputs(spark, data_dir).valid_requests, "request_id"
    )


def test_fully_cached_blocks_are_not_fetched(spark, tmp_path, output):
    @dataclass(frozen=True)
    class SpyTransport(ReplayTransport):
        asked: list = field(default_factory=list)

        def series(self, blocks, shrink=None):
            self.asked.extend(collect_sorted_rows(blocks, "request_id", "block_no"))
            return super().series(blocks, shrink)

    cached_means = [
        reading(day * 1440, 1.0, product="daily_mean") for day in (*range(32), 33)
    ]
    fetched_means = [{"t": f"2024-04-{day} 00:00", "v": "2"} for day in (10, 11, 12)]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        readings=cached_means,
        metadata_responses=[metadata(datums=datums(MLLW=1))],
        data_requests=[
            between(1, "20240310", "20240412", "daily_mean"),
            request(2, product="monthly_mean"),
        ],
        series_responses=[
            attempt(1, *fetched_means),
            attempt(0, {"year": 2015, "month": "1", "v": "low"}, request_id=2),
        ],
    )
    transport = SpyTransport(spark, input_dir)
    series_df = discover_jobs()["cached_get_data"](
        spark, input_dir, output.folder, transport
    )
    assert transport.asked == [(1, 1), (2, 0), (2, 1), (2, 2)]
    assert collect_sorted_rows(series_df, "request_id", "t", "origin", "v") == [
        *((1, at(day * 1440), "stored", 1) for day in range(32)),
        *((1, at(day * 1440), "fetched", 2) for day in (32, 33)),
        (2, datetime(2015, 1, 1), "fetched", None),
    ]
    status_df = spark.read.parquet(output.path("request_status"))
    assert collect_sorted_rows(
        status_df, "product", "status", "n_blocks", "n_cached"
    ) == [
        ("daily_mean", "ok", 2, 1),
        ("monthly_mean", "partial", 3, 0),
    ]
