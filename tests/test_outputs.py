"""Test job side outputs, checking that no rows are lost when splitting into result and quarantine tables."""

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    STATION_ID,
    attempt,
    write_input_tables,
    datums,
    make_listing_response,
    metadata,
    reading,
    request,
    collect_sorted_rows,
)
from tideway.jobs import discover_jobs

RECORD = {"t": "2015-01-15 00:00", "v": "1.5"}


@pytest.fixture
def run(spark, tmp_path, output):
    """Provide a function that runs a job on the given rows and returns a reader for its output tables."""

    def read_output(table_name: str) -> DataFrame:
        return spark.read.parquet(output.path(table_name))

    def run_job(job_name: str, **tables: list[dict]):
        discover_jobs()[job_name](
            spark, write_input_tables(spark, tmp_path, **tables), output.folder
        )
        return read_output

    return run_job


def test_requests_are_split_into_valid_and_rejected(run):
    read_output = run(
        "validate_requests",
        data_requests=[request(1, datum="mllw"), request(2, units="cubits")],
    )
    assert collect_sorted_rows(
        read_output("valid_requests"), "request_id", "datum"
    ) == [(1, "mllw")]
    assert collect_sorted_rows(
        read_output("rejected_requests"), "units", "error_code"
    ) == [("cubits", "invalid_units")]


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        ("classify_responses", "failed_answers"),
        ("decode_observations", "unreadable_answers"),
    ],
)
def test_failed_responses_are_deduplicated_and_quarantined_with_bodies(
    run, job, quarantine
):
    read_output = run(
        job,
        series_responses=[attempt(0, RECORD), attempt(1, body="<html>made up</html>")]
        * 2,
    )
    assert collect_sorted_rows(
        read_output(quarantine), "block_no", "outcome", "body"
    ) == [(1, "malformed", "<html>made up</html>")]


def test_each_product_table_has_its_own_schema(run):
    read_output = run(
        "infer_field_types",
        data_requests=[request(1), request(2, product="wind")],
        series_responses=[
            attempt(0, RECORD),
            attempt(0, RECORD | {"d": 90}, {"v": "calm"}, request_id=2),
        ],
    )
    assert collect_sorted_rows(read_output("typed/water_level"), "v") == [(1.5,)]
    assert collect_sorted_rows(read_output("typed/wind"), "v", "d") == [
        ("1.5", 90),
        ("calm", None),
    ]


def test_stations_outside_bbox_are_not_fetched(run):
    inside_station = {"id": STATION_ID, "lat": 30, "lng": -80}
    outside_station = {"id": "far", "lat": 60, "lng": -80}
    read_output = run(
        "bbox_water_levels",
        catalog_responses=[
            make_listing_response(inside_station, inside_station, outside_station)
        ],
        metadata_responses=[metadata(name="Pier"), metadata("far")],
        data_requests=[request(1), request(2, station_id="far")],
        series_responses=[
            attempt(0, RECORD),
            attempt(1),
            attempt(0, RECORD, request_id=2),
        ],
    )
    assert collect_sorted_rows(read_output("water_levels"), "name", "units", "v") == [
        ("Pier", "metric", 1.5)
    ]
    assert collect_sorted_rows(
        read_output("missing_blocks"), "request_id", "block_no"
    ) == [(1, 2)]


def test_refetch_plan_merges_adjacent_retryable_failures(run):
    responses = [attempt(0, status=503), attempt(2, status=404), attempt(3, body="cut")]
    read_output = run(
        "refetch_plan",
        data_requests=[request(end_date="20150501")],
        series_responses=responses,
    )
    assert collect_sorted_rows(
        read_output("refetch_requests"), "n_blocks", "begin_date", "end_date"
    ) == [
        (1, "20150404 00:00", "20150501 00:00"),
        (2, "20150101 00:00", "20150304 00:00"),
    ]


@pytest.mark.parametrize(
    ("job", "report", "expected"),
    [
        ("stations_in_bbox", "unanswered_areas", [(2, 500)]),
        ("station_catalog", "catalog_quarantine", [(1, 503), (2, 500)]),
    ],
)
def test_failed_catalog_responses_are_reported(run, job, report, expected):
    responses = [
        make_listing_response(),
        make_listing_response() | {"status": 503},
        make_listing_response(area_id=2) | {"status": 500},
    ]
    assert (
        collect_sorted_rows(
            run(job, catalog_responses=responses)(report), "area_id", "status"
        )
        == expected
    )


def test_invalid_boxes_are_quarantined(run):
    search_boxes = [
        {"box_id": 1, "lat_coords": [1, 1], "lon_coords": [1, 2]},
        {"box_id": 2, "lat_coords": [1, 2]},
    ]
    read_output = run("stations_in_boxes", search_boxes=search_boxes)
    assert collect_sorted_rows(
        read_output("invalid_boxes"), "box_id", "error_code"
    ) == [(2, "invalid_lon_coords")]


def test_water_level_stations_table_preserves_nested_columns(run):
    metadata_response = metadata(
        datums=datums(MSL=1.5),
        floodlevels={"action": 3},
        notices={"notices": [{"text": "closed"}]},
    )
    stations_df = run("water_level_stations", metadata_responses=[metadata_response])(
        "water_level_stations"
    )
    assert collect_sorted_rows(
        stations_df, "datums.datums.value", "flood_levels.action", "notices.text"
    ) == [([1.5], 3.0, ["closed"])]


def test_unconvertible_levels_are_quarantined(run):
    levels = [
        reading(0, 1.0),
        reading(6, 2.0, datum="MHW"),
        reading(12, 3.0, datum=None),
        reading(18, 4.0, station_id="unknown"),
    ]
    read_output = run(
        "gauge_levels",
        readings=levels,
        metadata_responses=[metadata(datums=datums(MLLW=0.5))],
    )
    assert collect_sorted_rows(read_output("gauge_levels"), "level") == [(1.5,)]
    expected_reasons = {2.0: "no_height", 3.0: "invalid_datum", 4.0: "no_document"}
    assert (
        dict(collect_sorted_rows(read_output("unconvertible_readings"), "v", "reason"))
        == expected_reasons
    )


def test_screening_writes_each_reading_to_exactly_one_partition(run):
    heights = [1.0] * 6 + [1.1, 1.6, 1.2] + [1.3] * 5
    read_output = run(
        "sensor_faults",
        readings=[reading(6 * (step - 3), v) for step, v in enumerate(heights)],
    )
    assert collect_sorted_rows(
        read_output("levels/verdict=quarantined"), "v", "fault"
    ) == [(1.0, "flat")] * 6 + [(1.6, "spike")]
    assert (
        collect_sorted_rows(read_output("levels/verdict=screened"), "v")
        == [(1.1,), (1.2,)] + [(1.3,)] * 5
    )
