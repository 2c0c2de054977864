"""Test station search and loading, including per-stage failure reporting and length unit conversion."""

import pytest

from tests.builders import (
    STATION_ID,
    write_input_tables,
    datums,
    envelope,
    make_df,
    inventory,
    make_listing_response,
    metadata,
    collect_sorted_rows,
)
from tests.fake_service import ScriptedSession, make_http_response
from tideway import Client, Endpoints, HttpTransport, InvalidRequestError, ServiceError
from tideway.operators.search import warn_or_raise
from tideway.plans import search, stations


def test_search_reports_all_failures_without_aborting(spark, tmp_path, output):
    ok_id, stale_id, not_found_id, no_response_id, fault_id = (
        f"100000{i}" for i in range(1, 6)
    )
    entries = [
        {"id": station_id, "lat": 1.0, "lng": 1.0}
        for station_id in (
            ok_id,
            stale_id,
            not_found_id,
            no_response_id,
            fault_id,
            "meter",
        )
    ]
    box = {"lat_coords": [0, 2], "lon_coords": [2, 0]}
    input_dir = write_input_tables(
        spark,
        tmp_path,
        search_boxes=[
            box | {"box_id": 1},
            box | {"box_id": 2, "lat_coords": [5, 6]},
            {"box_id": 3},
        ],
        catalog_responses=[
            make_listing_response(*entries),
            make_listing_response() | {"status": 503},
            make_listing_response(area_id=2) | {"body": "cut"},
        ],
        metadata_responses=[
            metadata(ok_id) | {"status": 500},
            *map(metadata, (ok_id, stale_id, fault_id, "meter")),
            metadata(stale_id) | {"status": None},
            metadata(not_found_id) | {"status": 404},
        ],
        inventory_responses=[
            inventory(),
            inventory(station_id=fault_id) | {"body": envelope("<soapenv:Fault/>")},
        ],
    )
    failures_df = search.report_search_failures(spark, input_dir, output.folder)
    assert collect_sorted_rows(failures_df.drop("response_id")) == [
        ("box", 3, None, None, None, "invalid_box", False),
        ("catalog", None, 1, None, 503, "http_error", True),
        ("catalog", None, 2, None, 200, "malformed", False),
        ("inventory", 1, None, stale_id, None, "no_response", False),
        ("inventory", 1, None, fault_id, 200, "fault", False),
        ("metadata", 1, None, stale_id, None, "transport_error", True),
        ("metadata", 1, None, not_found_id, 404, "http_error", False),
        ("metadata", 1, None, no_response_id, None, "no_response", False),
    ]
    assert spark.read.parquet(output.path("profiles")).count() == 4

    with pytest.raises(InvalidRequestError, match="box 3"):
        warn_or_raise(failures_df, strict=True)
    with pytest.raises(ServiceError, match="area 2"):
        warn_or_raise(failures_df.filter("stage <> 'box'"), strict=True)
    with pytest.warns(RuntimeWarning, match="inventory"):
        warn_or_raise(
            failures_df.filter("stage = 'inventory' OR used_older"), strict=True
        )


def scripted(spark, responses: dict) -> Client:
    return Client(
        spark,
        HttpTransport(Endpoints(), 1, new_session=lambda: ScriptedSession(responses)),
        strict=False,
    )


def test_non_strict_client_warns_and_records_failures(spark):
    client = scripted(
        spark,
        {"m0001.json": [make_http_response(body=metadata(name="Narrows")["body"])]},
    )
    with pytest.warns(RuntimeWarning, match="station list.*404"):
        assert client.stations_in_bbox([0, 1], [0, 1]).isEmpty()
    assert collect_sorted_rows(client.failures, "stage", "status") == [("catalog", 404)]
    with pytest.warns(RuntimeWarning, match=f"station {STATION_ID}"):
        assert collect_sorted_rows(
            client.open_stations([STATION_ID, "m0001"]), "name"
        ) == [("Narrows",)]
    assert collect_sorted_rows(client.failures, "stage", "station_id", "outcome") == [
        ("metadata", STATION_ID, "http_error")
    ]


def test_each_station_is_fetched_and_returned_in_requested_units(spark):
    def make_responses(units: str):
        return [
            make_http_response(
                body=metadata(name=units, datums=datums("feet", MSL=10))["body"]
            )
        ]

    client = scripted(
        spark,
        {
            "units=english": make_responses("english"),
            "units=metric": make_responses("metric"),
        },
    )
    requested_stations = [{"station_id": "a", "units": "english"}, {"station_id": "b"}]
    profiles_df = client.open_stations(
        make_df(spark, "station_id string, units string", requested_stations)
    )
    actual = collect_sorted_rows(profiles_df, "station_id", "name", "lengths.value")
    assert actual == [("a", "english", [10]), ("b", "metric", [3.048])]
    with pytest.raises(InvalidRequestError, match="cubits"):
        client.open_stations("a", "cubits")


def test_each_metadata_section_is_converted_from_its_source_units(
    spark, tmp_path, output
):
    older_response = metadata()
    document = metadata(
        datums=datums("meters", HWI=5, MSL=3.048, MLW=None) | {"LAT": -0.3048},
        floodlevels={"action": 6.096},
        harmonicConstituents={
            "units": "feet",
            "HarmonicConstituents": [{"name": "HWI", "amplitude": 0.1}],
        },
        sensors={"sensors": [{"elevation": 2}]},
        bins=[{"num": 1}, {"depth": 30.48, "name": " deep"}],
        tidepredoffsets={"mode": "ratio", "high_height": 1.1},
    )
    responses = [
        older_response,
        document | {"units": "english"},
        metadata() | {"status": 500},
        metadata("gone") | {"status": 404},
    ]
    input_dir = write_input_tables(spark, tmp_path, metadata_responses=responses)
    lengths_df = stations.load_stations_in_units(spark, input_dir, output.folder)
    assert collect_sorted_rows(
        lengths_df, "section", "pos", "field_name", "name", "value"
    ) == [
        ("bins", 1, "depth", " deep", pytest.approx(100)),
        ("datums", None, "LAT", None, -1),
        ("datums", 1, "value", "MSL", 10),
        ("floodlevels", None, "action", None, 20),
        ("harmonicConstituents", 0, "amplitude", "HWI", 0.1),
        ("sensors", 0, "elevation", None, None),
    ]
    missing_metadata_df = spark.read.parquet(output.path("stations_without_document"))
    assert collect_sorted_rows(missing_metadata_df, "station_id", "status") == [
        ("gone", 404)
    ]
