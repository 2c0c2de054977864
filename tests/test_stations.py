import os
from datetime import date, datetime

import pytest

from tests.builders import (
    STATION_ID,
    JSON_SUFFIXES,
    write_input_tables,
    documents,
    envelope,
    make_df,
    inventory,
    make_listing_response,
    metadata,
    collect_sorted_rows,
)
from tideway.operators import inventory as inventories
from tideway.operators import sections, stations
from tideway.operators.catalog import (
    detect_catalog_changes,
    get_latest_listings,
    station_catalog,
)
from tideway.operators.documents import get_latest_documents
from tideway.plans.stations import build_station_profiles
from tideway.sources.answer_files import read_bodies
from tideway.stores.stations import CatalogStore, DocumentStore, HistoryStore


def truncate_response(response: dict) -> dict:
    """Return a copy of the response with the last character of its body removed."""
    return response | {"body": response["body"][:-1]}


def test_first_marker_key_determines_station_kind_even_if_null(spark):
    cases = {
        "a": ({"datums": None, "bins": []}, "water_level"),
        "b": ({"datums": [], "sensors": [], "nearby": {}}, "water_level"),
        "c": ({"tidepredoffsets": None, "currbin": 1}, "tide_offset"),
        "d": ({"tidePredOffsets": {}, "bins": None}, "currents"),
        "e": ({"currbin": 0}, "predicted_currents"),
        "f": ({"Datums": {}, "details": {"datums": {}}}, "unknown"),
        "g": ({}, "unknown"),
    }
    documents_df = documents(
        spark,
        *(metadata(station, **document) for station, (document, _) in cases.items()),
    )
    assert collect_sorted_rows(stations.get_station_kinds(documents_df)) == [
        (station, kind) for station, (_, kind) in cases.items()
    ]
    assert (
        collect_sorted_rows(
            stations.water_level_stations(documents_df),
            "n_datums",
            "n_sensors",
            "n_nearby",
        )
        == [(0, 0, 0)] * 2
    )


def test_coordinates_require_both_lat_and_lng_keys(spark):
    documents_df = documents(
        spark,
        metadata("a", lat=1.5),
        metadata("b", lat=1.5, lng=None),
        metadata("c", lat=1, lng=-2.25),
    )
    assert collect_sorted_rows(
        stations.select_core_fields(documents_df), "station_id", "lat", "lon"
    ) == [
        ("a", None, None),
        ("b", 1.5, None),
        ("c", 1.0, -2.25),
    ]


def test_schemaless_fields_preserve_number_formatting(spark):
    bins = '[{"depth": 2.50, "size": 1E+2, "num": -0, "note": "5 \\"in\\" 6", "ok": true, "Ok": null}]'
    response = metadata() | {
        "body": '{"stations": [{"deployments": null, "bins": ' + bins + "}]}"
    }
    fields_df = sections.extract_bins_and_deployments(documents(spark, response))
    expected = {
        "depth": "2.50",
        "size": "1E+2",
        "num": "-0",
        "note": '5 "in" 6',
        "ok": "true",
        "Ok": None,
    }
    assert dict(collect_sorted_rows(fields_df, "field_name", "field_value")) == expected


def test_long_text_is_not_truncated(spark):
    text = 'A made-up mark, 3.50 m "north" of the pier.\n🌊 ' * 20_000
    benchmarks = [
        {"description": text, "dateEst": "1999-02-28"},
        {"dateEst": "1999-02-29"},
        {"dateEst": "1999"},
    ]
    documents_df = documents(
        spark, metadata(benchmarks={"benchmarks": benchmarks}, bins=[{"note": text}])
    )
    assert collect_sorted_rows(
        sections.extract_benchmarks(documents_df), "pos", "description", "date_set"
    ) == [
        (0, text, date(1999, 2, 28)),
        (1, None, None),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        sections.extract_bins_and_deployments(documents_df), "field_value"
    ) == [(text,)]


def test_response_body_files_are_read_as_response_log(spark, tmp_path):
    for folder, name, mtime in (("b", "Old", 60), ("a", "New", 120)):
        file = tmp_path / folder / "0100001.json"
        file.parent.mkdir()
        file.write_text(metadata(name=name)["body"].replace(" ", "\n"))
        os.utime(file, (mtime, mtime))
    latest_df = get_latest_documents(read_bodies(spark, str(tmp_path)))
    assert collect_sorted_rows(latest_df, "station_id", "name", "fetched_at") == [
        ("0100001", "New", datetime(1970, 1, 1, 0, 2))
    ]


def test_segments_are_ordered_by_position_for_coverage_and_by_time_for_gaps(spark):
    response = inventory(
        'name="Wind &amp; gusts" first="2010-01-01 00:00" last="2012-01-01 00:00"',
        'last="2009-12-31 23:59" name="Wind &amp; gusts" first="2000-01-01 00:00"',
        'name="Wind &amp; gusts" first="2003-01-01 00:00" last="2004-01-01 00:00"',
        'first=""',
    )
    latest_df = inventories.get_latest_inventories(
        make_df(spark, "inventory_responses", [response])
    )
    segments_df = inventories.explode_inventory_segments(latest_df)
    assert collect_sorted_rows(
        inventories.compute_inventory_coverage(segments_df),
        "label",
        "start_date",
        "end_date",
        "n_segments",
    ) == [
        (None, "", None, 1),
        ("Wind & gusts", "2010-01-01 00:00", "2004-01-01 00:00", 3),
    ]
    assert collect_sorted_rows(
        inventories.find_inventory_gaps(segments_df), "hole_end", "hole_minutes"
    ) == [(datetime(2010, 1, 1), 1)]


def test_trailing_text_after_json_invalidates_metadata_and_listings(spark):
    def build_responses(make_response) -> list[dict]:
        return [
            make_response("Good"),
            *(
                (response := make_response("Broken"))
                | {"body": response["body"] + suffix}
                for suffix in JSON_SUFFIXES
            ),
        ]

    assert collect_sorted_rows(
        documents(spark, *build_responses(lambda name: metadata(name=name))), "name"
    ) == [("Good",)]
    listings_df = make_df(
        spark,
        "catalog_responses",
        build_responses(lambda name: make_listing_response({"name": name})),
    )
    assert collect_sorted_rows(
        station_catalog(get_latest_listings(listings_df)), "name"
    ) == [("Good",)]


def test_inventory_must_be_single_well_formed_xml_document(spark):
    valid_body = inventory('name="a"')["body"]
    # Synthetic response bodies, some deliberately malformed.
    expected_outcomes = {
        f'<?xml version="1.0"?>\n<!-- a -->{valid_body}\n<?done now?><!-- b - c --> ': "ok",
        valid_body.replace(
            "<metadata/>",
            "<!--</soapenv:Envelope>--><m><![CDATA[</soapenv:Envelope>]]></m>",
        ): "ok",
        inventory(*['name="a"'] * 20_000)["body"]: "ok",
        valid_body + valid_body: "malformed",
        f"{valid_body}text<!-- a -->": "malformed",
        f"{valid_body}<!-- a --><more/><!-- b -->": "malformed",
        f'{valid_body}<?xml version="1.0"?>': "malformed",
    }
    responses = [
        inventory(station_id=f"{index:07d}") | {"body": body}
        for index, body in enumerate(expected_outcomes)
    ]
    latest_df = inventories.get_latest_inventories(
        make_df(spark, "inventory_responses", responses)
    )
    assert [
        outcome
        for _, outcome in collect_sorted_rows(latest_df, "station_id", "outcome")
    ] == list(expected_outcomes.values())


def test_inventory_failure_does_not_drop_station(spark, tmp_path, output):
    fault = envelope(
        "<soapenv:Fault><faultstring>unknown</faultstring></soapenv:Fault>"
    )
    inventory_responses = [
        inventory('name="a"', 'name="a"', "", station_id="0000001"),
        inventory(station_id="0000002"),
        inventory('name="older"', station_id="0000003"),
        truncate_response(inventory('name="a"', station_id="0000003")),
        inventory(station_id="0000004") | {"body": fault},
        *(
            inventory('name="a"', station_id=ineligible_id)
            for ineligible_id in ("123456", "1234567\n", "12345678")
        ),
    ]
    metadata_responses = [
        metadata(station)
        for station in {
            "0000005",
            *(response["station_id"] for response in inventory_responses),
        }
    ]
    metadata_responses.append(metadata("0000006") | {"status": 404})
    data_dir = write_input_tables(
        spark,
        tmp_path,
        metadata_responses=metadata_responses,
        inventory_responses=inventory_responses,
    )

    profiles_df = build_station_profiles(spark, data_dir, output.folder)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            profiles_df, "station_id", "inventory_status", "n_segments", "n_labels"
        )
    ] == [
        *(("ok", 3, 2), ("ok", 0, 0)),
        *[("failed", 0, 0)] * 3,
        *[("ineligible", 0, 0)] * 3,
    ]
    failures_df = spark.read.parquet(output.path("inventory_failures"))
    assert collect_sorted_rows(failures_df, "outcome", "fault") == [
        ("fault", "unknown"),
        ("malformed", None),
        ("transport_error", None),
    ]
    missing_documents_df = spark.read.parquet(output.path("stations_without_document"))
    assert collect_sorted_rows(missing_documents_df, "station_id", "status") == [
        ("0000006", 404)
    ]


def test_failed_or_older_refresh_keeps_stored_document(spark, output):
    oldest = metadata(name="Oldest")
    old = metadata(name="Old")
    new = metadata(name=" New ")
    failures = [
        truncate_response(metadata(name="Cut")),
        metadata("other") | {"status": None},
    ]
    store = DocumentStore(output)
    for batch in ([old], [new, *failures], [oldest, *failures]):
        store.load(make_df(spark, "metadata_responses", batch))
    assert collect_sorted_rows(store.read(), "body") == [(new["body"],)]
    assert collect_sorted_rows(
        store.report(), "station_id", "outcome", "name", "n_failed", "stale"
    ) == [
        (STATION_ID, "ok", " New ", 1, True),
        ("other", "transport_error", None, 1, False),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_history_closes_current_version_and_ignores_replays(spark, output):
    responses = [
        metadata(name="A"),
        metadata(name="A", state=None),
        metadata(name="B"),
        metadata(name="A"),
    ]
    store = HistoryStore(output)
    for batch in ([responses[0], responses[3]], responses[1:3], responses[1:3]):
        store.load(make_df(spark, "metadata_responses", batch))
    v1_start, _, v2_start, v3_start = (response["fetched_at"] for response in responses)
    assert collect_sorted_rows(
        store.read(), "version_no", "name", "valid_from", "valid_to", "n_documents"
    ) == [
        (1, "A", v1_start, v2_start, 2),
        (2, "B", v2_start, v3_start, 1),
        (3, "A", v3_start, None, 1),
    ]
    assert spark.read.parquet(output.path("history")).count() == 4


def test_catalog_refresh_replaces_entire_area_listing(spark, output):
    store = CatalogStore(output)
    first_batch = [
        make_listing_response({"id": "a"}, {"id": "b"}, area_id=area)
        for area in (1, 2, 3)
    ]
    second_batch = [
        make_listing_response({"id": "c"}, area_id=1),
        truncate_response(make_listing_response({"id": "c"}, area_id=2)),
        make_listing_response(area_id=3),
    ]
    for batch in (first_batch, second_batch):
        store.load(make_df(spark, "catalog_responses", batch))
    assert collect_sorted_rows(store.read(), "area_id", "station_id") == [
        (1, "c"),
        (2, "a"),
        (2, "b"),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_change_detection_skips_failed_downloads_and_includes_empty_listings(spark):
    responses = [
        make_listing_response(
            {"id": "a", "name": "A", "lat": 1},
            {"id": "a", "name": "again"},
            {"id": "b", "lat": None},
            {},
        ),
        truncate_response(make_listing_response()),
        make_listing_response({"id": "b"}, {"id": "a", "name": "A ", "lat": 2}),
        make_listing_response(),
    ]
    changed_response_id = responses[2]["response_id"]
    empty_response_id = responses[3]["response_id"]
    changes_df = detect_catalog_changes(make_df(spark, "catalog_responses", responses))
    assert collect_sorted_rows(
        changes_df, "response_id", "station_id", "change_type"
    ) == [
        (changed_response_id, "a", "moved"),
        (changed_response_id, "a", "renamed"),
        (empty_response_id, "a", "removed"),
        (empty_response_id, "b", "removed"),
    ]
