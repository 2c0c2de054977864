"""Test the HTTP transport and client using scripted mock sessions."""

import io
import time
import uuid
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    STATION_ID,
    attempt,
    checked,
    write_input_tables,
    datums,
    make_df,
    inventory,
    make_listing_response,
    metadata,
    request,
    collect_sorted_rows,
)
from tests.fake_service import ScriptedSession, make_http_response
from tideway import Client, Endpoints, HttpTransport, InvalidRequestError, ServiceError
from tideway.operators.requests import split_ranges
from tideway.plans.downloads import resume_get_data


def make_client(
    spark, scripted_responses: dict[str, list], strict: bool = True
) -> Client:
    transport = HttpTransport(
        Endpoints(),
        2,
        new_session=lambda: ScriptedSession(scripted_responses),
        sleep=lambda _: None,
    )
    return Client(spark, transport, strict)


@pytest.mark.parametrize(
    ("replies", "status", "waits"),
    [
        *(
            ([make_http_response(code), make_http_response()], 200, [0])
            for code in (429, 500, 502, 503, 504)
        ),
        ([make_http_response(503)], 503, [0, 1, 2]),
        ([make_http_response(404), make_http_response()], 404, []),
        ([make_http_response(501), make_http_response()], 501, []),
        ([TimeoutError("slow"), make_http_response()], 200, [0]),
        ([ConnectionError("down")], None, [0, 1, 2]),
        (
            [
                make_http_response(429, Retry_After="45"),
                make_http_response(503, Retry_After="soon"),
                make_http_response(),
            ],
            200,
            [45, 1],
        ),
    ],
)
def test_calls_follow_the_retry_policy(replies, status, waits):
    session = ScriptedSession({"": replies})
    sleep_durations = []
    result = HttpTransport(Endpoints(), sleep=sleep_durations.append).call(
        session, "address"
    )
    assert (result["status"], result["attempt"], result["wait_seconds"]) == (
        status,
        len(waits) + 1,
        sum(waits),
    )
    assert sleep_durations == waits
    assert session.calls == [("address", (5.0, 30.0))] * result["attempt"]


def test_retry_after_accepts_http_date():
    retry_at = format_datetime(datetime.now(UTC) + timedelta(seconds=60), usegmt=True)
    session = ScriptedSession(
        {"": [make_http_response(503, Retry_After=retry_at), make_http_response()]}
    )
    assert (
        50
        <= HttpTransport(Endpoints(), sleep=lambda _: None).call(session, "address")[
            "wait_seconds"
        ]
        <= 60
    )


def test_requests_session_receives_timeouts_and_read_timeout_is_retried():
    requests = pytest.importorskip("requests")
    sent_requests = []

    class FlakyAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout, **_):
            sent_requests.append((request.method, request.body, timeout))
            if len(sent_requests) == 1:
                raise requests.ReadTimeout()
            response = requests.Response()
            response.status_code, response.raw, response.request = (
                200,
                io.BytesIO("Møller".encode()),
                request,
            )
            return response

    transport = HttpTransport(Endpoints(), sleep=lambda _: None)
    session = transport.new_session()
    session.mount("https://", FlakyAdapter())
    result = transport.call(session, transport.endpoints.inventory, "<message/>")
    assert (result["attempt"], result["body"]) == (2, "Møller")
    assert sent_requests == [("POST", b"<message/>", (5.0, 30.0))] * 2


def test_station_requests_are_well_formed(spark):
    stations_df = make_df(spark, "station_id string", [{"station_id": STATION_ID}])
    endpoints = Endpoints()
    url, message = stations_df.select(
        endpoints.metadata_url("english"), endpoints.inventory_message()
    ).first()
    assert url.startswith(
        f"https://gauges.example/stations/{STATION_ID}.json?expand=details,"
    )
    assert url.count("?") == 1 and url.endswith("&units=english")
    assert (
        ElementTree.fromstring(message).findtext(".//{urn:example:inventory}stationId")
        == STATION_ID
    )


def test_search_open_and_download(spark):
    stations = [
        {"id": STATION_ID, "lat": 10.5, "lng": 20.5},
        {"id": "m0001", "lat": 10.6, "lng": 20.5},
    ]
    record = {
        "t": "2015-01-15 00:00",
        "v": "1.50",
        "s": "0.02",
        "f": "0,0,0,0",
        "q": "v",
    }
    scripted_responses = {
        "stations.json": [
            make_http_response(502),
            make_http_response(
                body=make_listing_response(
                    *stations, {"id": "edge", "lat": 11, "lng": 20.5}
                )["body"]
            ),
        ],
        f"{STATION_ID}.json": [
            make_http_response(
                body=metadata(name="Møller Pier", datums=datums(MSL=1))["body"]
            )
        ],
        "m0001.json": [
            make_http_response(body=metadata(name="Narrows", bins=[])["body"])
        ],
        f"<stationId>{STATION_ID}<": [
            make_http_response(503),
            make_http_response(
                body=inventory('name="Wind" first="a" last="b"')["body"]
            ),
        ],
        "begin_date=20150201": [make_http_response(503)],
        "begin_date=": [
            make_http_response(429),
            make_http_response(body=attempt(0, record)["body"]),
        ],
    }
    client = make_client(spark, scripted_responses)

    profiles_df = client.open_stations(client.stations_in_bbox([11, 10], [20, 21]))
    assert collect_sorted_rows(
        profiles_df,
        "name",
        "kind",
        "inventory_status",
        "inventory.label",
        "coverage.Wind.end_date",
    ) == [
        ("Møller Pier", "water_level", "ok", ["Wind"], "b"),
        ("Narrows", "currents", "ineligible", [], None),
    ]
    with pytest.warns(
        RuntimeWarning, match="2015-02-01T00:00:00 to 2015-03-04T00:00:00"
    ):
        download = client.get_data(
            int(STATION_ID), "20150101", "04/01/2015", "water_level", datum="mllw"
        )
    assert collect_sorted_rows(
        download.wide_series, "station_id", "t", "v", "s", "f", "q"
    ) == [(STATION_ID, datetime(2015, 1, 15), 1.5, 0.02, "0,0,0,0", "v")]


def test_each_block_is_fetched_once_with_bounded_session_count(spark, tmp_path):
    class RecordingSession(ScriptedSession):
        def __exit__(self, *_):
            (tmp_path / uuid.uuid4().hex).write_text(
                "".join(f"{url}\n" for url, _ in self.calls)
            )

    scripted_responses = {
        "": [
            make_http_response(
                body=attempt(0, {"t": "2015-01-15 00:00", "v": "1"})["body"]
            )
        ]
    }
    transport = HttpTransport(
        Endpoints(),
        max_in_flight=3,
        new_session=lambda: RecordingSession(scripted_responses),
    )
    download = Client(spark, transport).get_data(
        ["1", "2"], "20100101", "20200101", "wind", interval=6
    )
    for result_df in (
        download.series,
        download.wide_series,
        download.missing_blocks,
        download.status,
    ):
        result_df.collect()

    urls = [
        url
        for session_log in tmp_path.iterdir()
        for url in session_log.read_text().splitlines()
    ]
    assert len(urls) == len(set(urls)) == 2 * 118
    assert len(list(tmp_path.iterdir())) == 3


def make_recording_transport(log_dir, fail_after: int | None = None) -> HttpTransport:
    """Build a transport (concurrency 3, batch size 20) that logs each call's URL, start and end time to its own file."""
    body = attempt(0, {"t": "2015-01-15 00:00", "v": "1"})["body"]

    class TimedSession(ScriptedSession):
        def get(self, url: str, timeout: tuple):
            if fail_after is not None and len(list(log_dir.iterdir())) >= fail_after:
                raise RuntimeError("made-up crash")
            start = time.monotonic()
            time.sleep(0.02)
            (log_dir / uuid.uuid4().hex).write_text(f"{url} {start} {time.monotonic()}")
            return make_http_response(body=body)

    log_dir.mkdir(exist_ok=True)
    return HttpTransport(
        Endpoints(),
        max_in_flight=3,
        calls_per_wave=20,
        new_session=lambda: TimedSession({}),
    )


def test_http_concurrency_limit_does_not_limit_decode_parallelism(spark, tmp_path):
    blocks_df = split_ranges(checked(spark, request(end_date="20200101")))
    responses_df = make_recording_transport(tmp_path).series(blocks_df)
    call_intervals = [
        tuple(map(float, call_log.read_text().split()[1:]))
        for call_log in tmp_path.iterdir()
    ]
    assert responses_df.count() == len(call_intervals) == 59
    assert (
        max(
            sum(start <= call_start < end for start, end in call_intervals)
            for call_start, _ in call_intervals
        )
        <= 3
    )
    assert responses_df.select(F.spark_partition_id()).distinct().count() > 3


def test_resume_after_crash_refetches_at_most_one_batch(spark, tmp_path, output):
    input_dir = write_input_tables(
        spark, tmp_path, data_requests=[request(end_date="20200101")]
    )
    log_dir = tmp_path / "calls"
    with pytest.raises(Exception, match="made-up crash"):
        resume_get_data(
            spark,
            input_dir,
            output.folder,
            make_recording_transport(log_dir, fail_after=45),
        )
    report = resume_get_data(
        spark, input_dir, output.folder, make_recording_transport(log_dir)
    ).first()
    assert report.blocks_reused >= 39
    assert (report.blocks_reused + report.blocks_fetched, report.blocks_missing) == (
        59,
        0,
    )
    urls = [
        text.split()[0]
        for call_log in log_dir.iterdir()
        if (text := call_log.read_text())
    ]
    assert len(set(urls)) == 59 and len(urls) <= 59 + 20


def test_reports_and_errors_include_station_id(spark):
    body = attempt(0, {"t": "2015-01-01 00:00", "v": "1"})["body"]
    scripted_responses = {
        "station=0000002": [make_http_response(404)],
        "": [make_http_response(body=body)],
    }
    request_args = (["0000001", "0000002"], "20150101", "20150102", "wind")
    download = make_client(spark, scripted_responses, strict=False).get_data(
        *request_args
    )
    assert collect_sorted_rows(
        download.missing_blocks, "station_id", "product", "status"
    ) == [("0000002", "wind", 404)]
    assert collect_sorted_rows(download.status, "station_id", "status") == [
        ("0000001", "ok"),
        ("0000002", "failed"),
    ]
    with pytest.raises(ServiceError, match="station 0000002 lacks"):
        download.raise_for_status()


def test_derives_monthly_mean_timestamps_and_raises_on_missing_timestamps(spark):
    client = make_client(
        spark,
        {
            "": [
                make_http_response(
                    body=attempt(0, {"year": "2015", "month": "1", "v": "0.5"})["body"]
                )
            ]
        },
    )
    download = client.get_data(
        STATION_ID, "20150101", "20150131", "monthly_mean", datum="MSL"
    )
    assert collect_sorted_rows(download.wide_series, "t", "v") == [
        (datetime(2015, 1, 1), 0.5)
    ]
    with pytest.raises(ServiceError, match=f"1 untimed.*{STATION_ID}"):
        client.get_data(STATION_ID, "20150101", "20150131", "wind")


def test_strict_client_raises_with_http_status_instead_of_parse_error(spark):
    client = make_client(
        spark, {"": [make_http_response(504, "<html>made-up gateway page</html>")]}
    )
    with pytest.raises(ServiceError, match="504"):
        client.open_stations(STATION_ID)
    with pytest.raises(ServiceError, match="504"):
        client.stations_in_bbox([0, 1], [0, 1])
    with pytest.raises(InvalidRequestError, match="missing_bin"):
        client.get_data(STATION_ID, "20150101", "20150102", "currents")


def test_non_strict_client_reports_failure_without_raising(spark):
    download = make_client(
        spark, {"": [make_http_response(504)]}, strict=False
    ).get_data(STATION_ID, "20150101", "20150102", "wind")
    assert collect_sorted_rows(download.status, "status") == [("failed",)]
    assert download.wide_series.isEmpty()
