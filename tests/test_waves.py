"""Downloads in waves (batches of API calls): rows scanned per wave and retries deferred by Retry-After."""

import math
import random
import re
import time
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.builders import (
    attempt,
    checked,
    write_input_tables,
    make_df,
    request,
    collect_sorted_rows,
)
from tests.compare import count_scanned_rows
from tests.fake_service import ScriptedSession, make_http_response
from tideway import Endpoints, HttpTransport, ReplayTransport
from tideway.operators.requests import split_ranges
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.waves import RetryQueue, iter_waves
from tideway.stores.cache import DownloadCache, PeriodIndex
from tideway.stores.downloads import ResumableDownload


@pytest.mark.usefixtures("many_partitions")
def test_waves_are_full_consecutive_ranges_even_within_a_hot_key(spark):
    df = spark.range(50).selectExpr("greatest(49 - id, 30) AS key", "49 - id AS place")
    waves = [
        [position for (position,) in collect_sorted_rows(wave, "place")]
        for wave in iter_waves(df, 20, "key", "place")
    ]
    assert waves == [list(range(20)), list(range(20, 40)), list(range(40, 50))]
    assert list(iter_waves(df.limit(0), 20, "key")) == []


@pytest.fixture
def session(spark, output) -> SparkSession:
    """Give ``output`` a session with AQE disabled and one shuffle partition, so each small step is a single job."""
    output.spark = spark.newSession()
    output.spark.conf.set("spark.sql.adaptive.enabled", "false")
    output.spark.conf.set("spark.sql.shuffle.partitions", "1")
    return output.spark


def track_scanned_rows(target_table: KeyedTable, monkeypatch) -> list[int]:
    """Return a list that records the number of stored rows scanned by each load of ``target_table``."""
    scanned_counts = []
    original_revisions_near = KeyedTable._revisions_near

    def spy_revisions_near(table, rows, **options):
        revisions_df, buckets = original_revisions_near(table, rows, **options)
        scanned_counts.extend(
            [count_scanned_rows(revisions_df)] if table is target_table else []
        )
        return revisions_df, buckets

    monkeypatch.setattr(KeyedTable, "_revisions_near", spy_revisions_near)
    return scanned_counts


def test_scanned_rows_stay_bounded_over_twenty_waves(
    spark, session, tmp_path, output, monkeypatch
):
    days_by_month = (("01", range(1, 29)), ("02", range(2, 29)), ("03", range(5, 29)))
    blocks = [
        [{"t": f"2015-{month}-{day:02d} 00:00", "v": "1"} for day in days]
        for month, days in days_by_month
    ]
    responses = [
        attempt(block_no, *records, request_id=request_id)
        for request_id in range(33)
        for block_no, records in enumerate(blocks)
    ]
    download = ResumableDownload(output)
    scanned_counts = track_scanned_rows(download.series, monkeypatch)
    transport = ReplayTransport(
        session,
        write_input_tables(spark, tmp_path, series_responses=responses),
        calls_per_wave=5,
    )
    download.load(checked(session, *map(request, range(33))), transport)
    rows_per_wave = 5 * 28
    total_rows = 33 * sum(map(len, blocks))
    assert len(scanned_counts) == 20 and download.read().count() == total_rows
    assert (
        sorted(scanned_counts)[-3] <= rows_per_wave
        and sum(scanned_counts) < 2 * total_rows
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(download.series.path).rglob("*.parquet")
    )
    assert rows_written < 2 * total_rows


def test_read_prunes_other_days_but_keeps_rows_stored_without_day(session, output):
    def make_day_df(day: str) -> DataFrame:
        return session.sql(
            f"SELECT 'hot' AS station_id, '2015-{day} 12:00'::timestamp_ntz AS t, '{day}' AS v"
        )

    def open_table() -> KeyedTable:
        schema = "station_id string, t timestamp_ntz, v string"
        return KeyedTable(
            session, output.path("levels"), schema, ["station_id", "t"], time="t"
        )

    table = open_table()
    table_without_days = open_table()
    for day in ("01-05", "02-05", "03-05"):
        table.insert(make_day_df(day))
    assert count_scanned_rows(table.read(near=make_day_df("02-05"))) == 1
    table_without_days._day = {}
    table_without_days._publish(
        make_day_df("04-05").selectExpr("*", "0 AS revision"), {}
    )
    assert collect_sorted_rows(table.read(near=make_day_df("04-05")), "v") == [
        ("04-05",)
    ]


def test_cache_scans_stay_bounded_over_twenty_waves_regardless_of_request_order(
    spark, session, tmp_path, output, monkeypatch
):
    station_months = [("hot", month) for month in range(1, 13)] + [
        (f"s{n:02d}", month) for n in range(14) for month in (2, 9)
    ]
    random.Random(0).shuffle(station_months)
    requests, responses = [], []
    for request_id, (station, month) in enumerate(station_months):
        requests.append(
            request(
                request_id,
                station_id=station,
                begin_date=f"{month}/1/2015",
                end_date=f"{month}/28/2015",
            )
        )
        responses.append(
            attempt(
                0,
                *({"t": f"2015-{month:02d}-{day:02d} 00:00"} for day in range(1, 29)),
                request_id=request_id,
            )
        )
    cache = DownloadCache(output)
    scanned_counts = track_scanned_rows(cache.records, monkeypatch)
    monkeypatch.setattr(PeriodIndex, "add", lambda *_: None)
    transport = ReplayTransport(
        session,
        write_input_tables(spark, tmp_path, series_responses=responses),
        calls_per_wave=2,
    )
    cache.load(split_ranges(checked(session, *requests)), transport)
    assert len(scanned_counts) == 20 and cache.records.read().count() == 40 * 28
    assert max(scanned_counts) <= 2 * 28


def test_retry_queue_returns_each_call_once_when_due_and_reads_only_due_batches(
    session,
):
    schema = "due int, not_before timestamp_ntz"
    rng = random.Random(5)
    queue, pending, file_counts = (
        RetryQueue(session, StructType.fromDDL(schema)),
        {},
        [],
    )
    for wave in range(20):
        now = 100 * (wave + 1)
        delays = rng.randint(1, 100), rng.randint(101, 200), 86_400
        new_retries = {
            3 * wave + index: now + delay for index, delay in enumerate(delays)
        }
        rows = [
            {
                "due": call_id,
                "not_before": datetime(1970, 1, 1) + timedelta(seconds=due_at),
            }
            for call_id, due_at in new_retries.items()
        ]
        queue.add(make_df(session, schema, [*rows, {"due": -1}]).coalesce(1))
        pending |= new_retries
        due_df = queue.take(now + 100.5)
        assert collect_sorted_rows(due_df, "due") == [
            (call_id,) for call_id, due_at in pending.items() if due_at <= now + 100
        ]
        pending = {
            call_id: due_at for call_id, due_at in pending.items() if due_at > now + 100
        }
        assert queue.next == min(pending.values())
        file_counts.append(len(due_df.inputFiles()))
    assert max(file_counts) == 2
    assert (
        collect_sorted_rows(queue.waiting(), "due")
        == collect_sorted_rows(queue.take(10**6), "due")
        == [(call_id,) for call_id in pending]
    )
    assert (queue.next, queue.waiting().count(), queue.take(10**7).count()) == (
        math.inf,
        0,
        0,
    )


def make_throttled_transport(
    events_dir: Path, retry_after_headers: dict[str, list[str]], **settings
) -> HttpTransport:
    """Build a transport that returns HTTP 429 for each of a station's ``retry_after_headers`` before succeeding.

    Its fake clock advances 40 seconds per call and by the duration of each sleep. Both are logged as marker files.
    """
    body = attempt(0, {"t": "2015-01-01 00:00", "v": "1"})["body"]

    def record_event(event: str, seconds: float) -> None:
        (
            events_dir / f"{time.monotonic_ns()} {event} {seconds} {uuid.uuid4().hex}"
        ).touch()

    class ThrottledSession(ScriptedSession):
        def get(self, url: str, timeout: tuple):
            station = re.search(r"station=(\w+)", url)[1]
            remaining_headers = retry_after_headers.get(station, [])[
                len(list(events_dir.glob(f"* {station} *"))) :
            ]
            record_event(station, 40)
            return (
                make_http_response(429, Retry_After=remaining_headers[0])
                if remaining_headers
                else make_http_response(body=body)
            )

    events_dir.mkdir(exist_ok=True)
    return HttpTransport(
        Endpoints(),
        max_in_flight=1,
        calls_per_wave=2,
        new_session=lambda: ThrottledSession({}),
        sleep=lambda seconds: record_event("sleep", seconds),
        clock=lambda: 1.7e9
        + sum(float(file.name.split()[2]) for file in events_dir.iterdir()),
        **settings,
    )


def read_events(events_dir: Path) -> list[str]:
    return [
        event
        for _, event in sorted(
            (int(file.name.split()[0]), file.name.split()[1])
            for file in events_dir.iterdir()
        )
    ]


def make_single_block_requests(spark, station_ids: str) -> DataFrame:
    return checked(
        spark,
        *(
            request(n, station_id=station_id, end_date="20150102")
            for n, station_id in enumerate(station_ids)
        ),
    )


def test_long_retry_after_does_not_block_other_calls_or_fail_job(spark, tmp_path):
    retry_after_headers = {"a": ["100"], "b": ["86400"], "c": ["9" * 20], "f": ["300"]}
    responses_df = make_throttled_transport(tmp_path, retry_after_headers).series(
        split_ranges(make_single_block_requests(spark, "abcdef"))
    )
    events = read_events(tmp_path)
    assert [sorted(events[:4]), events[4], sorted(events[5:7]), events[7:]] == [
        [*"abcd"],
        "a",
        [*"ef"],
        ["sleep", "f"],
    ]
    retry_delay = (responses_df["not_before"] - responses_df["fetched_at"]).alias(
        "put_off"
    )
    assert collect_sorted_rows(
        responses_df.select(
            "station_id", "status", "attempt", "wait_seconds", retry_delay
        )
    ) == [
        ("a", 200, 2, 100, None),
        ("b", 429, 1, 0, timedelta(days=1)),
        ("c", 429, 1, 0, None),
        ("d", 200, 1, 0, None),
        ("e", 200, 1, 0, None),
        ("f", 200, 2, 300, None),
    ]


def test_repeatedly_throttled_call_stops_after_four_attempts(spark, tmp_path):
    responses_df = make_throttled_transport(
        tmp_path, {"a": ["61", "5", "61", "61", "61"]}
    ).series(split_ranges(make_single_block_requests(spark, "a")))
    assert collect_sorted_rows(responses_df, "status", "attempt", "wait_seconds") == [
        (429, 4, 127)
    ]
    assert read_events(tmp_path).count("a") == 4


def test_restarted_download_respects_retry_after(spark, tmp_path, output):
    transport = make_throttled_transport(tmp_path / "calls", {"a": ["86400"]})
    requests_df = make_single_block_requests(spark, "ab")
    for _ in range(2):
        ResumableDownload(output).load(requests_df, transport)
        assert sorted(read_events(tmp_path / "calls")) == ["a", "b"]
    transport.sleep(86_400)
    ResumableDownload(output).load(requests_df, transport)
    assert read_events(tmp_path / "calls").count("a") == 2
    assert collect_sorted_rows(ResumableDownload(output).read(), "request_id") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize(
    "header", ["9" * 20, "9" * 5000, "Fri, 31 Dec 9999 23:59:59 GMT"]
)
def test_out_of_range_retry_after_fails_without_retry(header):
    sleep_calls = []
    session = ScriptedSession(
        {"": [make_http_response(503, Retry_After=header), make_http_response()]}
    )
    response = HttpTransport(Endpoints(), sleep=sleep_calls.append).call(
        session, "address"
    )
    assert (response["status"], response["not_before"], sleep_calls) == (503, None, [])
