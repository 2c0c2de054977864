"""Tests for the download cache: which periods count as covered and which blocks are refetched."""

import json
import random
import re
import uuid
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest

from tests.builders import (
    STATION_ID,
    attempt,
    checked,
    write_input_tables,
    request,
    collect_sorted_rows,
)
from tests.fake_service import ScriptedSession, make_http_response
from tideway import Client, Endpoints, HttpTransport, ReplayTransport
from tideway.operators.requests import split_ranges
from tideway.plans import downloads
from tideway.stores.cache import DownloadCache, PeriodIndex


class FakeService:
    """Serve scripted responses keyed by begin date and report the dates requested since the last check."""

    def __init__(self, log_dir: Path, **responses):
        script = {
            f"begin_date={date.removeprefix('on_')}": [response]
            for date, response in responses.items()
        }

        class RecordingSession(ScriptedSession):
            def __exit__(self, *_):
                (log_dir / uuid.uuid4().hex).write_text(
                    " ".join(url for url, _ in self.calls)
                )

        log_dir.mkdir()
        self.folder, self.seen = log_dir, set()
        self.transport = HttpTransport(
            Endpoints(), 1, new_session=lambda: RecordingSession(script)
        )

    def at(self, *datetime_parts: int, **overrides) -> HttpTransport:
        """Return a copy of the transport with its clock frozen at the given UTC time."""
        epoch_seconds = datetime(*datetime_parts, tzinfo=UTC).timestamp()
        return replace(self.transport, clock=lambda: epoch_seconds, **overrides)

    def new_calls(self) -> list[str]:
        new_files = set(self.folder.iterdir()) - self.seen
        self.seen |= new_files
        return sorted(
            date
            for file in new_files
            for date in re.findall(r"begin_date=(\d+)", file.read_text())
        )


def records(*entries: dict):
    return make_http_response(body=attempt(0, *entries)["body"])


def test_block_is_covered_when_cached_periods_span_its_full_range(spark, output):
    rng = random.Random(3)
    new_year = datetime(2020, 1, 1)

    def make_random_periods(count: int) -> list[tuple]:
        starts = (rng.randint(-25, 25) for _ in range(count))
        return [
            (rng.choice([None, "metric", "english"]), start, start + rng.randint(0, 6))
            for start in starts
        ]

    def make_blocks(periods: list[tuple]):
        def format_timestamp(minute: int) -> str:
            return f"{new_year + timedelta(minutes=minute):%Y%m%d %H:%M}"

        requests = (
            request(
                n,
                units=units,
                begin_date=format_timestamp(start),
                end_date=format_timestamp(end),
            )
            for n, (units, start, end) in enumerate(periods)
        )
        return split_ranges(checked(spark, *requests))

    def expand_to_half_minutes(units: str | None, start: int, end: int) -> set[tuple]:
        return {
            (units or "metric", half_minute)
            for half_minute in range(2 * start, 2 * end + 1)
        }

    index, fetched, requested = (
        PeriodIndex(output),
        make_random_periods(24),
        make_random_periods(300),
    )
    requested += [(None, -40, 40), ("english", -40, 40), ("english", -40, 0)]
    for batch in (fetched[:12], fetched[10:]):
        index.add(make_blocks(batch))
    covered_points = set().union(
        *(expand_to_half_minutes(*period) for period in fetched)
    )

    def find_gaps(units: str | None, start: int, end: int) -> list[tuple]:
        runs = groupby(
            range(start, end),
            lambda minute: (units or "metric", 2 * minute + 1) in covered_points,
        )
        gaps = [
            (run[0], run[-1] + 1)
            for run in (list(run) for is_covered, run in runs if not is_covered)
        ]
        gaps += [(start, end)] * (
            start == end
            and not expand_to_half_minutes(units, start, end) <= covered_points
        )
        return [
            tuple(new_year + timedelta(minutes=bound) for bound in gap) for gap in gaps
        ]

    expected = [
        (
            request_id,
            expand_to_half_minutes(*period) <= covered_points,
            find_gaps(*period),
        )
        for request_id, period in enumerate(requested)
    ]
    assert (
        collect_sorted_rows(
            index.flag_covered(make_blocks(requested)), "request_id", "covered", "gaps"
        )
        == expected
    )
    assert 30 < sum(
        covered for _, covered, _ in expected
    ) < 270 and index.read().count() < len(fetched)
    assert max(len(block_gaps) for *_, block_gaps in expected) > 2


@pytest.mark.parametrize("job", [downloads.reuse_downloads, downloads.cached_get_data])
def test_second_run_refetches_only_failed_block(spark, tmp_path, job):
    january = records({"t": "2015-01-15 00:00", "v": "1.5", "extra": "kept"})
    service = FakeService(
        tmp_path / "calls",
        on_20150101=january,
        on_20150201=records(),
        on_20150304=make_http_response(404),
    )
    data_dir = write_input_tables(
        spark, tmp_path, data_requests=[request(1), request(2, datum=None)]
    )
    cache_dir = tmp_path / "cache"

    def run_job(run_name: str) -> list[tuple]:
        series = job(
            spark,
            data_dir,
            str(tmp_path / run_name),
            service.transport,
            cache=str(cache_dir),
        )
        status = spark.read.parquet(str(tmp_path / run_name / "request_status"))
        assert collect_sorted_rows(status, "status", "n_failed", "n_records") == [
            ("invalid", 0, 0),
            ("partial", 1, 1),
        ]
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / run_name / "series")), "fields.extra"
        ) == [("kept",)]
        return collect_sorted_rows(series, "origin", "v")

    assert (run_job("first"), service.new_calls()) == (
        [("fetched", 1.5)],
        ["20150101", "20150201", "20150304"],
    )
    cached_files = set(cache_dir.rglob("*.parquet"))
    assert (run_job("second"), service.new_calls()) == ([("stored", 1.5)], ["20150304"])
    assert set(cache_dir.rglob("*.parquet")) == cached_files


def test_cached_records_take_precedence_over_fetched_and_track_source_request(
    spark, tmp_path
):
    later_submission = datetime(2024, 12, 1)
    boundary_time = "2015-02-10 00:00"
    out_of_block_time = "2015-02-15 00:00"
    requests = [
        request(5, begin_date="20150205", end_date="20150215"),
        request(
            4, begin_date="20150215", end_date="20150225", datum="mllw", time_zone="gmt"
        ),
        request(
            1, begin_date="20150110", end_date="20150220", submitted_at=later_submission
        ),
    ]
    responses = [
        attempt(
            0,
            {"t": boundary_time, "v": ""},
            {"t": out_of_block_time, "v": "5"},
            request_id=5,
        ),
        attempt(
            0,
            {"t": out_of_block_time, "v": "4"},
            {"t": "2015-02-21 00:00", "v": "4"},
            request_id=4,
        ),
        attempt(
            0,
            {"t": "2015-01-20 00:00", "v": "1"},
            {"t": boundary_time, "v": "1"},
            {"t": out_of_block_time, "v": "1"},
        ),
    ]
    data_dir = write_input_tables(
        spark, tmp_path, data_requests=requests, series_responses=responses
    )
    series = downloads.reuse_downloads(spark, data_dir)
    assert collect_sorted_rows(
        series.filter("request_id = 1"), "t", "origin", "source_request_id", "v"
    ) == [
        (datetime(2015, 1, 20), "fetched", 1, 1.0),
        (datetime(2015, 2, 10), "stored", 5, None),
        (datetime(2015, 2, 15), "stored", 4, 4.0),
    ]


def test_client_caches_monthly_means_and_crash_does_not_mark_period_covered(
    spark, tmp_path, monkeypatch
):
    service = FakeService(
        tmp_path / "calls",
        on_20150110=records({"year": "2015", "month": "1", "v": "0.5"}),
    )
    client = Client(spark, service.transport, cache=str(tmp_path / "cache"))

    def fetch_monthly_means() -> list[tuple]:
        download = client.get_data(
            STATION_ID, "20150110", "20150131", "monthly_mean", datum="MSL"
        )
        return collect_sorted_rows(download.wide_series, "t", "v")

    def simulate_crash(*_) -> None:
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(PeriodIndex, "add", simulate_crash)
        fetch_monthly_means()
    assert (
        fetch_monthly_means() == fetch_monthly_means() == [(datetime(2015, 1, 1), 0.5)]
    )
    assert service.new_calls() == ["20150110"] * 2


def test_interrupted_run_persists_completed_waves(spark, tmp_path, output, monkeypatch):
    january, february = (
        records({"t": f"2015-{month}-15 00:00", "v": month}) for month in ("01", "02")
    )
    service = FakeService(tmp_path / "calls", on_20150101=january, on_20150201=february)
    transport = service.at(2020, 1, 1, calls_per_wave=1)
    original_keep = DownloadCache._keep
    blocks = split_ranges(checked(spark, request(end_date="20150301")))

    def crash_on_second_wave(cache, *args) -> None:
        if cache.records.is_stored():
            raise RuntimeError("made-up crash")
        original_keep(cache, *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(DownloadCache, "_keep", crash_on_second_wave)
        DownloadCache(output).load(blocks, transport)
    assert service.new_calls() == ["20150101", "20150201"]
    _, result = DownloadCache(output).fetch_records(blocks, transport)
    assert collect_sorted_rows(result, "fields.v", "origin") == [
        ("01", "stored"),
        ("02", "fetched"),
    ]
    assert service.new_calls() == ["20150201"]


def test_retry_after_applies_across_runs_and_requests_and_is_reported(
    spark, tmp_path, output
):
    service = FakeService(
        tmp_path / "calls", on_20150101=make_http_response(429, Retry_After="86400")
    )

    def run_request(request_id: int, *datetime_parts: int) -> list[tuple]:
        blocks = split_ranges(
            checked(spark, request(request_id, end_date="20150102", datum="mllw"))
        )
        responses, _ = DownloadCache(output).load(blocks, service.at(*datetime_parts))
        return collect_sorted_rows(responses, "request_id", "status", "reason")

    assert (run_request(1, 2020, 1, 1), service.new_calls()) == (
        [(1, 429, "scripted")],
        ["20150101"],
    )
    assert (run_request(2, 2020, 1, 1, 12), service.new_calls()) == (
        [(2, None, "put off until 2020-01-02 00:00:00")],
        [],
    )
    assert (run_request(3, 2020, 1, 3), service.new_calls()) == (
        [(3, 429, "scripted")],
        ["20150101"],
    )

    data_dir = write_input_tables(
        spark, tmp_path, data_requests=[request(4, end_date="20150102"), request(5)]
    )
    pending = downloads.pending_calls(spark, data_dir, output.folder, calls_per_wave=2)
    assert collect_sorted_rows(
        pending, "request_id", "block_no", "wave", "not_before"
    ) == [
        (4, 0, None, datetime(2020, 1, 4)),
        (5, 0, 0, None),
        (5, 1, 0, None),
        (5, 2, 1, None),
    ]


def test_caches_only_finalized_days_and_periods_span_year_boundary(
    spark, tmp_path, output
):
    timestamps = (
        "2014-12-31 23:54",
        "2015-01-01 00:00",
        "2015-01-08 23:59",
        "2015-01-09 00:00",
    )
    response_records = [
        *({"t": t} for t in timestamps),
        {"year": "2014", "month": "12"},
        {"year": "2015", "month": "1"},
    ]
    body = json.dumps({"data": response_records, "predictions": response_records})
    service = FakeService(
        tmp_path / "calls",
        on_20141201=make_http_response(body=body),
        on_20150101=make_http_response(body=body),
        on_2=records(),
    )
    period = {"begin_date": "20141201", "end_date": "20150120"}
    requests = [
        *(
            request(n, product=product, **period)
            for n, product in enumerate(["water_level", "monthly_mean", "predictions"])
        ),
        request(3, begin_date="20100301", end_date="20100302"),
        request(4, begin_date="20150301", end_date="20150302"),
    ]
    cache = DownloadCache(output, settle_days=1)
    blocks = split_ranges(checked(spark, *requests))
    cache.load(blocks, service.at(2015, 1, 10, 12))
    assert collect_sorted_rows(
        cache.contents(), "product", "first_t", "last_t", "n_records"
    ) == [
        ("monthly_mean", datetime(2014, 12, 1), datetime(2014, 12, 31, 23, 59), 2),
        ("predictions", datetime(2014, 12, 1), datetime(2015, 1, 20), 4),
        ("water_level", datetime(2010, 3, 1), datetime(2010, 3, 2), 0),
        ("water_level", datetime(2014, 12, 1), datetime(2015, 1, 8, 23, 59), 3),
    ]
    assert cache.records.read().count() == 9
    uncovered_blocks = cache.plan(blocks).filter("NOT covered")
    assert collect_sorted_rows(uncovered_blocks, "request_id", "block_no") == [
        (0, 1),
        (1, 0),
        (1, 1),
        (4, 0),
    ]


def test_partial_cache_hit_fetches_only_gap_and_returns_cached_records_on_failure(
    spark, tmp_path
):
    def make_daily_response(v: str, *days: int):
        return records(*({"t": f"2015-01-{day:02d} 00:00", "v": v} for day in days))

    responses = {
        "on_20150101": make_daily_response("1", 1, 5, 10),
        "on_20150110": make_daily_response("2", 5, 10, 15),
        "on_20150120": make_http_response(404),
    }
    service = FakeService(tmp_path / "calls", **responses)
    client = Client(
        spark, service.transport, strict=False, cache=str(tmp_path / "cache")
    )
    expected = [
        (datetime(2015, 1, day), v) for day, v in ((1, 1), (5, 1), (10, 1), (15, 2))
    ]

    def fetch_until(end_date: str):
        return client.get_data(
            STATION_ID, "20150101", end_date, "water_level", datum="MLLW"
        )

    fetch_until("20150110")
    assert (
        collect_sorted_rows(fetch_until("20150120").wide_series, "t", "v") == expected
    )
    assert service.new_calls() == ["20150101", "20150110"]
    failed_download = fetch_until("20150130")
    assert collect_sorted_rows(
        failed_download.wide_series, "t", "v"
    ) == expected and service.new_calls() == ["20150120"]
    assert collect_sorted_rows(
        failed_download.answers, "block_begin", "block_end", "outcome", "n_records"
    ) == [(datetime(2015, 1, 20), datetime(2015, 1, 30), "http_error", 4)]


def test_lowest_request_id_within_run_takes_precedence_across_waves(
    spark, tmp_path, output
):
    responses = [
        attempt(0, {"t": "2015-01-15 00:00"}, request_id=request_id)
        for request_id in range(4)
    ]
    transport = ReplayTransport(
        spark,
        write_input_tables(spark, tmp_path, series_responses=responses),
        calls_per_wave=1,
    )
    cache = DownloadCache(output)
    for begin_dates in ({3: "20150102", 2: "20150103"}, {1: "20150101"}):
        requests = (
            request(request_id, begin_date=begin_date, end_date="20150120")
            for request_id, begin_date in begin_dates.items()
        )
        cache.load(split_ranges(checked(spark, *requests)), transport)
    assert collect_sorted_rows(cache.records.read(), "request_id") == [(2,)]
