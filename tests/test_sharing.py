"""API call deduplication within a run: leader block selection and the results served to followers."""

import random
from datetime import datetime, timedelta

import pytest

from tests.builders import checked, write_input_tables, request, collect_sorted_rows
from tests.fake_service import make_http_response
from tests.test_cache import FakeService, records
from tideway.operators.requests import split_ranges
from tideway.operators.sharing import with_leaders
from tideway.plans import downloads


@pytest.mark.usefixtures("salted_joins", "many_partitions")
def test_leader_is_covering_block_with_latest_end(spark):
    rng, periods = random.Random(7), []
    for _ in range(300):
        begin = rng.choice([40, rng.randint(0, 120), rng.randint(0, 120)])
        periods.append(
            (rng.choice([None, "metric", "english"]), begin, begin + rng.randint(0, 20))
        )

    def format_date(day: int) -> str:
        return f"{datetime(1969, 11, 1) + timedelta(days=day):%Y%m%d}"

    def find_leader(units: str | None, begin: int, end: int) -> int:
        covering_blocks = (
            (-other_end, other_begin, request_id)
            for request_id, (other_units, other_begin, other_end) in enumerate(periods)
            if (other_units or "metric") == (units or "metric")
            and other_begin <= begin
            and end <= other_end
        )
        return min(covering_blocks)[-1]

    requests = (
        request(n, units=u, begin_date=format_date(a), end_date=format_date(b))
        for n, (u, a, b) in enumerate(periods)
    )
    result_df = with_leaders(split_ranges(checked(spark, *requests)))
    expected = [
        (n, period[0], find_leader(*period), find_leader(*period) == n)
        for n, period in enumerate(periods)
    ]
    assert (
        collect_sorted_rows(
            result_df, "request_id", "units", "leader_request_id", "is_leader"
        )
        == expected
    )
    assert all(expected[leader_id][-1] for _, _, leader_id, _ in expected)


def test_requests_within_one_block_share_one_call_and_get_their_own_periods(
    spark, tmp_path
):
    january_response = records(
        {"t": "2015-01-05 00:00", "v": "1"}, {"t": "2015-01-15 00:00", "v": "2"}
    )
    service = FakeService(tmp_path / "calls", on_20150101=january_response)
    requests = [
        request(request_id, end_date="20150131", datum="mllw")
        for request_id in range(1, 31)
    ]
    requests.append(request(0, begin_date="20150110", end_date="20150120"))
    data_dir = write_input_tables(spark, tmp_path, data_requests=requests)
    cache_dir = str(tmp_path / "cache")
    series_df = downloads.shared_downloads(
        spark, data_dir, str(tmp_path / "run"), service.transport, cache_dir
    )
    follower_rows = [
        (request_id, "stored", 1, v) for request_id in range(2, 31) for v in (1, 2)
    ]
    expected = [
        (0, "stored", 1, 2),
        (1, "fetched", 1, 1),
        (1, "fetched", 1, 2),
        *follower_rows,
    ]
    assert (
        collect_sorted_rows(series_df, "request_id", "origin", "source_request_id", "v")
        == expected
    )
    assert service.new_calls() == ["20150101"]
    status_df = spark.read.parquet(str(tmp_path / "run" / "request_status"))
    assert (
        collect_sorted_rows(status_df, "status", "n_records")
        == [("ok", 1)] + [("ok", 2)] * 30
    )
    assert downloads.shared_calls(spark, data_dir, cache_dir).isEmpty()


def test_follower_is_fetched_directly_when_leader_call_fails(spark, tmp_path):
    follower_response = records({"t": "2015-01-15 00:00", "v": "2"})
    service = FakeService(
        tmp_path / "calls",
        on_20150101=make_http_response(404),
        on_20150110=follower_response,
    )
    requests = [
        request(1, end_date="20150131"),
        request(2, begin_date="20150110", end_date="20150120"),
    ]
    data_dir = write_input_tables(spark, tmp_path, data_requests=requests)
    series_df = downloads.shared_downloads(
        spark, data_dir, str(tmp_path / "run"), service.transport
    )
    assert collect_sorted_rows(series_df, "request_id", "origin", "v") == [
        (2, "fetched", 2)
    ]
    assert service.new_calls() == ["20150101", "20150110"]
    status_df = spark.read.parquet(str(tmp_path / "run" / "request_status"))
    assert collect_sorted_rows(status_df, "request_id", "status") == [
        (1, "failed"),
        (2, "ok"),
    ]
