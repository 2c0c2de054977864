"""Stores produce the same result regardless of batching and after recovery from a mid-stream crash."""

import os
import random
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    STATION_ID,
    attempt,
    write_input_tables,
    datums,
    make_df,
    metadata,
    reading,
    request,
    collect_sorted_rows,
)
from tideway import Output, StoreMismatchError
from tideway.operators.records import number_field
from tideway.plans.inputs import Inputs
from tideway.sources.tables import get_table_path
from tideway.stores.readings import ReadingArchive, VerifiedLevels
from tideway.streaming.feeds import backfill, start_file_stream
from tideway.streaming.monitors import (
    FloodAlerts,
    HourlySummary,
    LatestConditions,
    SurgeResiduals,
)

STORES = {
    "stream_archive_readings": lambda output, _: ReadingArchive(output),
    "stream_hourly_summary": lambda output, _: HourlySummary(output),
    "stream_latest_conditions": lambda output, _: LatestConditions(output),
    "stream_flood_alerts": lambda output, inputs: FloodAlerts(output, inputs.documents),
    "stream_surge_residuals": lambda output, _: SurgeResiduals(output),
    "upsert_verified_readings": lambda output, _: VerifiedLevels(output),
}


@pytest.fixture(scope="module")
def contested_dir(spark, tmp_path_factory) -> str:
    """Write input tables with many conflicting readings at a few timestamps years apart, and overlapping responses."""
    rng = random.Random(6)
    readings = [
        reading(
            rng.choice([0, -5_000_000]) + 6 * rng.randrange(-12, 12),
            rng.choice([None, 0.1, 0.7, 1.3, 2.9]),
            station_id=rng.choice([STATION_ID, "other"]),
            product=rng.choice(["water_level", "predictions"]),
            datum=rng.choice(["MLLW", "mllw", None]),
            q=rng.choice([None, "p", "p", "v"]),
        )
        for _ in range(900)
    ]
    timestamps = [
        "2015-01-15 00:00",
        "2015-02-01 00:00",
        "2015-03-04 00:00",
        "2015-03-05 00:00",
        "never",
    ]
    responses = [
        attempt(
            block,
            *({"t": rng.choice(timestamps), "v": str(n)} for n in range(2)),
            attempt=attempt_no,
            status=status,
        )
        for block in range(4)
        for attempt_no, status in enumerate([503, 200, 404, 200, 200], start=1)
    ]
    station_metadata = metadata(
        datums=datums(MLLW=1.0), floodlevels={"nos_minor": 2.3, "nos_major": 3.9}
    )
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("contested"),
        readings=rng.sample(readings + readings[:100], 1000),
        series_responses=rng.sample(responses + responses[:5], 25),
        data_requests=[request()],
        metadata_responses=[station_metadata],
    )


def stream_with_crash(
    data_dir: str, table: str, load_batch, output, landing_dir
) -> None:
    """Stream a table in three batches, crashing after the second is written but before it is committed, then restart."""
    source_table = pq.read_table(get_table_path(data_dir, table))
    stored_row_counts = []
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            landing_dir / f"{part}.parquet",
        )

    def load_and_crash_once(batch_df) -> None:
        load_batch(batch_df)
        stored_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in landing_dir.parent.glob("output/**/*.parquet")
            )
        )
        if len(stored_row_counts) == 2:
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_file_stream(
            str(landing_dir), table, load_and_crash_once, output, bytes_per_batch=1
        ).awaitTermination()
    start_file_stream(
        str(landing_dir), table, load_and_crash_once, output, bytes_per_batch=1
    ).awaitTermination()
    _, before_crash, after_replay, _ = stored_row_counts
    assert after_replay == before_crash


def test_running_stream_processes_new_files(spark, output, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store = LatestConditions(output)
    make_df(spark, "readings", [reading(0, 1.0)]).write.parquet(landing_dir)
    query = start_file_stream(
        landing_dir, "readings", store.load, output, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(), "v", "trend") == [(1.0, None)]
        make_df(spark, "readings", [reading(6, 0.5)]).write.parquet(
            landing_dir, mode="append"
        )
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(), "v", "trend") == [(0.5, "falling")]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("files", "bytes_per_batch", "batches"),
    [(1, 1 << 30, 2), (6, 1 << 30, 2), (3, 1, 6)],
)
def test_backfill_streams_table_in_place_exactly_once_in_bounded_batches(
    spark, small_data_dir, output, tmp_path, files, bytes_per_batch, batches
):
    readings_df = Inputs(spark, small_data_dir).readings
    batch_sizes = []
    readings_df.repartition(files).write.parquet(
        get_table_path(str(tmp_path), "readings")
    )
    for _ in range(2):
        backfill(
            str(tmp_path),
            "readings",
            lambda batch_df: batch_sizes.append(batch_df.count()),
            output,
            bytes_per_batch,
            2,
        )
    assert (len(batch_sizes), sum(batch_sizes)) == (
        batches,
        readings_df.count(),
    ) and min(batch_sizes) > 0
    assert not list((tmp_path / "output").rglob("*.parquet"))


def test_single_pass_keeps_each_file_in_one_batch_with_glob_characters_in_paths(
    spark, small_data_dir, tmp_path
):
    readings_df = Inputs(spark, small_data_dir).readings.filter(
        "product IN ('wind', 'water_level')"
    )
    batch_counts = []
    data_dir = str(tmp_path / "data{1}")
    output = Output(spark, tmp_path / "run[1]")
    readings_df.coalesce(1).write.partitionBy("product").parquet(
        get_table_path(data_dir, "readings")
    )

    def record_counts(batch_df) -> None:
        batch_counts.append(collect_sorted_rows(batch_df.groupBy("product").count()))

    backfill(data_dir, "readings", record_counts, output, bytes_per_batch=1)
    start_file_stream(
        get_table_path(data_dir, "readings"), "readings", record_counts, output
    ).awaitTermination()
    water_level_count, wind_count = collect_sorted_rows(
        readings_df.groupBy("product").count()
    )
    assert sorted(batch_counts) == [
        [water_level_count],
        [water_level_count, wind_count],
        [wind_count],
    ]
    with pytest.raises(StoreMismatchError, match="1 pass"):
        backfill(data_dir, "readings", record_counts, output, passes=2)
