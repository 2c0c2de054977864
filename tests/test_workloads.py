"""Shuffle volume and per-task row counts of the jobs."""

import random
import re
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import (
    STATION_ID,
    at,
    attempt,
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
from tideway.functions.times import epoch_minutes
from tideway.jobs import discover_jobs
from tideway.operators import predictions
from tideway.operators.requests import split_ranges
from tideway.operators.series import deduplicate_readings, daily_mean
from tideway.operators.serving import LevelRequestHandler
from tideway.operators.tides import with_turns
from tideway.patterns import sizing
from tideway.sources.output import Output
from tideway.sources.tables import read_table
from tideway.sources.transport import ReplayTransport
from tideway.stores.cache import DownloadCache
from tideway.stores.readings import ReadingArchive
from tideway.streaming.monitors import HourlySummary


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)


def levels(spark, n_rows: int, first_id: int = 0, v: float = 1.0) -> DataFrame:
    """Build synthetic half-hourly water levels, two days per station."""
    levels_df = spark.range(n_rows).selectExpr(
        f"id + {first_id} AS reading_id",
        "string(id DIV 96) AS station_id",
        "timestamp_ntz'2024-03-10' + INTERVAL 30 MINUTES * (id % 96) AS t",
        *(
            "'water_level' AS product",
            "'MLLW' AS datum",
            "'metric' AS units",
            f"double({v}) AS v",
        ),
    )
    return levels_df.unionByName(
        make_df(spark, "readings", []), allowMissingColumns=True
    )


def count_shuffle_write_rows(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Long-running sessions evict skipped stages first. They wrote no shuffle records, so they are safe to ignore.
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.usefixtures("salted_joins", "small_tasks")
def test_hourly_summary_shuffles_new_and_stored_readings_once(spark, output):
    summary = HourlySummary(output)
    summary.load(levels(spark, 4800, first_id=10_000))
    assert (
        count_shuffle_write_rows(
            spark, lambda: summary.load(levels(spark, 4800, v=2.0))
        )
        < 1.1 * 9600
    )
    assert collect_sorted_rows(
        summary.read().groupBy("n_readings", "mean_v").count()
    ) == [(2, 2.0, 2400)]


@pytest.mark.usefixtures("salted_joins", "small_tasks")
def test_archive_shuffles_new_and_stored_readings_once(spark, output):
    archive = ReadingArchive(output)
    archive.load(levels(spark, 4800, first_id=10_000))
    assert (
        count_shuffle_write_rows(
            spark, lambda: archive.load(levels(spark, 4800, v=2.0))
        )
        < 1.1 * 9600
    )
    assert collect_sorted_rows(archive.read(), "reading_id", "v") == [
        (reading_id, 2.0) for reading_id in range(4800)
    ]


@pytest.fixture
def levels_dir(spark, tmp_path, small_tasks) -> str:
    """Write input tables with enough readings for 24 small tasks; a fifth of the readings are redeliveries."""
    readings_df = levels(spark, 9600).union(levels(spark, 2400, first_id=10_000, v=2.0))
    return write_input_tables(
        spark, tmp_path, readings=[row.asDict() for row in readings_df.collect()]
    )


def assert_coalesced_after_scan(df: DataFrame) -> None:
    """Assert that scanned readings are hash-partitioned into 24 partitions before any sort or aggregation."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[: re.search(r"FileScan parquet \[reading_id", plan).start()]
    scan_stage = above_scan.rpartition("Exchange")[2]
    assert re.match(r" hashpartitioning\(.*, 24\)", scan_stage) and not re.search(
        "Aggregate|Sort", scan_stage
    )


def test_tide_tables_find_all_turning_points_without_evaluating_full_curve(
    spark, monkeypatch
):
    # Synthetic tides spanning several chunks, from flat to steep, with ripples and double high waters.
    rng = random.Random(3)
    evaluated_counts = []
    request_years = []
    for request_id in range(40):
        amplitude, ripple = rng.choice([0.01, 0.3, 1.0, 3.0]), rng.choice(
            [0.0, 0.02, 0.1]
        )
        harmonics = [
            (amplitude, 0.00843),
            (amplitude * rng.random(), 0.00437),
            (amplitude * rng.random() / 2, 0.01686),
        ]
        terms = [
            (*harmonic, rng.uniform(0, 6))
            for harmonic in [*harmonics, (amplitude * ripple, 0.06)]
        ]
        request_years.append(
            {
                "request_id": request_id,
                "begin_ts": at(0),
                "end_ts": at(6 * (4094 + request_id)),
                "terms": terms,
            }
        )
    schema = """request_id bigint, begin_ts timestamp_ntz, end_ts timestamp_ntz, units string, reason string,
        terms array<struct<amplitude double, speed double, phase double>>"""
    constant_columns = {
        "tide_year": F.lit(2024),
        "mean_level": F.lit(0.0005),
        "step": F.lit(6),
    }
    bounds = {
        "first_minute": epoch_minutes("begin_ts"),
        "last_minute": epoch_minutes("end_ts"),
    }
    request_years = make_df(spark, schema, request_years).withColumns(
        constant_columns | bounds
    )

    def spy_with_turns(df, *args):
        evaluated_counts.append(df.count())
        return with_turns(df, *args)

    monkeypatch.setattr(predictions, "with_turns", spy_with_turns)
    curve_df = predictions.predict_tides(request_years).withColumn("v", F.round("v", 3))
    expected = collect_sorted_rows(
        with_turns(curve_df, ["request_id"]).dropna(), "request_id", "t", "v", "turn"
    )
    assert (
        len(expected) > 2000
        and collect_sorted_rows(predictions.tide_tables(request_years)) == expected
    )
    assert 0 < sum(evaluated_counts) < 0.6 * curve_df.count()


def test_serving_levels_converts_time_zone_once(spark):
    documents_df = documents(
        spark,
        metadata(
            datums=datums(MLLW=0), timezone="EST", timezonecorr=-5, observedst=True
        ),
    )
    zones_df = make_df(
        spark, "zone_names", [{"zone_code": "EST", "iana_name": "America/New_York"}]
    )
    requests_df = checked(
        spark, request(begin_date="20240310", end_date="20240311", time_zone="lst_ldt")
    )
    readings_df = make_df(
        spark, "readings", [reading(minute, 1.0) for minute in (0, 300, 301, 420, 9000)]
    )
    result_df = LevelRequestHandler(requests_df, documents_df, zones_df).answers(
        readings_df
    )
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("convert_timezone(")
        == 1
    )
    assert collect_sorted_rows(result_df, "t_gmt", "t") == [
        (at(300), at(0)),
        (at(420), at(180)),
    ]


@pytest.mark.usefixtures("small_tasks")
def test_cache_shuffles_each_record_once_and_splits_large_year_across_tasks(
    spark, output, tmp_path
):
    records = (
        {"t": f"{at(6 * step):%Y-%m-%d %H:%M}", "v": "1"} for step in range(4000)
    )
    transport = ReplayTransport(
        spark,
        write_input_tables(spark, tmp_path, series_responses=[attempt(0, *records)]),
    )
    blocks_df = split_ranges(
        checked(spark, request(begin_date="20240310", end_date="20240331"))
    )
    cache = DownloadCache(output)
    assert (
        count_shuffle_write_rows(spark, lambda: cache.load(blocks_df, transport))
        < 1.1 * 4000
    )
    assert (
        cache.records.read().count() == 4000
        and len(cache.records.read().inputFiles()) == 8
    )
    assert cache.pending(blocks_df, 10).isEmpty()


def test_serve_requests_writes_results_once(spark, tmp_path, monkeypatch):
    data_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request(begin_date="20240310", end_date="20240311")],
        readings=[reading(0, 1.0)],
        metadata_responses=[metadata(datums=datums(MLLW=0))],
    )
    result_tables, original_write = [], Output.write

    def spy_write(output, name, table, *partition_by):
        result_tables.extend(
            [name] if {"request_id", "v"} <= set(table.columns) else []
        )
        return original_write(output, name, table, *partition_by)

    monkeypatch.setattr(Output, "write", spy_write)
    result_df = discover_jobs()["serve_requests"](spark, data_dir)
    assert collect_sorted_rows(result_df, "station_id", "product", "t", "v") == [
        (STATION_ID, "water_level", at(0), 1.0)
    ]
    assert result_tables == ["answers"]


@pytest.mark.usefixtures("salted_joins")
def test_archive_read_shuffles_only_revised_rows(spark, output):
    archive, actual = ReadingArchive(output), []
    archive.load(levels(spark, 4800, first_id=10_000))
    archive.load(levels(spark, 100, v=2.0))
    assert (
        count_shuffle_write_rows(
            spark, lambda: actual.extend(collect_sorted_rows(archive.read(), "v"))
        )
        < 1000
    )
    assert actual == [(1.0,)] * 4700 + [(2.0,)] * 100


@pytest.fixture
def ragged_dir(spark, tmp_path) -> str:
    """Write synthetic series spanning many time slices, with gaps, nulls, exact duplicates and redeliveries."""
    rng, rows = random.Random(5), []
    for station, step in enumerate((60, 360, 7 * 1440, 30 * 1440)):
        for index in rng.choices(range(500), k=900):
            v = rng.choice([None, *map(float, range(9))])
            rows.append(
                reading(index * step, v, station_id=str(station))
                | {"reading_id": len(rows)}
            )
    return write_input_tables(spark, tmp_path, readings=rows[::-1] + rows[::7])


def get_blocking_operators(df: DataFrame) -> list[str]:
    """Return the physical operators that shuffle rows or buffer a whole partition, from the scan upwards."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\b(Exchange|Sort|\w*Aggregate)\b", plan)[::-1]


def test_deduplication_uses_one_shuffle_and_sort_and_matches_aggregation(
    spark, ragged_dir
):
    readings_df = read_table(spark, ragged_dir, "readings")
    deduplicated_df = deduplicate_readings(readings_df)
    aggregated_df = deduplicate_readings(readings_df, n_rows=F.count("*")).drop(
        "n_rows"
    )
    assert get_blocking_operators(deduplicated_df) == ["Exchange", "Sort"]
    assert deduplicated_df.dtypes == aggregated_df.dtypes and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(aggregated_df)
