"""Partition pruning during loads, merging of loads, and jobs that read the stores."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    START_TIME,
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
from tideway import Output, StoreMismatchError
from tideway.jobs import discover_jobs
from tideway.operators.answers import classify_answers
from tideway.operators.records import extract_records
from tideway.plans.inputs import STORES_SETTING
from tideway.sources import keyed_table
from tideway.sources.files import touch
from tideway.sources.keyed_table import KeyedTable
from tideway.stores.downloads import SeriesArchive
from tideway.stores.readings import ReadingArchive, VerifiedLevels
from tideway.stores.stations import DocumentStore, HistoryStore
from tideway.streaming.ingest import IngestedSeries
from tideway.streaming.monitors import (
    FloodAlerts,
    HourlySummary,
    LatestConditions,
    SurgeResiduals,
)

SCHEMA = "key string, value int"


@pytest.fixture
def partitions_read(monkeypatch) -> set[str]:
    """Track the buckets whose files appear in any keyed table's query plan, as ``parent/bucket`` paths."""
    bucket_paths = set()
    original_revisions = KeyedTable._revisions

    def spy_revisions(table, selection):
        df = original_revisions(table, selection)
        bucket_paths.update(
            "/".join(Path(file).parts[-4:-2]) for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(KeyedTable, "_revisions", spy_revisions)
    return bucket_paths


def levels_in(spark, *years: int):
    return make_df(
        spark,
        "readings",
        [reading(0, 3.0, t=START_TIME.replace(year=year)) for year in years],
    )


def answers_in(spark, *years: int):
    return make_df(
        spark,
        "series_responses",
        [attempt(0, *({"t": f"{year}-03-10 00:00"} for year in years))],
    )


def records_in(spark, *years: int):
    requests_df = checked(spark, request(1), request(2, time_zone="lst"))
    return extract_records(
        classify_answers(
            answers_in(spark, *years).drop("request_id").crossJoin(requests_df)
        )
    )


def flood_alerts(output):
    return FloodAlerts(
        output,
        documents(
            output.spark, metadata(datums=datums(MLLW=0), floodlevels={"nos_minor": 1})
        ),
    )


def ingested_series(output):
    return IngestedSeries(output, checked(output.spark, request()))


@pytest.mark.parametrize(
    ("store", "batch"),
    [
        *(
            (factory, levels_in)
            for factory in (
                ReadingArchive,
                VerifiedLevels,
                HourlySummary,
                SurgeResiduals,
                flood_alerts,
            )
        ),
        (ingested_series, answers_in),
        (SeriesArchive, records_in),
    ],
)
def test_loading_new_and_late_rows_reads_only_their_year_partitions(
    spark, output, partitions_read, store, batch
):
    store = store(output)
    store.load(batch(spark, 1996, 2005, 2015, 2024))
    store.load(batch(spark, 1996, 2024))
    assert partitions_read == {"year=1996/bucket=1", "year=2024/bucket=1"}


@pytest.mark.parametrize(
    ("store", "table", "row"),
    [
        (
            LatestConditions,
            "readings",
            lambda station: reading(0, 1.0, station_id=station),
        ),
        (DocumentStore, "metadata_responses", metadata),
        (HistoryStore, "metadata_responses", metadata),
    ],
)
def test_single_station_update_reads_only_its_bucket(
    spark, output, partitions_read, monkeypatch, store, table, row
):
    store = store(output)
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "BUCKET_BYTES", 1000)
        store.load(make_df(spark, table, [row(str(station)) for station in range(40)]))
    table_paths = [
        path for path in Path(output.folder).iterdir() if list(path.glob("bucket=*"))
    ]
    assert all(len(list(path.glob("bucket=*"))) > 4 for path in table_paths)
    partitions_read.clear()
    store.load(make_df(spark, table, [row("7")]))
    assert sorted(bucket.split("/")[0] for bucket in partitions_read) == sorted(
        path.name for path in table_paths
    )
    assert store.read().count() == 40


@pytest.mark.usefixtures("salted_joins")
def test_recomputes_only_affected_keys_regardless_of_key_count(spark, output):
    table = KeyedTable(spark, output.path("table"), SCHEMA, ["key"])
    recomputed_keys = []
    table.insert(spark.range(500).selectExpr("string(id) AS key", "0 AS value"))

    def increment(stored_df):
        recomputed_keys.extend(collect_sorted_rows(stored_df, "key"))
        return stored_df.selectExpr("key", "value + 1 AS value")

    table.recompute(make_df(spark, SCHEMA, [{"key": "0"}, {"key": "99"}]), increment)
    assert (
        recomputed_keys
        == collect_sorted_rows(table.read().filter("value = 1"), "key")
        == [("0",), ("99",)]
    )


def crash_before_merge_commit(session, path: str) -> None:
    if not path.endswith("_0"):
        raise RuntimeError("made-up crash")
    touch(session, path)


def make_station_readings(spark, start: int, end: int):
    """Build poorly compressible readings for a high-volume year, plus one reading for a low-volume year."""
    high_volume_df = spark.range(start, end).selectExpr(
        "string(id) key", "timestamp_ntz'2024-01-01' t", "sha(string(id)) v"
    )
    return high_volume_df.union(
        spark.sql("SELECT '0', timestamp_ntz'1999-01-01', 'quiet'")
    )


@pytest.fixture
def yearly(spark, output, monkeypatch) -> KeyedTable:
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 40_000)
    return KeyedTable(
        spark,
        output.path("table"),
        "key string, t timestamp_ntz, v string",
        ["key", "t"],
        time="t",
    )


def test_single_key_upsert_reads_bounded_rows_as_table_grows_100x(
    spark, yearly, partitions_read
):
    rows_read, size = [], 0
    for target_size in (300, 3000, 30_000):
        yearly.insert(make_station_readings(spark, size, size := target_size))
        partitions_read.clear()
        yearly.upsert(
            spark.sql(
                f"SELECT '7' AS key, timestamp_ntz'2024-01-01' AS t, 'at {size}' AS v"
            )
        )
        (bucket,) = partitions_read
        rows_read.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(yearly.path, bucket).rglob("*.parquet")
            )
        )
    assert max(rows_read) < 1000
    min_buckets, max_buckets = sorted(map(len, yearly.loads.buckets().values()))
    assert min_buckets == 1 and max_buckets >= 64
    assert yearly.read().count() == 30_001 and collect_sorted_rows(
        yearly.read().filter("key = '7'"), "v"
    ) == [("at 30000",)]


@pytest.mark.parametrize(
    "name", ["run[1]", "a{b,c}", "what? *all* 100%", "back\\slash", "at 10:00"]
)
def test_supports_special_characters_in_directory_names(spark, tmp_path, name):
    output = Output(spark, tmp_path / name)
    df = make_df(spark, SCHEMA, [{"key": name, "value": 1}, {"value": 2}])
    for glob_match in ("run1", "ab"):
        (tmp_path / glob_match / "table").mkdir(parents=True)
    table = KeyedTable(
        spark, output.path("table"), SCHEMA, ["key"], partition_by=["key"]
    )
    table.insert(df)
    table.insert(df.selectExpr("key", "9 AS value"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(output.write("plain", df))
        == [(None, 2), (name, 1)]
    )


def test_rejects_store_with_mismatched_schema(spark, output):
    SeriesArchive(output).load(records_in(spark, 2015))
    with pytest.raises(StoreMismatchError, match="request_id.*not.*reading_id"):
        ReadingArchive(output).read()
    with pytest.raises(StoreMismatchError):
        ReadingArchive(output).load(levels_in(spark, 2015))
    assert SeriesArchive(output).read().count() == 1


def test_stored_series_jobs_include_downloaded_records(spark, tmp_path, output):
    response = attempt(
        0, {"t": "2024-03-10 00:00", "v": "7"}, {"t": "2024-03-10 00:06", "v": "8"}
    )
    data_dir = write_input_tables(
        spark,
        tmp_path,
        data_requests=[request(begin_date="20240310", end_date="20240311")],
        series_responses=[response],
        readings=[reading(0, 1.0)],
        metadata_responses=[metadata(datums=datums(MLLW=0))],
    )
    jobs = discover_jobs()
    session = spark.newSession()
    jobs["archive_series"](spark, data_dir, output.folder)
    session.conf.set(STORES_SETTING, output.folder)
    assert collect_sorted_rows(
        jobs["select_series"](session, data_dir).filter("reading_id > 0"), "v"
    ) == [(1.0,), (8.0,)]
    assert collect_sorted_rows(jobs["serve_from_archive"](session, data_dir), "v") == [
        (1.0,),
        (8.0,),
    ]
