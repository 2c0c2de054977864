"""Test the distributed processing patterns and the query plans that use them."""

import random
import re
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import checked, make_df, reading, request, collect_sorted_rows
from tests.compare import count_shuffled_rows
from tideway.jobs import discover_jobs
from tideway.operators import answers
from tideway.operators.series import select_series
from tideway.patterns import bloom
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import (
    find_runs,
    with_range_slices,
    with_preceding_aggregate,
)
from tideway.patterns.staging import get_shared_dir
from tideway.plans.inputs import Inputs
from tideway.sources.files import releasing_temporary_folders
from tideway.sources.keyed_table import KeyedTable
from tideway.sources.output import stage
from tideway.sources.tables import read_table
from tideway.stores.readings import ReadingArchive


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_facts(spark) -> DataFrame:
    return spark.range(30_000).select(
        "id", F.when(F.col("id") >= 10_000, F.col("id")).otherwise(0).alias("key")
    )


def make_even_key_lookup(spark) -> Lookup:
    return Lookup(
        spark.range(0, 30_000, 2).toDF("key").withColumn("found", F.lit(True)), "key"
    )


def test_small_lookup_is_broadcast(spark, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        make_even_key_lookup(spark).join(make_skewed_facts(spark), spread_by="id")
    )


@pytest.mark.usefixtures("salted_joins")
def test_large_lookup_salts_hot_key_and_matches_unsalted_join(spark, plan_of):
    lookup = make_even_key_lookup(spark)
    facts_df = make_skewed_facts(spark)
    joined_df = lookup.join(facts_df, spread_by="id")
    assert "SortMergeJoin Inner" in plan_of(joined_df)
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan_of(joined_df)
    )
    assert {re.sub(r"#\w+", "", columns) for columns in broadcast_inputs} == {
        "_hot, _salts"
    }
    assert re.search(r"hashpartitioning\(key#\d+L, _salt", plan_of(joined_df))
    for how in ("inner", "left", "semi", "anti"):
        assert collect_sorted_rows(
            lookup.join(facts_df, how, spread_by="id")
        ) == collect_sorted_rows(facts_df.join(lookup.table, "key", how))


@pytest.mark.usefixtures("salted_joins")
def test_large_lookup_restricts_rows_to_matching_keys(spark):
    assert (
        make_even_key_lookup(spark)
        .restrict(make_skewed_facts(spark), spread_by="id")
        .count()
        == 20_000
    )


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(bloom.MAX_WORDS, 200), (2000, 2000), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(40_000).selectExpr(
        "int(id) AS id", "nullif(string(id % 3), '0') AS name"
    )
    keys_df = df.filter("id % 2 = 0").withColumn("id", F.col("id").cast("long"))
    filtered_df = df.filter(bloom.might_contain(keys_df, ["id", "name"], 20_000))
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 2 == 0), F.count_if(F.col("id") % 2 == 1)
    ).first()
    assert true_positives == 20_000 and false_positives <= most_strangers


@pytest.mark.usefixtures("salted_joins")
def test_readings_are_filtered_before_shuffle_without_broadcast(spark, plan_of):
    stations = [f"{i:07d}" for i in range(200)]
    levels = [
        reading(1440 * day, 1.0, station_id=station)
        for station in stations
        for day in range(0, 400, 8)
    ]
    periods = [("20240310", "20240312"), ("20250330", "20250410")]
    requests = (
        request(n, station_id=stations[-n], begin_date=begin, end_date=end)
        for n, (begin, end) in enumerate(periods)
    )
    selected_df = select_series(
        make_df(spark, "readings", levels), checked(spark, *requests)
    )
    assert collect_sorted_rows(selected_df, "request_id") == [(0,), (1,)]
    assert count_shuffled_rows(selected_df) < len(levels) / 50 and not re.search(
        "Python|Broadcast", plan_of(selected_df)
    )


@pytest.mark.parametrize("report", [answers.missing_blocks, answers.refetch_plan])
def test_reports_do_not_shuffle_response_bodies(spark, small_data_dir, plan_of, report):
    shuffle_inputs = re.findall(
        r"Exchange\nInput.*", plan_of(report(Inputs(spark, small_data_dir).outcomes))
    )
    assert shuffle_inputs and "body" not in str(shuffle_inputs)
    assert "body" not in str(
        re.findall("partial_min_by.*", plan_of(Inputs(spark, small_data_dir).outcomes))
    )


@pytest.mark.usefixtures("salted_joins", "many_partitions")
def test_salting_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 32_000, numPartitions=32).select(
        F.lit(0).alias("id"), F.lit(0).cast("long").alias("key")
    )
    joined_df = make_even_key_lookup(spark).join(duplicates_df, spread_by="id")
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) <= 16_000


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_find_runs_is_independent_of_slice_length(spark, slice_length):
    rng, rows, expected = random.Random(7), [], []
    for key in (None, "a"):
        labels = [
            label
            for _ in range(25)
            for label in [rng.choice("xy")] * rng.choice([1, 2, 20])
        ]
        rows += [
            {"key": key, "minute": n, "slice": n // slice_length, "x": label}
            for n, label in enumerate(labels)
        ]
        previous_label = None
        for label, run in groupby(range(len(labels)), labels.__getitem__):
            minutes = list(run)
            expected.append(
                (key, minutes[0], minutes[-1], label, sum(minutes), previous_label)
            )
            previous_label = label
    df = make_df(spark, "key string, minute bigint, slice bigint, x string", rows)
    runs_df = find_runs(df, ["key"], F.col("x"), total=(F.sum, "minute"))
    assert (
        collect_sorted_rows(
            runs_df, "key", "first", "last", "label", "total", "previous.label"
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_total_accumulates_across_slices_of_hot_key(spark):
    sliced_df = with_range_slices(
        spark.range(1000).withColumn("key", F.lit(None).cast("string")), "key", "id"
    )
    assert sliced_df.select("slice").distinct().count() > 1
    totals_df = with_preceding_aggregate(
        sliced_df, "total", F.sum, "id", keys=["key"], order="id"
    )
    assert [total for _, total in collect_sorted_rows(totals_df, "id", "total")] == [
        None,
        *accumulate(range(999)),
    ]


@pytest.mark.parametrize(
    "name",
    ["high_low", "monthly_mean", "max_slack", "fill_short_gaps", "levels_with_weather"],
)
def test_series_jobs_push_down_filters_and_partition_by_time(
    spark, small_data_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, small_data_dir))
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(product", plan)
    assert not re.search("loaded_at|Python|SinglePartition|NestedLoop|Cartesian", plan)
    for keys in re.findall(r"hashpartitioning\((.*)\)", plan):
        assert re.search(r"\b(t|slice|_group|_groupingexpression)#", keys)


def test_document_is_parsed_once_and_pruned_before_shuffle(
    spark, small_data_dir, plan_of
):
    plan = plan_of(discover_jobs()["station_sensors"](spark, small_data_dir))
    assert plan.count("parseJson") == 1
    assert "benchmarks" not in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert not re.search(r"Exchange\nInput.*(body|payload)", plan)


def test_archive_read_prunes_partitions_and_avoids_shuffle(
    spark, small_data_dir, output, plan_of
):
    archive = ReadingArchive(output)
    readings_df = read_table(spark, small_data_dir, "readings")
    archive.load(readings_df.filter("q = 'v'"))
    archive.load(readings_df)
    plan = plan_of(archive.read().filter("product = 'water_level' AND year = 2023"))
    assert re.search(r"PartitionFilters: \[.*product.*year", plan)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_small_request_batch_pushes_filters_down_to_archive(spark, output, plan_of):
    archive = ReadingArchive(output)
    archive.load(
        make_df(
            spark,
            "readings",
            [
                reading(0, 1.0),
                reading(-2_000_000, 2.0),
                reading(0, 3.0, product="wind"),
            ],
        )
    )
    selected_df = select_series(
        archive.read(),
        checked(spark, request(begin_date="20240301", end_date="20240401")),
    )
    plan = plan_of(selected_df)
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ >= 2024.*product#\d+ >= water_level", plan
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(t,.*GreaterThanOrEqual\(station_id,",
        plan,
    )
    assert collect_sorted_rows(selected_df, "v") == [(1.0,)]


def test_keyed_table_upsert_can_restore_earlier_value(spark, output):
    schema = "key string, value int"
    table = KeyedTable(spark, output.path("table"), schema, ["key"])
    assert table.read().isEmpty()
    for value in (1, None, 1):
        table.upsert(make_df(spark, schema, [{"key": None, "value": value}]))
        table.insert(make_df(spark, schema, [{"key": None, "value": 9}]))
        assert collect_sorted_rows(table.read()) == [(None, value)]


def test_uncommitted_files_from_aborted_load_do_not_create_duplicates(spark, tmp_path):
    schema = "key string, value int"
    df = make_df(spark, schema, [{"key": "a", "value": 1}])
    stale_task_dir = tmp_path / "table/_temporary/0/task_202401010000_0001_m_000000"
    uncommitted_df = df.selectExpr(
        "*", "0 AS revision", "pmod(hash(key), 16) AS bucket", "'1_0' AS load"
    )
    uncommitted_df.write.partitionBy("bucket", "load").parquet(str(stale_task_dir))
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"])
    table.insert(df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_compaction_keeps_only_current_rows(spark, output):
    schema = "key string, value int"
    table = KeyedTable(
        spark, output.path("table"), schema, ["key"], partition_by=["key"]
    )
    for value in (1, 2):
        table.upsert(make_df(spark, schema, [{"key": "a", "value": value}]))
    table.compact_into(output.path("compacted"))
    assert collect_sorted_rows(
        spark.read.parquet(output.path("compacted")), "key", "value", "revision"
    ) == [("a", 2, 0)]


def test_cleanup_deletes_only_tables_staged_inside_context(spark, output):
    outer_df = stage(spark.range(1))
    with releasing_temporary_folders(spark):
        inner_df = stage(outer_df)
        output_df = output.write("result", inner_df)
    files = (
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (outer_df, inner_df, output_df)
    )
    assert [file.exists() for file in files] == [True, False, True]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
