"""Tests for common line removal and the runs stored by LineCountStore."""

from pathlib import Path

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm.line_dedup import (
    LineCountStore,
    drop_common_lines,
    hash_lines,
    strip_lines,
)
from tideway.sources.output import Output


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("batches", [1, 4])
def test_drops_all_occurrences_of_lines_meeting_min_documents(spark, batches):
    rows = [
        (1, "Menu\nonly twice\n\nonly twice\nÉ\nmenu"),
        (2, " MENU\r\nonly twice\n \né"),
        (2, " MENU\r\nonly twice\n \né"),
        (3, "\n\xa0menu\né"),
        (4, None),
        (5, ""),
        (None, "\x0bmenu\t"),
    ]
    cleaned_df = drop_common_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines"),
        min_documents=3,
        batches=batches,
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (1, "only twice\n\nonly twice\nÉ", 6, 2),
        (2, "only twice\n \né", 4, 1),
        (2, "only twice\n \né", 4, 1),
        (3, "\n\xa0menu\né", 3, 0),
        (4, None, 1, 0),
        (5, "", 1, 0),
        (None, "", 1, 1),
    ]
    assert "Python" not in plan(cleaned_df)


def test_handles_very_long_text_and_high_frequency_line(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    texts = [
        "\nshare this\n".join(unique_lines),
        *(f"share this\nok\nstory {i}" for i in range(2000)),
    ]
    actual = collect_sorted_tuples(
        drop_common_lines(documents(spark, texts), min_key_chars=3), "doc_id", "text"
    )
    assert actual == list(
        enumerate(["\n".join(unique_lines), *(f"ok\nstory {i}" for i in range(2000))])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_store_supports_glob_characters_in_path(spark, tmp_path):
    output = Output(spark, tmp_path / "run[1] a{b}")
    for batch_id in range(2):
        LineCountStore(output, min_documents=2).add(
            batch_id, hash_lines(documents(spark, [(batch_id, f"footer\n{batch_id}")]))
        )
    assert LineCountStore(output, min_documents=2).common_lines().count() == 1


def test_store_compacts_and_reopens_without_double_counting(spark, output):
    def make_batch(batch_id: int):
        return hash_lines(
            documents(
                spark, [(batch_id, f"footer\nown {batch_id}\npair {batch_id // 2}")]
            )
        )

    store = LineCountStore(output, min_documents=3, runs_per_level=2)
    for batch_id in (0, 1, 1):
        store.add(batch_id, make_batch(batch_id))
    assert store.common_lines().count() == 0

    # Simulate the directory left behind by an interrupted write.
    (Path(output.folder) / "level0_batches2to2_buckets8_common3_stopped").mkdir()
    store = LineCountStore(output, min_documents=3, runs_per_level=2)
    for batch_id in (2, 3, 4):
        store.add(batch_id, make_batch(batch_id))
    assert [(run.level, run.first, run.last) for run in store.runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert (
        spark.read.parquet(store.runs()[-1].path).count() == 2
    ), "the footer was already known to be common"
    assert "Exchange" not in plan(store.common_lines())
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run")
    ]

    new_docs_df = documents(spark, ["pair 0\nFooter"])
    assert (
        strip_lines(new_docs_df, hash_lines(new_docs_df), store.common_lines())
        .first()
        .text
        == "pair 0"
    )
    with pytest.raises(ValueError, match="stopped counting"):
        LineCountStore(output, min_documents=4)
