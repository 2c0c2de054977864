"""End-to-end tests for the five-stage corpus pipeline."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tideway.llm import bpe, queries
from tideway.sources.output import stage


def test_each_stage_removes_its_injected_bad_data(spark, data_dir, tmp_path):
    corpus_df, labels_df = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = corpus_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND n_chars > 5000"
    )
    # Build synthetic documents from high-quality ones, reversing the word order so they are not duplicates.
    texts = [
        " ".join(text.split(" ")[::-1])
        for (text,) in collect_sorted_tuples(high_quality_df.select("text").distinct())[
            ::3
        ]
    ]
    item = queries.read(spark, data_dir, "benchmark").first().text.replace("\n", " ")
    injected_docs = {
        5000: texts[0],
        5001: "!! ".join(texts[1].upper().split()),
        5002: f"{texts[2]}\nPlanted footer.",
        5003: texts[0].replace(" ", "  ", 1),
        5004: f"{texts[3]} {item}",
        5005: None,
    } | {6000 + i: f"{texts[4]} {i}\nplanted footer. " for i in range(9)}
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_docs.items()]
    input_df = with_conflicting_columns(
        corpus_df.union(spark.createDataFrame([*rows, rows[0]], corpus_df.schema)),
        "score",
        "n_lines",
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(data_dir, name).resolve())

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    rows_by_stage = (
        collect_sorted_tuples(df.filter("doc_id BETWEEN 5000 AND 5999"), "doc_id")
        for df in stage_dfs
    )
    assert [[doc_id for (doc_id,) in rows] for rows in rows_by_stage] == [
        [5000, 5000, 5002, 5003, 5004],
        [5000, 5000, 5002, 5003, 5004],
        [5000, 5002, 5004],
        [5000, 5002],
        [5000, 5002],
    ]
    assert tokens_df.count() > 600
    decoded_df = bpe.decode(tokens_df, queries.load_codec())
    assert (
        decoded_df.filter(
            "decoded != text OR n_chars != length(text) OR text ILIKE '%planted footer%'"
        ).count()
        == 0
    )


def test_downstream_stages_process_very_long_texts_without_truncation(
    spark, small_data_dir
):
    item = (
        queries.read(spark, small_data_dir, "benchmark").first().text.replace("\n", " ")
    )
    clean_text = prose("clean", 250_000)
    contaminated_text = f"{prose('leaking', 250_000)} {item}"
    texts = [clean_text, contaminated_text, clean_text.upper(), *map(prose, range(7))]
    docs_df = documents(spark, [f"{text}\nfooter" for text in texts])
    for _, apply_stage in corpus_pipeline.STAGES[1:]:
        docs_df = stage(apply_stage(spark, docs_df, small_data_dir))
    decoded = collect_sorted_tuples(
        bpe.decode(docs_df, queries.load_codec()), "doc_id", "decoded"
    )
    assert decoded == [(0, clean_text), *enumerate(texts[3:], 3)]


def test_every_stage_handles_empty_input(spark, small_data_dir):
    empty_df = queries.read(spark, small_data_dir, "documents").limit(0)
    assert [
        apply_stage(spark, empty_df, small_data_dir).count()
        for _, apply_stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    applied_stages = []

    def make_append_stage(name: str, suffix):
        def apply_stage(_spark, docs_df, _data_dir):
            applied_stages.append(name)
            return docs_df.withColumn("text", F.concat("text", suffix))

        return name, apply_stage

    documents(spark, ["x"]).write.parquet(f"{tmp_path}/documents.parquet")
    first, second, third = (make_append_stage(name, F.lit(name)) for name in "abc")
    directories = (str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first, make_append_stage("b", F.raise_error("made-up stop")), third],
    )
    with pytest.raises(Exception, match="made-up stop"):
        corpus_pipeline.run(spark, *directories)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, second, third])
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, *directories)
    for _ in range(2):
        assert collect_sorted_tuples(
            corpus_pipeline.run(spark, *directories, resume=True)
        ) == [(0, "xabc")]
    assert applied_stages == ["a", "b", "b", "c"]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "a",
        "b",
        "b_2",
        "c",
    ]
