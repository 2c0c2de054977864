"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of ``(spark, docs, sf_dir)`` and consumes the output of the previous stage.
``sf_dir`` is the directory of corpus tables, which supplies the labels and benchmark items. Every stage
processes texts of any length without truncation, returns empty output for empty input, and passes extra
columns through unchanged, even if their names collide with its internal columns.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import bpe, decontamination, line_dedup, quality, queries, simhash
from tideway.sources.files import exists, escape_glob, releasing_temporary_folders
from tideway.sources.output import Output


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null and blank texts.

    Duplicate rows are kept or dropped together. A score equal to the threshold passes.
    """
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping every row and updating ``n_chars`` if present.

    Duplicate rows count as one document. Null and empty texts are unchanged.
    """
    cleaned_df = line_dedup.drop_common_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Null and empty texts form one cluster.

    Exactly one row is kept even when rows are duplicated or tie for the smallest ID.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts never match.

    Text shared by many items also counts toward a match. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids`` and ``n_tokens``. Null and empty texts have no tokens; duplicate rows are kept."""
    return bpe.encode(docs, queries.load_codec()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each in ``output`` as a Parquet table named after the stage.

    A previously used ``output`` is rejected unless ``resume`` is set, which assumes an interrupted run over
    the same input tables. Completed stages are then reused. A partially written stage is left in place and
    rewritten as ``<name>_2``, ``<name>_3`` and so on. A stage's temporary tables are deleted once it is written.
    """
    output_tables = Output(spark, output)
    docs = queries.read(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        table_name, is_complete = (
            _resolve_stage_table(output_tables, name) if resume else (name, False)
        )
        if is_complete:
            docs = spark.read.parquet(escape_glob(output_tables.path(table_name)))
        else:
            with releasing_temporary_folders(spark):
                docs = output_tables.without(table_name).write(
                    table_name, apply_stage(spark, docs, sf_dir)
                )
    return docs


def _resolve_stage_table(output_tables: Output, name: str) -> tuple[str, bool]:
    """Return ``(table_name, is_complete)`` for the stage's completed table, or else the first unused name."""
    for attempt in count(1):
        table_name = name if attempt == 1 else f"{name}_{attempt}"
        is_complete = exists(
            output_tables.spark, output_tables.path(f"{table_name}/_SUCCESS")
        )
        if is_complete or not exists(
            output_tables.spark, output_tables.path(table_name)
        ):
            return table_name, is_complete
