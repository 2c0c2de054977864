"""Corpus-level line deduplication using leveled sorted runs of line hashes (LSM-style).

Each batch of documents is anti-joined against the existing runs with a sort-merge join to skip lines
already known to be common. The remaining hashes and their counts are written as a level-0 run. Once
a level has enough runs, they are compacted into a single run at the next level. Runs are stored as
Parquet, bucketed and sorted by hash, so joins and compactions read them without a shuffle.

Only built-in functions are used. Counting shuffles 16-byte hashes, and texts are shuffled at most once.
"""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.llm.columns import document_key, null_to_empty, unique_column_name
from tideway.patterns.skew import salted_join
from tideway.patterns.staging import evaluate_once
from tideway.sources.files import exists, list_folder
from tideway.sources.output import Output, stage

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash binary, n_documents long"
# Spark option that controls glob expansion of a table location. Escaping won't work, as the path is also written to.
_GLOB_PATHS_OPTION = "__globPaths__"
_RUN_NAME_PATTERN = re.compile(
    r"level(\d+)_batches(\d+)to(\d+)_buckets(\d+)_common(\d+)_\w+$"
)


@dataclass(frozen=True)
class Run:
    """Metadata for a committed run covering batches ``first`` through ``last``."""

    path: str
    level: int
    first: int
    last: int
    buckets: int
    min_documents: int


class LineCountStore:
    """Persistent store of per-line document frequencies, exact up to ``min_documents``.

    Runs are stored in ``output`` and can be reopened later. A run becomes visible only once fully
    written, so an interrupted batch or compaction is safe to retry. Runs superseded by compaction are
    ignored, not deleted. Concurrent writers are not supported.
    """

    def __init__(
        self, output: Output, min_documents: int = 10, runs_per_level: int = 3
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2.")
        self.output, self.spark = output, output.spark
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        runs = self.runs()
        if any(run.min_documents < min_documents for run in runs):
            raise ValueError(
                f"The runs in {output.folder} stopped counting below {min_documents} documents."
            )
        self.buckets = (
            runs[0].buckets
            if runs
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        matches = filter(
            None,
            map(_RUN_NAME_PATTERN.match, list_folder(self.spark, self.output.folder)),
        )
        all_runs = (
            Run(self.output.path(match[0]), *map(int, match.groups()))
            for match in matches
        )
        committed_runs = [
            run for run in all_runs if exists(self.spark, f"{run.path}/_SUCCESS")
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_no: int, lines: DataFrame) -> None:
        """Add the counts for a batch of :func:`hash_lines` output.

        Batch numbers must increase; a batch numbered at or below the last committed one is skipped.
        All rows for a ``doc_id`` must be in the same batch.
        """
        runs = self.runs()
        if not runs or batch_no > runs[-1].last:
            doc_key = F.struct(
                "key.doc_id",
                F.when(F.col("key.doc_id").isNull(), F.col("key.text_hash")),
            )
            counts = lines.groupBy("line_hash").agg(
                F.count_distinct(doc_key).alias("n_documents")
            )
            for run in runs:
                counts = counts.join(
                    self._common(self._read(run)).hint("merge"), "line_hash", "anti"
                )
            self._write(counts, 0, batch_no, batch_no)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines seen in at least ``min_documents`` documents so far."""
        return self._common(self._merge(self.runs()))

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.runs_per_level :])
            == self.runs_per_level
        ):
            if latest_runs[0].level != latest_runs[-1].level:
                break
            self._write(
                self._merge(latest_runs),
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_documents") >= self.min_documents)

    def _merge(self, runs: list[Run]) -> DataFrame:
        # Spark 4.1 plans a union of bare columnar scans as if it preserved bucketing, but loses the bucketing
        # at execution. This no-op filter forces a row-based union, which does preserve it.
        run_dfs = [self._read(run).filter("n_documents > 0") for run in runs]
        counts = (
            reduce(DataFrame.union, run_dfs)
            if run_dfs
            else self.spark.createDataFrame([], _RUN_SCHEMA)
        )
        return counts.groupBy("line_hash").agg(
            F.sum("n_documents").alias("n_documents")
        )

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        name = f"level{level}_batches{first}to{last}_buckets{self.buckets}_common{self.min_documents}"
        bucketed_writer = counts.repartition(self.buckets, "line_hash").write.bucketBy(
            self.buckets, "line_hash"
        )
        with self._passing_table() as table:
            writer = bucketed_writer.sortBy("line_hash").option(
                _GLOB_PATHS_OPTION, False
            )
            writer.saveAsTable(
                table, "parquet", path=self.output.path(f"{name}_{table}")
            )

    def _read(self, run: Run) -> DataFrame:
        source = f"parquet OPTIONS ({_GLOB_PATHS_OPTION} false)"
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING {source} {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary external table name and drop the table on exit, keeping its files.

        A table is needed because Spark only reads bucketing metadata from a catalog.
        """
        table = f"run{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def hash_lines(documents: DataFrame, min_key_chars: int = 1) -> DataFrame:
    """Return the document ``key``, ``line_no`` and 128-bit ``line_hash`` for each normalized line.

    Normalization trims ASCII whitespace and lowercases A-Z. Lines shorter than ``min_key_chars``
    after normalization are skipped.
    """
    lines = documents.select(document_key().alias("key"), "text")
    lines = lines.select("key", F.posexplode(_lines()).alias("line_no", "line"))
    lines = evaluate_once(lines, trimmed=F.btrim("line", F.lit(_WHITE_SPACE)))
    digest = F.unhex(
        F.sha2(
            F.translate("trimmed", string.ascii_uppercase, string.ascii_lowercase), 256
        )
    )
    has_min_length = F.length(F.substring("trimmed", 1, min_key_chars)) >= min_key_chars
    return lines.filter(has_min_length).select(
        "key", "line_no", F.substring(digest, 1, 16).alias("line_hash")
    )


def strip_lines(
    documents: DataFrame,
    lines: DataFrame,
    common_lines: DataFrame,
    with_counts: bool = True,
) -> DataFrame:
    """Remove ``common_lines`` from ``documents``, given their :func:`hash_lines` output as ``lines``."""
    common_lines = stage(common_lines.withColumnRenamed("n_documents", "n_rows"))
    key_col, dropped_col, lines_col = (
        unique_column_name(documents, prefix) for prefix in ("key", "dropped", "lines")
    )
    to_drop = salted_join(
        lines, common_lines, ["line_hash"], "semi", spread_by=["key", "line_no"]
    )
    drops_by_doc = stage(
        to_drop.groupBy(F.col("key").alias(key_col)).agg(
            F.collect_set("line_no").alias(dropped_col)
        )
    )
    joined = documents.withColumn(key_col, document_key()).join(
        drops_by_doc, key_col, "left"
    )
    joined = evaluate_once(joined, **{lines_col: _lines()})

    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        )
    }
    if with_counts:
        output_columns["n_lines"] = F.size(lines_col).cast("long")
        output_columns["n_dropped"] = F.coalesce(
            F.array_size(dropped_col), F.lit(0)
        ).cast("long")
    return joined.withColumns(output_columns).drop(key_col, dropped_col, lines_col)


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_key_chars: int = 1,
    batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Remove from ``text`` every line whose normalized form occurs in at least ``min_documents`` documents.

    All batches are counted before any line is removed, so ``batches`` does not affect the result.
    Rows that share a ``doc_id`` count as one document, and rows with a null id count once per distinct
    text. Every row is preserved, even if its text becomes empty. A null or empty text counts as one
    empty line and is left unchanged. ``with_counts`` adds or overwrites ``n_lines`` (before removal)
    and ``n_dropped``; all other columns are unchanged. Empty input produces an empty result.
    """
    hashed_lines = hash_lines(documents, min_key_chars)
    doc_key = F.coalesce(
        F.col("key.doc_id").cast("string"), F.col("key.text_hash").cast("string")
    )
    lines = stage(
        hashed_lines.withColumn("batch", F.pmod(F.xxhash64(doc_key), F.lit(batches))),
        "batch",
    )
    store = LineCountStore(Output(documents.sparkSession), min_documents)
    for batch_no in range(batches):
        store.add(batch_no, lines.filter(F.col("batch") == batch_no))
    return strip_lines(documents, lines, store.common_lines(), with_counts)


def _lines() -> Column:
    return F.split(null_to_empty("text"), "\n")
