"""Stream Parquet files into a store's ``load`` in micro-batches. Files are always read in place."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tideway.errors import StoreMismatchError
from tideway.sources.files import escape_glob, read_text, write_text_atomic
from tideway.sources.output import Output
from tideway.sources.tables import SCHEMAS, read_table, get_table_path

BYTES_PER_BATCH = 64 << 30

BatchLoader = Callable[[DataFrame], None]


def start_file_stream(
    source_dir: str,
    table: str,
    load_batch: BatchLoader,
    output: Output,
    bytes_per_batch: int = BYTES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Start streaming the files in ``source_dir``, which hold rows of the input table ``table``, to ``load_batch``.

    A micro-batch holds files totaling at most ``bytes_per_batch``, or a single larger file. If the trigger interval
    ``every`` is set, e.g. ``"1 minute"``, the query keeps polling for new files; otherwise it stops once it has
    caught up. Processed files are checkpointed in ``output``, so a new query resumes where the last one
    stopped, replaying at most the in-flight batch.
    """
    stream_df = (
        _build_stream_reader(table, output, bytes_per_batch)
        .option("basePath", source_dir)
        .parquet(escape_glob(source_dir))
    )
    return _start(stream_df, load_batch, output.path(f"{table}_progress"), every)


def backfill(
    data_dir: str,
    table: str,
    load_batch: BatchLoader,
    output: Output,
    bytes_per_batch: int = BYTES_PER_BATCH,
    passes: int = 1,
) -> None:
    """Stream an input table's files not yet checkpointed in ``output`` to ``load_batch``, and block until done.

    A single pass processes whole files and opens each once. With multiple ``passes``, each reads every file and
    processes a subset of its rows, which splits even a single file into several batches. Each pass has its own
    checkpoint, so the pass count is stored alongside them and a different count is rejected.
    """
    if passes < 1:
        raise ValueError(f"A table needs at least one pass, not {passes}.")
    # Fail fast on a missing table, which a stream would treat as empty.
    read_table(output.spark, data_dir, table)
    passes_path = output.path(f"{table}_passes")
    if (stored_passes := read_text(output.spark, passes_path)) is None:
        write_text_atomic(output.spark, passes_path, str(passes))
    elif int(stored_passes) != passes:
        raise StoreMismatchError(
            f"{output.folder} has been fed {table} in {stored_passes} pass(es), not {passes}."
        )
    # A glob pattern can match a single file as well as a directory.
    path_glob = get_table_path(escape_glob(data_dir), f"{{{table}}}")
    # Buckets that double in size keep adjacent rows together, regardless of the row count.
    row_bucket = F.floor(F.log2(F.col("_metadata.row_index") + 1))
    for pass_index in range(passes):
        stream_df = (
            _build_stream_reader(table, output, bytes_per_batch)
            .option("basePath", data_dir)
            .parquet(path_glob)
        )
        pass_df = stream_df.filter(row_bucket % passes == pass_index)
        _start(
            pass_df,
            load_batch,
            output.path(f"{table}_progress_{pass_index}_of_{passes}"),
        ).awaitTermination()


def _build_stream_reader(
    table: str, output: Output, bytes_per_batch: int
) -> DataStreamReader:
    # The default maxFileAge skips files over a week older than the newest, which can drop files copied from elsewhere.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    return output.spark.readStream.schema(SCHEMAS[table]).options(**options)


def _start(
    stream_df: DataFrame,
    load_batch: BatchLoader,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: load_batch(batch_df)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
