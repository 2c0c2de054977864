"""Apply Python functions to columns or rows in size-bounded batches."""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tideway.llm.columns import unique_column_name

# Bounds Python worker memory, since temporary arrays are tens of times larger than their input.
SLICE_SIZE = 1 << 20
_ROWS_PER_BATCH = 512
# Matches whitespace after a visible ASCII character. No word or token spans such a boundary.
_WORD_END = re.compile(rb"(?<=[!-~])\s")


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total size is at most ``limit`` plus one element."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a binary or list array without splitting any value. Values must not be null."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return (
        values[start:end]
        for start, end in split_ranges_by_size(sizes.to_numpy() + 1, SLICE_SIZE)
    )


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive chunks of ``text``, ending each at the first word boundary after ``SLICE_SIZE`` bytes."""
    start = 0
    while boundary := _WORD_END.search(text, start + SLICE_SIZE):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def concat_with_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each value."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def with_computed_columns(
    df: DataFrame, source: Column, schema: str, func: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of ``source``.

    Only ``source`` is serialised to Python, and only once, regardless of how the new columns are used.
    Existing columns with the same names are replaced; all others are preserved.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                columns = [
                    _as_array(values, field.type)
                    for values, field in zip(func(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result_col = unique_column_name(df, "result")
    computed = df.withColumn(result_col, F.explode(F.array(process_slices(source))))
    return computed.withColumns(
        {field.name: F.col(result_col)[field.name] for field in fields}
    ).drop(result_col)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, transferring input and output in Arrow batches."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(result_type))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        buffer, buffer_size = [], 0
        for row in func(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        ):
            buffer.append(row)
            buffer_size += sum(map(sys.getsizeof, row))
            if buffer_size >= SLICE_SIZE:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, result_type)


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
