"""Exchange text and numeric arrays between Spark and NumPy worker code in bounded-size Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.llm.tables import to_utf8_bytes

SLICE_BYTES = 4 * 1024 * 1024

# Maps a batch of texts to output columns, each with one value per text.
MeasureFn = Callable[[list[bytes]], Iterable[Sequence]]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        slice_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def measure_texts(
    df: DataFrame,
    measure_factory: Callable[[], MeasureFn],
    metrics_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Replace ``text`` with the ``metrics_ddl`` columns computed from its bytes, treating null text as empty.

    ``measure_factory`` is called once per task to initialize the measure function. If ``keep_text`` is set, ``text``
    is retained as a binary column.
    """
    df = df.withColumn("text", to_utf8_bytes())
    drop_cols = [] if keep_text else ["text"]
    passthrough_schema = df.drop(*drop_cols).schema
    metrics_schema = StructType.fromDDL(metrics_ddl)
    fields = list(to_arrow_schema(metrics_schema))

    def measure_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure_fn = measure_factory()
        for batch in slice_text_batches(batches):
            result = batch.drop_columns(drop_cols)
            for field, values in zip(
                fields, measure_fn(batch["text"].to_pylist()), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        measure_slices, StructType([*passthrough_schema, *metrics_schema])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_blobs(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy binary array with one element per consecutive pair of ``row_offsets``."""
    byte_offsets = pa.array(
        np.asarray(row_offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(row_offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat numeric array and its row offsets. The inverse of :func:`to_blobs`."""
    array = blobs.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    byte_offsets = np.frombuffer(array.buffers()[1], np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
