"""Arrow text columns as flat UTF-8 byte arrays, for numpy code inside Spark tasks.

Operators that read whole texts work on slices of bounded size: a slice holds
as many documents as fit in ``SLICE_BYTES``, at least one, so memory is bounded
by the longest single text and not by the batch Spark sends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20
BATCH_ROWS, BATCH_SETTING = 2000, "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Let batches sent to Python hold fewer rows than the session's default, which is meant for numbers, not texts.

    A setting of the caller's own is kept.
    """
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes together, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # a worker lives on after its task, and so would the memory it no longer uses


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column end to end, and the ``n + 1`` offsets of its rows; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data`` (any item type), cut at item ``offsets``."""
    at = np.ascontiguousarray(offsets, np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])


def items(column: pa.Array) -> list:
    """A column's values as Python objects, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, end to end."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def record(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """A batch in the types Spark reads back: plain binary and string offsets."""
    arrays = []
    for x in columns.values():
        x = x if isinstance(x, pa.Array) else pa.array(x)
        small = {pa.large_binary(): pa.binary(), pa.large_string(): pa.string()}.get(x.type)
        arrays.append(x.cast(small) if small else x)
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def map_slices(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    """Apply ``each`` to bounded slices of every partition (see :func:`slices`)."""

    def run(batches):
        for batch in batches:
            yield from map(each, slices(batch, column))

    small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)
