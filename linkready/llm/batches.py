"""Helpers for running NumPy and Arrow code on size-bounded batch slices inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkready.scaling.workers import add_package_to_worker_path

# Vectorized code needs tens of bytes of working memory per byte of a slice.
SLICE_BYTES = 2 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    keep_cols: Iterable[str],
    added_ddl: str,
) -> DataFrame:
    """Apply `func` via `mapInArrow`, with an output schema of `keep_cols` plus `added_ddl`."""

    def map_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    add_package_to_worker_path(df.sparkSession)
    fields = [df.schema[name] for name in keep_cols] + StructType.fromDDL(
        added_ddl
    ).fields
    return df.mapInArrow(map_partition, StructType(fields).toNullable())


def release_memory() -> None:
    """Release unused Arrow memory that an idle worker would otherwise hold through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(batches: Batches, column: str, limit: int = SLICE_BYTES) -> Batches:
    """Slice batches so that `column` holds about `limit` bytes or items, plus at most one row."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_func(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy array of the bytes of all strings, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and arbitrary offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def all_characters() -> str:
    """Return every UTF-8-encodable character, for building lookup tables from character classes."""
    points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    return points.tobytes().decode("utf-32-le")
