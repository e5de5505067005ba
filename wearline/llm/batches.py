"""Helpers for running NumPy code on bounded-size batches in Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wearline.operators.skew import shuffle_partitions

CHUNK_BYTES = 1 << 21
_GROUP_BATCH_ROWS = 100_000
_SORTED_BYTES_PER_TASK = 96 << 20


def iter_chunks(
    rows: pa.Array | pa.RecordBatch, values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator:
    """Yield slices of `rows` containing about `max_bytes` bytes of `values`. An oversized row gets its own slice."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if is_list
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(rows):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield rows.slice(start, end - start)
        start = end


def map_chunks(
    values: Column,
    transform: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
) -> Column:
    """Apply `transform` to a column split by `iter_chunks`. It is called once per task, so it can keep a cache."""

    def apply_transform(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            chunk for array in arrays for chunk in iter_chunks(array, array)
        )

    # Mark the UDF nondeterministic, or Spark may re-evaluate it for each reference to its result.
    return arrow_udf(apply_transform, result_type).asNondeterministic()(values)


def map_groups(
    df: DataFrame,
    key: str,
    reducer: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    total_bytes: float = 0,
) -> DataFrame:
    """Repartition by an integer key and call `reducer` on key-sorted batches that never split a group.

    Unlike `applyInArrow`, each call receives thousands of small groups. Groups must be of bounded size. The
    partition count is increased if the session's shuffle partitions are too few to sort `total_bytes` in memory.
    """
    min_partitions = math.ceil(total_bytes / _SORTED_BYTES_PER_TASK)
    partitioned_df = (
        df.repartition(min_partitions, key)
        if min_partitions > shuffle_partitions(df.sparkSession)
        else df.repartition(key)
    )
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        lambda batches: map(reducer, _rebatch_by_group(batches, key)), schema
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    n_rows = 0
    for batch in filter(len, batches):
        if n_rows >= _GROUP_BATCH_ROWS:
            split_index = int(
                np.searchsorted(
                    batch[key].to_numpy(), buffer[-1][key][-1].as_py(), "right"
                )
            )
            if split_index < len(batch):
                yield pa.concat_batches([*buffer, batch.slice(0, split_index)])
                buffer = []
                n_rows = 0
                batch = batch.slice(split_index)
        buffer.append(batch)
        n_rows += len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each (start, count) pair."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with identical keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def flatten_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    large_binary = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
