"""Pack numeric rows into compressed binary blocks, so Spark has fewer bytes to shuffle, sort and store.

A shuffle writes eight bytes per number and compresses them poorly, even though readings have only a few digits.
A block stores each value as a scaled integer, plus an XOR residual for any bits the integer cannot reproduce.
The encoding is lossless; values that are not short decimals just take more space.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.scratch import new_scratch_path

_POWERS_OF_TEN = 10.0 ** np.arange(10)
_PRECISION_SAMPLE_SIZE = 64
# Block header: row count and uncompressed size.
_HEADER_FORMAT = "<II"


def _encode_decimals(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the decimal scale that fits the most values, the scaled integers and their XOR residuals."""
    sample = values[:: max(len(values) // _PRECISION_SAMPLE_SIZE, 1), None]
    with np.errstate(all="ignore"):
        match_rates = (
            np.rint(sample * _POWERS_OF_TEN) / _POWERS_OF_TEN == sample
        ).mean(axis=0)
        decimals = match_rates.argmax()
        scaled = np.rint(values * _POWERS_OF_TEN[decimals]).astype(np.int64) * (
            match_rates[decimals] > 0.5
        )
    return (
        decimals,
        scaled,
        values.view(np.int64) ^ (scaled / _POWERS_OF_TEN[decimals]).view(np.int64),
    )


def _split_byte_masks(varying_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split varying byte offsets into low bytes (noisy, best compressed by column) and high bytes (repeat by row)."""
    offsets = np.flatnonzero(varying_mask)
    return offsets[offsets % 8 == 0], offsets[offsets % 8 > 0]


def pack_blocks(
    table: pa.Table, row_selections: Iterable[np.ndarray | slice] = (slice(None),)
) -> list[bytes]:
    """Encode one block per row selection. Requires non-empty selections and at most 63 integer or float columns."""
    words = []
    residuals = []
    null_mask = np.zeros(table.num_rows, dtype=np.int64)
    layout = np.zeros((2, table.num_columns), dtype=np.uint8)
    for index, column in enumerate(table.columns):
        if column.null_count:
            null_mask |= column.is_null().to_numpy().astype(np.int64) << index
            column = column.fill_null(0)
        values = column.to_numpy()
        if pa.types.is_floating(column.type):
            decimals, values, residual = _encode_decimals(
                values.astype(float, copy=False)
            )
            layout[:, index] = decimals, residual.any()
            if layout[1, index]:
                residuals.append(residual)
        words.append(values.astype(np.int64, casting="safe", copy=False))
    words = np.array([*words, null_mask, *residuals])
    blocks = []
    for selection in row_selections:
        rows = np.ascontiguousarray(words[:, selection].T)
        row_bytes, varying_mask = (
            rows.view(np.uint8),
            np.bitwise_or.reduce(rows ^ rows[0]).view(np.uint8) > 0,
        )
        low, high = _split_byte_masks(varying_mask)
        payload = b"".join(
            section.tobytes()
            for section in (
                layout,
                row_bytes[0],
                varying_mask,
                row_bytes[:, low].T,
                row_bytes[:, high],
            )
        )
        blocks.append(
            struct.pack(_HEADER_FORMAT, len(row_bytes), len(payload))
            + pa.compress(payload, "zstd", asbytes=True)
        )
    return blocks


def _decode_block_bits(block: bytes, is_float: np.ndarray) -> np.ndarray:
    """Decode a block into the raw bits of each column's values, followed by the null bitmask."""
    n_rows, uncompressed_size = struct.unpack_from(_HEADER_FORMAT, block)
    payload = np.frombuffer(
        pa.decompress(
            block[struct.calcsize(_HEADER_FORMAT) :], uncompressed_size, "zstd"
        ),
        np.uint8,
    )
    n_columns = len(is_float)
    decimals, has_residuals = payload[: 2 * n_columns].reshape(2, n_columns)
    row_width = 8 * (n_columns + 1 + int(has_residuals.sum()))
    first_row, varying_mask = payload[
        2 * n_columns : 2 * (n_columns + row_width)
    ].reshape(2, row_width)
    (low, high), body = (
        _split_byte_masks(varying_mask),
        payload[2 * (n_columns + row_width) :],
    )
    row_bytes = np.tile(first_row, (n_rows, 1))
    row_bytes[:, low] = body[: n_rows * len(low)].reshape(len(low), n_rows).T
    row_bytes[:, high] = body[n_rows * len(low) :].reshape(n_rows, len(high))
    words = row_bytes.view(np.int64).T.copy()
    values = words[:n_columns]
    values[is_float] = (
        values[is_float] / _POWERS_OF_TEN[decimals[is_float], None]
    ).view(np.int64)
    values[has_residuals > 0] ^= words[n_columns + 1 :]
    return words[: n_columns + 1]


def unpack_blocks(blocks: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    """Decode one or more blocks into an Arrow table. `schema` must match the tables they were packed from."""
    is_float = np.array([pa.types.is_floating(dtype) for dtype in schema.types])
    *words, null_mask = np.concatenate(
        [_decode_block_bits(block, is_float) for block in blocks], axis=1
    )
    columns = (
        pa.array(
            bits.view(float) if is_float[index] else bits,
            mask=null_mask & (1 << index) > 0,
        )
        for index, bits in enumerate(words)
    )
    return pa.table(list(columns), schema.names).cast(schema)


def materialize_blocks(
    blocks: DataFrame, label: str, max_records_per_file: int
) -> DataFrame:
    """Like `materialize`, but limit rows per file, as readers load thousands of rows at once regardless of row size."""
    path = new_scratch_path(blocks.sparkSession, label)
    blocks.write.option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)
