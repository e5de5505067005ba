"""Run-to-failure histories that are sorted and materialized once for repeated scans.

A scan from `build_training_scan` shuffles the whole table on every pass. Here each subset's readings are
range-partitioned by engine and cycle into chunks (identified by the `stretch` column), shuffled as packed blocks,
and stored as one block per chunk. Histories are split the same way regardless of length. Across a boundary,
chunks share only the lookback rows and the last cycle of the engine that spans it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wearline.functions.feature_names import DEFAULT_WINDOW
from wearline.operators.blocks import pack_blocks, materialize_blocks, unpack_blocks
from wearline.operators.lookups import join_summary
from wearline.operators.rolling import FeatureBatch, FeatureScan
from wearline.schema import CHANNELS, ENGINE_KEYS, HISTORY_ORDER, SUBSET_KEYS

_ORDER = ("unit", *HISTORY_ORDER)
_CHUNK_KEYS = (*SUBSET_KEYS, "stretch")
_STRETCH_ROWS = 65_536
_SAMPLES_PER_CHUNK = 16
_CHUNKS_PER_FILE = 8
_ROWS_SORTED_AT_ONCE = 131_072
_ROWS_SCANNED_AT_ONCE = 8192
_NULL_SORT_KEY = np.iinfo(np.int64).min


def _sort_keys(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.array(
        [
            column.cast(pa.int64()).fill_null(_NULL_SORT_KEY).to_numpy()
            for column in columns
        ]
    )


def _compute_chunk_boundaries(
    readings: DataFrame, lookback: int
) -> dict[tuple, np.ndarray]:
    """Sample the chunk start keys for each subset. Every chunk except the last has at least `lookback` rows."""
    step = max(_SAMPLES_PER_CHUNK, lookback)
    keys = [*SUBSET_KEYS, *_ORDER]
    is_sampled = pmod(xxhash64(*keys), lit(max(_STRETCH_ROWS // step, 1))) == 0
    sample = readings.select(keys).where(is_sampled).distinct().toArrow()
    boundaries = {}
    for batch in filter(len, sample.combine_chunks().to_batches()):
        for subset, rows in FeatureBatch(batch, None, ()).split(SUBSET_KEYS):
            sampled_keys = _sort_keys(rows.columns(_ORDER))
            boundaries[subset] = sampled_keys[
                :, np.lexsort(sampled_keys[::-1])[step::step]
            ]
    return boundaries


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[FeatureBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _ROWS_SORTED_AT_ONCE:
            yield FeatureBatch(pa.concat_batches(buffer), None, ())
            buffer, num_rows = [], 0
    if num_rows:
        yield FeatureBatch(pa.concat_batches(buffer), None, ())


def _group_by_chunk(
    keys: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Assign rows to chunks by sort key, and return the chunk IDs and the row indices of each chunk."""
    merged = np.lexsort(np.hstack([boundaries, keys])[::-1]) - boundaries.shape[1]
    chunk_ids, offsets = np.unique(
        np.cumsum(merged < 0)[merged >= 0], return_index=True
    )
    return chunk_ids, np.split(merged[merged >= 0], offsets[1:])


def _with_rul(table: pa.Table, last_cycle: int | None) -> pa.Table:
    """Add the `rul` label to a sorted table. `last_cycle` is the last engine's final cycle if it has later chunks."""
    units, cycles = _sort_keys([table["unit"], table["cycle"]])
    last_cycles = cycles[np.searchsorted(units, units, side="right") - 1]
    if last_cycle is not None:
        last_cycles[units == units[-1]] = last_cycle
    return table.append_column(
        "rul",
        pa.array(
            last_cycles - cycles, table["cycle"].type, mask=cycles == _NULL_SORT_KEY
        ),
    )


@dataclass(frozen=True, kw_only=True)
class MaterializedScan(FeatureScan):
    """A scan with one row per chunk in `rows`. Each chunk stores its readings in one block with schema `packed`."""

    packed: StructType

    @classmethod
    def of(cls, histories: DataFrame, window: int = DEFAULT_WINDOW) -> MaterializedScan:
        """Build a scan exposing the reading keys, `rul`, the channels, and rolling features up to `window`."""
        lookback = max(window - 1, 1)
        readings = histories.selectExpr(
            *SUBSET_KEYS, *_ORDER, *(f"double({name}) AS {name}" for name in CHANNELS)
        )
        schema = readings.drop(*SUBSET_KEYS).schema
        boundaries = _compute_chunk_boundaries(readings, lookback)
        arrow_schema = to_arrow_schema(schema)
        shuffle_schema = StructType(
            [
                readings.schema["subset"],
                *StructType.fromDDL("stretch bigint, block binary"),
            ]
        )
        boundary_schema = StructType.fromDDL(
            "tail binary, first_unit bigint, first_unit_end bigint, last_unit bigint"
        )
        chunk_schema = StructType([*shuffle_schema, *boundary_schema])
        shuffle_arrow_schema = to_arrow_schema(shuffle_schema)
        chunk_arrow_schema = to_arrow_schema(chunk_schema)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for subset, rows in (
                group
                for batch in _coalesce_batches(batches)
                for group in batch.split(SUBSET_KEYS)
            ):
                keys = _sort_keys(rows.columns(_ORDER))
                chunk_ids, row_indices = _group_by_chunk(
                    keys, boundaries.get(subset, keys[:, :0])
                )
                blocks = pack_blocks(
                    pa.table(rows.columns(arrow_schema.names), arrow_schema.names),
                    row_indices,
                )
                yield pa.record_batch(
                    [list(subset) * len(blocks), chunk_ids, blocks],
                    shuffle_arrow_schema,
                )

        def sort_chunk(blocks: pa.Table) -> pa.Table:
            rows = unpack_blocks(blocks["block"].to_pylist(), arrow_schema)
            keys = _sort_keys(rows.select(_ORDER).columns)
            order = np.lexsort(keys[::-1])
            units, cycles = keys[:2, order]
            chunk_row = [blocks[key][0].as_py() for key in _CHUNK_KEYS] + pack_blocks(
                rows, [order, order[-lookback:]]
            )
            chunk_row += [units[0], cycles[units == units[0]][-1], units[-1]]
            return pa.table([[value] for value in chunk_row], chunk_arrow_schema)

        chunks = (
            readings.mapInArrow(pack, shuffle_schema)
            .groupBy(*_CHUNK_KEYS)
            .applyInArrow(sort_chunk, chunk_schema)
        )
        stored = materialize_blocks(chunks, "stretches", _CHUNKS_PER_FILE)
        contexts = stored.selectExpr(
            *SUBSET_KEYS, "stretch + 1 AS stretch", "tail AS context"
        )
        by_engine = stored.groupBy(*SUBSET_KEYS, col("first_unit").alias("last_unit"))
        last_cycles = by_engine.agg(F.max("first_unit_end").alias("last_cycle"))
        joined = join_summary(
            join_summary(stored, contexts, _CHUNK_KEYS),
            last_cycles,
            (*SUBSET_KEYS, "last_unit"),
        )
        return cls(
            joined.select(*SUBSET_KEYS, "context", "block", "last_cycle"),
            ENGINE_KEYS,
            lookback,
            packed=schema,
        )

    @property
    def columns(self) -> list[str]:
        return [*SUBSET_KEYS, *self.packed.names, "rul"]

    def fields(self, names: Sequence[str]) -> list[StructField]:
        schema = StructType([self.rows.schema["subset"], *self.packed]).add(
            "rul", self.packed["cycle"].dataType
        )
        return [StructField(name, schema[name].dataType) for name in names]

    def map(
        self,
        func: Callable[[Iterator[FeatureBatch]], Iterator[pa.RecordBatch]],
        input_names: Iterable[str],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each partition. `input_names` is ignored because each block contains all columns."""
        arrow_schema = to_arrow_schema(self.packed)
        history_keys = self.history_keys
        lookback = self.lookback

        def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[FeatureBatch]:
            for subset, context, block, last_cycle in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                tables = [
                    unpack_blocks([blob.as_py()], arrow_schema)
                    for blob in (context, block)
                    if blob.is_valid
                ]
                rows = _with_rul(pa.concat_tables(tables), last_cycle.as_py())
                rows = rows.append_column("subset", pa.repeat(subset, rows.num_rows))
                for start in range(
                    rows.num_rows - tables[-1].num_rows,
                    rows.num_rows,
                    _ROWS_SCANNED_AT_ONCE,
                ):
                    overlap = min(start, lookback)
                    batch = pa.concat_batches(
                        rows[
                            start - overlap : start + _ROWS_SCANNED_AT_ONCE
                        ].to_batches()
                    )
                    yield FeatureBatch(
                        batch, np.arange(batch.num_rows) >= overlap, history_keys
                    )

        return self.rows.mapInArrow(
            lambda batches: func(unpack_chunks(batches)), schema
        )
