"""Rolling means and standard deviations over engine histories.

Spark shuffles and sorts the rows; the statistics are computed on Arrow batches streamed through each task.
Sliding window aggregates would also work, but they recompute every frame row by row for each of 48 columns,
which is several times slower, and they introduce rounding error in the mean of a constant channel.
Batch processing also lets training and scoring consume the features in the Python worker, which avoids
serializing 72 values per row back to the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from wearline.functions.columns import quoted, require_columns
from wearline.functions.feature_names import (
    DEFAULT_WINDOW,
    RollingFeature,
    rolling_feature_names,
)
from wearline.operators.ordering import IS_CONTEXT, SEGMENT, partition_and_sort
from wearline.operators.skew import GroupSpec, GroupSpecLike, SplitTransform
from wearline.schema import CHANNELS, ENGINE_KEYS, HISTORY_ORDER


def trailing_statistics(
    values: np.ndarray, rows_before: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Compute the mean and population standard deviation over up to `window` trailing rows, ignoring NaN.

    `rows_before` is the number of preceding rows in the same history. Sums are centered on the frame's
    latest value for numerical stability, so constant values have a standard deviation of exactly 0.
    """
    is_valid = ~np.isnan(values)
    filled = np.where(is_valid, values, 0.0)
    latest = filled[np.maximum.accumulate(np.arange(len(values)) * is_valid)]
    count = is_valid.astype(float)
    total = np.zeros(len(values))
    sum_squares = np.zeros(len(values))
    for lag in range(1, min(window, int(rows_before.max()) + 1)):
        in_frame = is_valid[:-lag] & (rows_before[lag:] >= lag)
        offset = (filled[:-lag] - latest[lag:]) * in_frame
        count[lag:] += in_frame
        total[lag:] += offset
        sum_squares[lag:] += offset * offset
    divisor = np.maximum(count, 1.0)
    mean_offset = total / divisor
    variance = np.maximum(sum_squares / divisor - mean_offset * mean_offset, 0.0)
    return {
        "mean": np.where(count > 0, latest + mean_offset, np.nan),
        "std": np.sqrt(variance),
    }


def run_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row of each run of equal keys."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[0] = True
    for column in (batch[key] for key in keys):
        is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


class FeatureBatch:
    """A record batch with lazily computed features. Context rows provide lookback and are not output."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        output_mask: np.ndarray | None,
        history_keys: Sequence[str],
    ):
        self._all = batch
        self._own = None if output_mask is None or output_mask.all() else output_mask
        self._history_keys = history_keys
        self._rows_before: np.ndarray | None = None
        self._statistics: dict[tuple[str, int], dict[str, np.ndarray]] = {}

    def __len__(self) -> int:
        return self._all.num_rows if self._own is None else int(self._own.sum())

    def columns(self, names: Sequence[str]) -> list[pa.Array]:
        selected = self._all.select(list(names))
        return (selected if self._own is None else selected.filter(self._own)).columns

    def _numbers(self, column: str) -> np.ndarray:
        return (
            self._all[column].to_numpy(zero_copy_only=False).astype(float, copy=False)
        )

    def _rolling(self, feature: RollingFeature) -> np.ndarray:
        if self._rows_before is None:
            index = np.arange(self._all.num_rows)
            self._rows_before = index - np.maximum.accumulate(
                index * run_start_mask(self._all, self._history_keys)
            )
        cache_key = (feature.channel, feature.window)
        if cache_key not in self._statistics:
            values = self._numbers(feature.channel)
            self._statistics[cache_key] = trailing_statistics(
                values, self._rows_before, feature.window
            )
        return self._statistics[cache_key][feature.statistic]

    def feature(self, name: str) -> np.ndarray:
        """Return a numeric column or rolling feature by name, with NaN for missing values."""
        values = (
            self._numbers(name)
            if name in self._all.schema.names
            else self._rolling(RollingFeature.parse(name))
        )
        return values if self._own is None else values[self._own]

    def matrix(self, names: Sequence[str]) -> np.ndarray:
        """Return a matrix of shape (features, rows), with missing values filled with 0."""
        matrix = np.empty((len(names), len(self)))
        for i, name in enumerate(names):
            matrix[i] = self.feature(name)
        matrix[np.isnan(matrix)] = 0.0
        return matrix

    def split(self, keys: Sequence[str]) -> Iterator[tuple[tuple, FeatureBatch]]:
        """Group by `keys` and yield (group key, batch) pairs. The keys must be constant within a history."""
        indexed = pa.table(self._all.select(list(keys))).append_column(
            "_row", [np.arange(self._all.num_rows)]
        )
        groups = indexed.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "list")]
        )
        group_keys = zip(*(groups[key].to_pylist() for key in keys))
        if groups.num_rows == 1:
            yield next(group_keys), self
            return
        for group_key, row_indices in zip(group_keys, groups["_row_list"]):
            output_mask = (
                None if self._own is None else self._own[row_indices.values.to_numpy()]
            )
            group_batch = FeatureBatch(
                self._all.take(row_indices.values), output_mask, self._history_keys
            )
            if len(group_batch):
                yield group_key, group_batch


def _iter_feature_batches(
    batches: Iterable[pa.RecordBatch], history_keys: Sequence[str], lookback: int
) -> Iterator[FeatureBatch]:
    """Wrap each batch of a partition in a `FeatureBatch`, prepending the previous `lookback` rows as context."""
    context = None
    for batch in batches:
        mask = (
            ~batch[IS_CONTEXT].to_numpy(zero_copy_only=False)
            if lookback
            else np.ones(batch.num_rows, dtype=bool)
        )
        if context is not None:
            mask = np.concatenate([np.zeros(context.num_rows, dtype=bool), mask])
            batch = pa.concat_batches([context, batch])
        if lookback:
            context = batch.slice(max(batch.num_rows - lookback, 0))
        if mask.any():
            yield FeatureBatch(batch, mask, history_keys)


@dataclass(frozen=True)
class FeatureScan:
    """A DataFrame laid out so that tasks can compute features in a single streaming pass."""

    rows: DataFrame
    history_keys: tuple[str, ...] = ()
    lookback: int = 0

    @classmethod
    def ordered(
        cls,
        df: DataFrame,
        window: int,
        by: GroupSpecLike = ENGINE_KEYS,
        order: Sequence[str] = HISTORY_ORDER,
        prepare: SplitTransform | None = None,
    ) -> FeatureScan:
        """Build a scan supporting rolling features up to `window`; `FeatureScan(df)` exposes only existing columns."""
        groups = GroupSpec.of(df, by)
        lookback = max(window - 1, 1)
        return cls(
            partition_and_sort(df, groups, order, lookback, prepare),
            (*groups.keys, SEGMENT),
            lookback,
        )

    @property
    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name not in (SEGMENT, IS_CONTEXT)]

    def fields(self, names: Sequence[str]) -> list[StructField]:
        schema = self.rows.schema
        return [StructField(name, schema[name].dataType) for name in names]

    def map(
        self,
        func: Callable[[Iterator[FeatureBatch]], Iterator[pa.RecordBatch]],
        input_names: Iterable[str],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each partition, pruning columns that are not needed to compute `input_names`."""
        history_keys = self.history_keys
        lookback = self.lookback
        available_cols = self.rows.columns
        required_cols = [*history_keys, IS_CONTEXT] if lookback else []
        for name in input_names:
            rolling = None if name in available_cols else RollingFeature.parse(name)
            required_cols.append(
                rolling.channel
                if rolling and 1 < rolling.window <= lookback + 1
                else name
            )
        require_columns(available_cols, required_cols)
        pruned = self.rows.selectExpr(*map(quoted, dict.fromkeys(required_cols)))
        return pruned.mapInArrow(
            lambda batches: func(
                _iter_feature_batches(batches, history_keys, lookback)
            ),
            schema,
        )

    def select(self, columns: Sequence[str], features: Sequence[str]) -> DataFrame:
        """Return `columns` followed by the named features."""

        def append_features(
            batches: Iterator[FeatureBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                feature_arrays = [
                    pa.array(batch.feature(name), from_pandas=True) for name in features
                ]
                yield pa.record_batch(
                    [*batch.columns(columns), *feature_arrays], [*columns, *features]
                )

        feature_fields = [StructField(name, DoubleType()) for name in features]
        return self.map(
            append_features,
            [*columns, *features],
            StructType([*self.fields(columns), *feature_fields]),
        )


def add_rolling_features(
    df: DataFrame,
    window: int = DEFAULT_WINDOW,
    by: GroupSpecLike = ENGINE_KEYS,
    order: Sequence[str] = HISTORY_ORDER,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Add `{channel}_roll_mean_{window}` and `{channel}_roll_std_{window}` for each channel.

    The window frame is the current row and up to `window - 1` preceding rows, regardless of gaps in cycles.
    Missing values are ignored. A frame with no values has a null mean and a standard deviation of 0.
    """
    feature_names = rolling_feature_names(window, channels)
    return FeatureScan.ordered(df, window, by, order).select(df.columns, feature_names)
