"""Means and centred cross-product sums: the sufficient statistics for fitting a linear model.

Each task aggregates its batches into one small matrix per group, and these partial results are merged in two
stages. Merging centred sums (Chan, Golub and LeVeque, 1979) avoids the catastrophic cancellation of raw sums of
squares and gives a constant feature a variance of exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, size, spark_partition_id, sqrt, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.operators.rolling import FeatureBatch, FeatureScan
from wearline.operators.scaling import EPSILON, divisor

MOMENTS_DDL = "n_rows bigint, means array<double>, products array<double>"
_TASKS_PER_MERGE = 256
# A task flushes its partial aggregates once it has buffered more groups than this.
_MAX_BUFFERED_GROUPS = 256


@dataclass(frozen=True)
class Moments:
    n_rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, counts: np.ndarray | None = None) -> Moments:
        """Compute moments from a matrix of shape (n_variables, n_rows), with optional frequency weights `counts`."""
        centred = matrix - matrix[:, :1]
        shift = np.average(centred, axis=1, weights=counts)
        centred -= shift[:, None]
        if counts is None:
            return cls(matrix.shape[1], matrix[:, 0] + shift, centred @ centred.T)
        return cls(
            int(counts.sum()), matrix[:, 0] + shift, (centred * counts) @ centred.T
        )

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row_index: int) -> Moments:
        means, products = (
            table[name][row_index].values.to_numpy() for name in ("means", "products")
        )
        return cls(
            table["n_rows"][row_index].as_py(),
            means,
            products.reshape(len(means), len(means)),
        )

    def record(self) -> dict:
        return {
            "n_rows": self.n_rows,
            "means": self.means,
            "products": self.products.ravel(),
        }

    def __add__(self, other: Moments) -> Moments:
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        correction = np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        return Moments(
            n_rows,
            self.means + delta * (other.n_rows / n_rows),
            self.products + other.products + correction,
        )

    def pick(self, indices: Sequence[int]) -> Moments:
        return Moments(
            self.n_rows,
            self.means[list(indices)],
            self.products[np.ix_(indices, indices)],
        )

    def divisors(self, epsilon: float = EPSILON) -> np.ndarray:
        """Return population standard deviations, with 1 for constant variables."""
        stddevs = np.sqrt(np.maximum(np.diag(self.products), 0.0) / self.n_rows)
        return np.where(stddevs > epsilon, stddevs, 1.0)


def iter_keyed_moments(
    tables: Iterable[pa.Table | pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Moments]]:
    """Yield (key, moments) pairs from the rows of a `group_moments` table inside a task."""
    for table in tables:
        for row_index in range(table.num_rows):
            yield tuple(
                table[key][row_index].as_py() for key in keys
            ), Moments.from_row(table, row_index)


def _aggregate_partial_moments(
    partials: Iterable[tuple[tuple, Moments]], keys: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple, Moments] = {}

    def flush() -> pa.RecordBatch:
        records = [
            {**dict(zip(keys, key)), **totals.pop(key).record()} for key in list(totals)
        ]
        return pa.RecordBatch.from_pylist(records, schema)

    for key, moments in partials:
        totals[key] = totals[key] + moments if key in totals else moments
        if len(totals) > _MAX_BUFFERED_GROUPS:
            yield flush()
    if totals:
        yield flush()


def merge_moments(
    partials: DataFrame, keys: Sequence[str], salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial moments grouped by `keys` and `salt_cols`, dropping the salt columns from the result."""
    schema = partials.select(*keys, "n_rows", "means", "products").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_group(group: pa.Table) -> pa.Table:
        # Merge retractions (negative row counts) last so that the running row count never reaches zero.
        sorted_group = group.sort_by([("n_rows", "descending")])
        return pa.Table.from_batches(
            _aggregate_partial_moments(
                iter_keyed_moments([sorted_group], keys), keys, arrow_schema
            )
        )

    return partials.groupBy(*keys, *salt_cols).applyInArrow(merge_group, schema)


def negate_moments(moments: DataFrame) -> DataFrame:
    """Convert moments to retractions, which `merge_moments` subtracts from a total."""
    return moments.withColumns(
        {"n_rows": -col("n_rows"), "products": transform("products", lambda x: -x)}
    )


def with_divisors(moments: DataFrame) -> DataFrame:
    """Add a `divisors` array column to a moments table, computed as in `Moments.divisors`."""

    def compute_divisor(_, index):
        return divisor(
            sqrt(col("products")[index * (size("means") + 1)] / col("n_rows"))
        )

    return moments.withColumn("divisors", transform("means", compute_divisor))


def group_moments(
    scan: FeatureScan,
    keys: Sequence[str],
    feature_names: Sequence[str],
    counts: str | None = None,
) -> DataFrame:
    """Compute the moments of `feature_names` as one `MOMENTS_DDL` row per group, filling missing values with 0."""
    schema = StructType([*scan.fields(keys), *StructType.fromDDL(MOMENTS_DDL)])
    arrow_schema = to_arrow_schema(schema)

    def compute_partial_moments(
        batches: Iterator[FeatureBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            (
                key,
                Moments.of(
                    rows.matrix(feature_names), rows.feature(counts) if counts else None
                ),
            )
            for batch in batches
            for key, rows in batch.split(keys)
        )
        return _aggregate_partial_moments(partials, keys, arrow_schema)

    task_moments = scan.map(
        compute_partial_moments,
        [*keys, *feature_names, *([counts] if counts else [])],
        schema,
    )
    salted = task_moments.withColumn(
        "_lane", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    return merge_moments(merge_moments(salted, keys, ["_lane"]), keys)
