"""Skew handling that keeps per-group operations parallel when a few groups dominate a table.

Most engines have a few hundred readings, so one shuffle by engine and a window function work best. A test rig
can have a third of all rows, which a window would process in a single task. `GroupSpec` detects such groups
in one pass over the key columns and uses a different plan for their rows:

* aggregates are reduced map-side and broadcast back, so the rows themselves are not shuffled;
* order-dependent operations run on range-partitioned segments (see `wearline.operators.ordering`).

A group is oversized if it would fill more than half of an average shuffle partition. There can be at most
twice as many such groups as shuffle partitions, which bounds everything collected or broadcast here,
regardless of data size. Group keys must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, desc

from wearline.functions.columns import quoted

MIN_ROWS_SETTING = "spark.wearline.minOversizedRows"
DEFAULT_MIN_ROWS = 50_000
# Keep segments well below the size threshold so that they stay balanced after hash partitioning.
_SEGMENTS_PER_LIMIT = 4
_MAX_KEY_RANGES = 32


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_by_key_ranges(df: DataFrame, keys: pa.Table) -> DataFrame:
    """Apply range filters implied by a join with `keys`. Unlike the join, they push down to the scan to skip pages."""
    for name, values in zip(keys.column_names, keys.columns):
        if pa.types.is_integer(values.type) and values.null_count < len(values):
            df = df.where(
                " OR ".join(
                    f"{quoted(name)} BETWEEN {low} AND {high}"
                    for low, high in _covering_ranges(values)
                )
            )
        else:
            bounds = pc.min_max(values).as_py()
            df = df.where(col(name).between(bounds["min"], bounds["max"]))
    return df


def _covering_ranges(integers: pa.ChunkedArray) -> list[tuple[int, int]]:
    """Return up to `_MAX_KEY_RANGES` inclusive ranges covering all the integers, split at the largest gaps."""
    values = np.unique(integers.drop_null().to_numpy())
    gaps = np.diff(values.astype(float))
    gap_indices = np.argsort(-gaps)[
        : min(_MAX_KEY_RANGES - 1, np.count_nonzero(gaps > 1))
    ]
    return [(part[0], part[-1]) for part in np.split(values, np.sort(gap_indices) + 1)]


@dataclass(frozen=True, eq=False)
class GroupSpec:
    """A table's grouping keys and the groups that are too large for a single task.

    `GroupSpec(keys)` assumes no skew; `GroupSpec.of` detects it from the data. The result is also valid for
    any table with fewer rows per group, so it can be reused across steps.
    """

    keys: tuple[str, ...]
    oversized: pa.Table | None = None
    segment_count: int = 0

    @classmethod
    def of(cls, df: DataFrame, by: GroupSpecLike) -> GroupSpec:
        if isinstance(by, GroupSpec):
            return by
        keys = tuple(by)
        min_rows = int(
            df.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))
        )
        max_groups = 2 * shuffle_partitions(df.sparkSession)
        group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
        top_groups = (
            group_sizes.where(col("_rows") > min_rows)
            .orderBy(desc("_rows"))
            .limit(max_groups)
            .toArrow()
        )
        if top_groups.num_rows == 0:
            return cls(keys)
        threshold = max(min_rows, math.ceil(df.count() / max_groups))
        top_groups = top_groups.filter(pc.field("_rows") > threshold)
        if top_groups.num_rows == 0:
            return cls(keys)
        num_oversized_rows = pc.sum(top_groups["_rows"]).as_py()
        return cls(
            keys,
            top_groups.select(keys),
            math.ceil(_SEGMENTS_PER_LIMIT * num_oversized_rows / threshold),
        )

    def apply(self, df: DataFrame, transform: SplitTransform) -> DataFrame:
        """Apply `transform` separately to regular and oversized groups, and union the results."""
        regular = SkewSplit(self, is_oversized=False)
        result = transform(regular.select(df), regular)
        if self.oversized is None:
            return result
        oversized = SkewSplit(self, is_oversized=True)
        return result.unionByName(transform(oversized.select(df), oversized))

    def join(self, df: DataFrame, summary: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to `summary`, which must have at most one row per group."""
        return self.apply(
            df, lambda split_df, split: split.join(split_df, summary, how)
        )


@dataclass(frozen=True)
class SkewSplit:
    """Either the regular or the oversized groups of a table, with the matching join and aggregation strategy."""

    groups: GroupSpec
    is_oversized: bool

    @property
    def keys(self) -> list[str]:
        return list(self.groups.keys)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the groups in this split."""
        oversized = self.groups.oversized
        if oversized is None:
            return df
        keys_df = broadcast(df.sparkSession.createDataFrame(oversized))
        if not self.is_oversized:
            return df.join(keys_df, self.keys, "left_anti")
        return filter_by_key_ranges(df, oversized).join(keys_df, self.keys, "left_semi")

    def join(self, df: DataFrame, summary: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to `summary`, which must have at most one row per group."""
        if self.is_oversized:
            summary = broadcast(self.select(summary))
        return df.join(summary, self.keys, how)

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        if self.is_oversized:
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            return df.join(
                broadcast(df.groupBy(*self.keys).agg(*agg_exprs)), self.keys, "left"
            )
        group_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )


GroupSpecLike = GroupSpec | Sequence[str]
SplitTransform = Callable[[DataFrame, SkewSplit], DataFrame]
