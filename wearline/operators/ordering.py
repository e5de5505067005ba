"""Ranking, running aggregates and lookback within groups of any size.

A regular group uses a single window. An oversized group is range-partitioned into segments that are processed
independently; only a partial aggregate or a few lookback rows cross each segment boundary.
The sort keys must define a total order within a group, since tied rows cannot be distinguished or split.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from wearline.operators.skew import GroupSpec, GroupSpecLike, SkewSplit, SplitTransform
from wearline.scratch import materialize

SEGMENT = "_segment"
IS_CONTEXT = "_is_context"

Order = Sequence[str | Column]


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a group's rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, x, acc))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def _assign_segments(df: DataFrame, skew_split: SkewSplit, order: Order) -> DataFrame:
    """Assign segment IDs by range partitioning. Materialized because range boundaries vary between evaluations."""
    partitioned_df = df.repartitionByRange(
        skew_split.groups.segment_count, *skew_split.keys, *order
    )
    return materialize(
        partitioned_df.withColumn(SEGMENT, spark_partition_id()), "segments"
    )


def add_running_aggregates(
    df: DataFrame, by: GroupSpecLike, order: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Add aggregates over each group's rows up to and including the current one."""

    def aggregate_over_window(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return split_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggs.items()
            }
        )

    def aggregate_split(split_df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        if not skew_split.is_oversized:
            return aggregate_over_window(split_df, skew_split.keys)
        split_df = _assign_segments(split_df, skew_split, order)
        segment_keys = [*skew_split.keys, SEGMENT]
        preceding_window = (
            Window.partitionBy(*skew_split.keys)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partials_df = split_df.groupBy(*segment_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        prefix_aggs = struct(
            *(
                agg.aggregate(col(name)).over(preceding_window).alias(name)
                for name, agg in aggs.items()
            )
        )
        # Safe to broadcast: segments are contiguous, so there are fewer rows than segments plus oversized groups.
        prefix_df = broadcast(
            partials_df.select(*segment_keys, prefix_aggs.alias("_carried"))
        )
        combined_cols = {
            name: agg.combine(col("_carried")[name], col(name))
            for name, agg in aggs.items()
        }
        return (
            aggregate_over_window(split_df, segment_keys)
            .join(prefix_df, segment_keys)
            .withColumns(combined_cols)
            .drop("_carried", SEGMENT)
        )

    return GroupSpec.of(df, by).apply(df, aggregate_split)


def add_row_number(
    df: DataFrame, by: GroupSpecLike, order: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1. Unlike `row_number`, the result is not limited to 32 bits."""
    return add_running_aggregates(df, by, order, **{output_col: running_sum(lit(1))})


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int, rank_col: str
) -> DataFrame:
    """Return each group's last `count` rows, ranked in `rank_col` with 1 for the last row.

    Spark applies the window group limit before and after the shuffle, so each input partition emits at most
    `count` rows per group regardless of group size.
    """
    desc_window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order))
    return df.withColumn(rank_col, row_number().over(desc_window)).where(
        col(rank_col) <= count
    )


def get_last_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's last row by `order`."""
    return get_last_rows(df, keys, order, 1, "_recency").drop("_recency")


def _build_lookback_rows(
    segmented_df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of the `lookback` rows preceding each segment, even if they span several short segments."""
    segment_tails = get_last_rows(
        segmented_df, [*keys, SEGMENT], order, lookback, "_recency"
    )
    following_window = (
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(1, lookback)
    )
    target_segments = array_remove(
        collect_set(SEGMENT).over(following_window), col(SEGMENT)
    )
    replicated_df = segment_tails.withColumn("_needed_by", target_segments).withColumn(
        SEGMENT, explode("_needed_by")
    )
    return replicated_df.drop("_recency", "_needed_by")


def partition_and_sort(
    df: DataFrame,
    by: GroupSpecLike,
    order: Sequence[str],
    lookback: int,
    prepare: SplitTransform | None = None,
) -> DataFrame:
    """Repartition and sort so that a sequential scan of a partition reads each row after its predecessors.

    Rows with the same keys and `SEGMENT` are contiguous and sorted. A segment that continues a group starts
    with copies of the preceding `lookback` rows, flagged by `IS_CONTEXT`. `prepare` is a per-group transform
    that reuses the shuffle, such as labelling; it must not move rows between partitions.
    """

    def sort_split(split_df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        if not skew_split.is_oversized:
            split_df = split_df.repartition(*skew_split.keys)
        if prepare:
            split_df = prepare(split_df, skew_split)
        if not skew_split.is_oversized:
            sorted_df = split_df.sortWithinPartitions(*skew_split.keys, *order)
            return sorted_df.withColumns({SEGMENT: lit(-1), IS_CONTEXT: lit(False)})
        segmented_df = _assign_segments(split_df, skew_split, order)
        lookback_df = _build_lookback_rows(
            segmented_df, skew_split.keys, order, lookback
        )
        combined_df = segmented_df.withColumn(IS_CONTEXT, lit(False)).unionByName(
            lookback_df.withColumn(IS_CONTEXT, lit(True))
        )
        return combined_df.repartition(*skew_split.keys, SEGMENT).sortWithinPartitions(
            *skew_split.keys, SEGMENT, *order
        )

    return GroupSpec.of(df, by).apply(df, sort_split)
