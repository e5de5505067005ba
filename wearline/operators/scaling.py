"""Z-score standardization with statistics that can be saved and applied to other tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    stddev_pop,
    struct,
    when,
)

from wearline.functions.columns import (
    array_sql,
    name_channels,
    quoted,
    require_columns,
    unpivot_channels,
    text_literal,
    without_whole_stage_codegen,
)
from wearline.operators.lookups import compute_once, collect_bounded, join_summary
from wearline.schema import CHANNELS, SUBSET_KEYS

# A column with a standard deviation at or below this threshold is treated as constant and divided by 1.
EPSILON = 1e-12


def divisor(stddev: Column | str, epsilon: float = EPSILON) -> Column:
    """Return the z-score denominator: `abs(stddev)` if it exceeds `epsilon`, otherwise 1."""
    return when(F.abs(stddev) > epsilon, F.abs(stddev)).otherwise(1.0)


def column_statistics(
    df: DataFrame,
    columns: Sequence[str] = CHANNELS,
    keys: Sequence[str] = SUBSET_KEYS,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Compute counts, mean and population standard deviation per group and column (`channel`)."""
    require_columns(df.columns, columns)
    # Special-case constant columns so that rounding error cannot affect their mean or standard deviation.
    all_equal = F.min("value") == F.max("value")
    statistics = (
        unpivot_channels(df, keys, columns)
        .groupBy(*keys, "place")
        .agg(
            count("value").alias("n_values"),
            (count("*") - count("value")).alias("n_missing"),
            when(all_equal, F.min("value")).otherwise(avg("value")).alias("mean_value"),
            when(all_equal, 0.0).otherwise(stddev_pop("value")).alias("std_value"),
        )
    )
    is_constant = (col("std_value") <= epsilon).eqNullSafe(True)
    return name_channels(statistics, columns).withColumn("is_constant", is_constant)


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns using the per-group means and raw standard deviations from `column_statistics`."""

    statistics: DataFrame
    columns: tuple[str, ...]
    keys: tuple[str, ...] = SUBSET_KEYS
    epsilon: float = EPSILON

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = CHANNELS,
        keys: Sequence[str] = SUBSET_KEYS,
        epsilon: float = EPSILON,
    ) -> Scaler:
        return cls(
            compute_once(column_statistics(df, columns, keys, epsilon)),
            tuple(columns),
            tuple(keys),
            epsilon,
        )

    @classmethod
    def from_table(
        cls,
        statistics: DataFrame,
        keys: Sequence[str] = SUBSET_KEYS,
        epsilon: float = EPSILON,
    ) -> Scaler:
        """Create a scaler from the saved `statistics` of an earlier fit."""
        columns = sorted(
            row.channel
            for row in collect_bounded(
                statistics.select("channel").distinct(), "scaled columns"
            )
        )
        return cls(statistics, tuple(columns), tuple(keys), epsilon)

    def scales(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per group with the arrays `_mean` and `_divisor`, in the order of `columns`."""
        entry = struct(
            "channel",
            struct("mean_value", divisor("std_value", self.epsilon).alias("divisor")),
        )
        group_stats = self.statistics.groupBy(*self.keys).agg(
            map_from_entries(collect_list(entry)).alias("known")
        )
        lookup_sql = (
            f"transform({array_sql(map(text_literal, columns))}, name -> known[name])"
        )
        scale_exprs = (
            f"{lookup_sql}.mean_value AS _mean",
            f"{lookup_sql}.divisor AS _divisor",
        )
        return group_stats.selectExpr(*map(quoted, self.keys), *scale_exprs)

    def transform(
        self, df: DataFrame, columns: Sequence[str] | None = None, finish: str = "{z}"
    ) -> DataFrame:
        """Replace columns with z-scores. The result is null if the value is null or its group has no statistics.

        `finish` is a SQL template for post-processing each z-score, with `{z}` as the placeholder.
        """
        columns = list(self.columns if columns is None else columns)
        require_columns(self.columns, columns, "the statistics")
        require_columns(df.columns, columns)
        joined = join_summary(df, self.scales(columns), self.keys)

        select_exprs = {name: quoted(name) for name in df.columns}
        for i, name in enumerate(columns):
            z_score = finish.replace(
                "{z}", f"({quoted(name)} - _mean[{i}]) / _divisor[{i}]"
            )
            select_exprs[name] = (
                f"{z_score if i else without_whole_stage_codegen(z_score)} AS {quoted(name)}"
            )
        return joined.selectExpr(*select_exprs.values())

    def add_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Standardize all fitted columns and assemble them into an array, imputing missing values with the mean."""
        z_scores = self.transform(df, finish="coalesce({z}, 0D)")
        return z_scores.withColumn(
            output_col, expr(array_sql(map(quoted, self.columns)))
        )
