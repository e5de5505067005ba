"""Fleet-wide channel statistics: quantiles, correlation with wear and in-service drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    floor,
    max_by,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from wearline.functions.columns import (
    aggregate_sql,
    name_channels,
    quoted,
    unpivot_channels,
)
from wearline.operators.lookups import join_summary
from wearline.operators.ordering import add_running_aggregates, running_sum
from wearline.operators.scaling import divisor
from wearline.schema import CHANNELS, ENGINE_KEYS, SUBSET_KEYS
from wearline.scratch import materialize

_SUBSET_CHANNEL = (*SUBSET_KEYS, "place")
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def channel_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    channels: Sequence[str] = CHANNELS,
    sketch_size: int = 8192,
) -> DataFrame:
    """Compute approximate quantiles per subset and channel. Each estimate is an observed value.

    KLL sketches of the default size keep the rank error near 0.03%. They are merged in two stages, so that
    no single task has to merge a sketch from every input partition.
    """
    sketch_sql = "if(count({0}) > 0, kll_sketch_agg_double({0}, {1}), NULL)"
    bucketed = readings.withColumn("_lane", floor(spark_partition_id() / 256))
    partial = aggregate_sql(
        bucketed,
        [*SUBSET_KEYS, "_lane"],
        {c: sketch_sql.format(quoted(c), sketch_size) for c in channels},
    )
    merged = aggregate_sql(
        unpivot_channels(partial, SUBSET_KEYS, channels, "sketch"),
        _SUBSET_CHANNEL,
        {
            "sketch": f"if(count(sketch) > 0, kll_merge_agg_double(sketch, {sketch_size}), NULL)"
        },
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {q}D) AS {quoted(name)}"
        for name, q in quantiles.items()
    )
    count = "coalesce(kll_sketch_get_n_double(sketch), 0L) AS n_values"
    return name_channels(
        merged.selectExpr(*_SUBSET_CHANNEL, count, *estimates), channels
    )


def wear_correlation(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute each channel's correlation with remaining life, averaged over the engines in each subset.

    Within an engine, remaining life decreases by one per cycle, so correlating with the negated cycle
    gives the same result and needs no label. Engines where either variable is constant are excluded.
    """
    correlation = "-try_divide(covar_pop(value, cycle), stddev_pop(value) * stddev_pop(valued_cycle))"
    has_variance = "min(value) < max(value) AND min(valued_cycle) < max(valued_cycle)"
    unpivoted = unpivot_channels(readings, (*ENGINE_KEYS, "cycle"), channels)
    per_engine = aggregate_sql(
        unpivoted.withColumn(
            "valued_cycle", when(col("value").isNotNull(), col("cycle"))
        ),
        (*ENGINE_KEYS, "place"),
        {"corr": f"if({has_variance}, {correlation}, NULL)"},
    )
    means = per_engine.groupBy(*_SUBSET_CHANNEL).agg(
        F.count("corr").alias("n_engines"),
        avg("corr").alias("mean_corr"),
        avg(F.abs("corr")).alias("mean_abs_corr"),
    )
    return name_channels(means, channels)


def drift(
    train: DataFrame, service: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Measure distribution drift from `train` to `service` per subset and channel.

    `mean_shift` is in training standard deviations; `ks_distance` is the exact Kolmogorov-Smirnov
    statistic. Both are computed from counts per distinct value, as quantised sensors have low cardinality.
    """
    columns = [*SUBSET_KEYS, *map(quoted, channels)]
    combined = train.selectExpr(*columns, "true AS is_train").union(
        service.selectExpr(*columns, "false AS is_train")
    )
    counts = materialize(
        unpivot_channels(combined, (*SUBSET_KEYS, "is_train"), channels)
        .groupBy(*_SUBSET_CHANNEL, "value")
        .agg(
            expr("count(value) FILTER (WHERE is_train) AS in_train"),
            expr("count(value) FILTER (WHERE NOT is_train) AS in_service"),
        ),
        "value-counts",
    )
    value = col("value")
    totals = counts.groupBy(*_SUBSET_CHANNEL).agg(
        F.sum("in_train").alias("n_train"),
        F.sum("in_service").alias("n_service"),
        # Centre values on the training mode, so a constant channel sums to exactly zero.
        max_by(value, "in_train").alias("origin"),
    )
    cumulative = add_running_aggregates(
        counts,
        _SUBSET_CHANNEL,
        ["value"],
        train_so_far=running_sum(col("in_train")),
        service_so_far=running_sum(col("in_service")),
    )

    def fraction(count_column: str, total_column: str) -> Column:
        return try_divide(col(count_column), col(total_column))

    offset = value - col("origin")
    train_mean = F.sum(offset * fraction("in_train", "n_train"))
    train_std = sqrt(
        F.abs(
            F.sum(offset * offset * fraction("in_train", "n_train"))
            - train_mean * train_mean
        )
    )
    shift = F.sum(offset * fraction("in_service", "n_service")) - train_mean
    return (
        join_summary(cumulative, totals, _SUBSET_CHANNEL)
        .groupBy(*_SUBSET_CHANNEL, "n_train", "n_service")
        .agg(
            (shift / divisor(train_std)).alias("mean_shift"),
            F.max(
                F.abs(
                    fraction("train_so_far", "n_train")
                    - fraction("service_so_far", "n_service")
                )
            ).alias("ks_distance"),
        )
        .transform(name_channels, channels)
    )
