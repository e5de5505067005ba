"""Aggregations for fleet charts. Unless stated otherwise, the input is a dashboard table or any table with
the columns added by `add_health_scores` and `add_failure_probability`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    percentile_approx,
    row_number,
    when,
)

from wearline.functions.scores import BUCKETS, NO_BUCKET, Bucket, maintenance_bucket
from wearline.operators.lookups import join_summary
from wearline.operators.ordering import add_row_number, get_last_row
from wearline.schema import ENGINE_KEYS, HISTORY_ORDER, SUBSET_KEYS
from wearline.scratch import materialize

HEALTH = "component_health_score"
RISK = "failure_probability_30"
# Mathematically equal means can differ by floating-point error; differences below this precision are ties.
_ROUNDING_DECIMALS = 9


def _health_column(bucket: Bucket) -> str:
    return f"health_{bucket.slug}"


def summarize_engines(
    dashboard: DataFrame, as_of_cycle: int | None = None
) -> DataFrame:
    """Compute the per-engine means used by the charts, optionally limited to cycles up to `as_of_cycle`."""
    if as_of_cycle is not None:
        dashboard = dashboard.where(col("cycle") <= as_of_cycle)
    bucket_aggs = (
        expr(
            f"avg({HEALTH}) FILTER (WHERE rul BETWEEN {b.low} AND {b.high}) AS {_health_column(b)}"
        )
        for b in BUCKETS
    )
    return dashboard.groupBy(*ENGINE_KEYS).agg(
        count("*").alias("n_rows"),
        avg(HEALTH).alias("mean_health"),
        avg(RISK).alias("mean_failure_probability"),
        avg("rul").alias("mean_rul"),
        avg("health_rul").alias("mean_health_rul"),
        *bucket_aggs,
    )


def scorecard(engines: DataFrame) -> DataFrame:
    """Select mean health, risk and remaining useful life from the output of `summarize_engines`."""
    return engines.select(
        *ENGINE_KEYS, "n_rows", "mean_health", "mean_failure_probability", "mean_rul"
    )


def overview(engines: DataFrame) -> DataFrame:
    """Compare each engine's health with its subset's range and mean. Expects the output of `summarize_engines`."""
    health_df = materialize(
        engines.select(*ENGINE_KEYS, "mean_health"), "engine-health"
    )
    fleet_stats = health_df.groupBy(*SUBSET_KEYS).agg(
        F.min("mean_health").alias("fleet_min"),
        avg("mean_health").alias("fleet_mean"),
        F.max("mean_health").alias("fleet_max"),
    )
    return join_summary(health_df, fleet_stats, SUBSET_KEYS).withColumn(
        "gap_to_fleet", col("mean_health") - col("fleet_mean")
    )


def heatmap(engines: DataFrame) -> DataFrame:
    """Return mean health by engine and bucket, with `sort_pos` 1 for each subset's most urgent engine.

    Expects the output of `summarize_engines`.
    """
    bucket_cols = [_health_column(bucket) for bucket in BUCKETS]
    heatmap_df = materialize(
        engines.select(*ENGINE_KEYS, "mean_health_rul", "mean_rul", *bucket_cols),
        "heatmap",
    )
    sort_keys = [F.round("mean_health_rul", _ROUNDING_DECIMALS), "mean_rul", "unit"]
    return add_row_number(heatmap_df, SUBSET_KEYS, sort_keys, "sort_pos").select(
        *ENGINE_KEYS, "sort_pos", "mean_health_rul", *bucket_cols
    )


def divergence(
    engines: DataFrame, min_health: float | None = None, min_risk: float | None = None
) -> DataFrame:
    """Flag engines that have both a high health score and a high failure risk.

    Expects the output of `summarize_engines`. Both thresholds default to the mean of the engine's subset.
    """

    def resolve_threshold(override: float | None, metric_col: str) -> Column:
        return avg(metric_col) if override is None else lit(float(override))

    def meets_threshold(metric_col: str, threshold_col: str) -> Column:
        return (
            col(metric_col) >= col(threshold_col) - 10.0**-_ROUNDING_DECIMALS
        ).eqNullSafe(True)

    means = materialize(
        engines.select(*ENGINE_KEYS, "mean_health", "mean_failure_probability"),
        "engine-means",
    )
    thresholds = means.groupBy(*SUBSET_KEYS).agg(
        resolve_threshold(min_health, "mean_health").alias("min_health"),
        resolve_threshold(min_risk, "mean_failure_probability").alias("min_risk"),
    )
    return join_summary(means, thresholds, SUBSET_KEYS).withColumn(
        "is_divergent",
        meets_threshold("mean_health", "min_health")
        & meets_threshold("mean_failure_probability", "min_risk"),
    )


def degradation_velocity(engines: DataFrame) -> DataFrame:
    """Compute the health drop between the last two buckets before failure.

    Expects the output of `summarize_engines`. A large drop indicates sudden degradation.
    """
    last_col = _health_column(BUCKETS[0])
    previous_col = _health_column(BUCKETS[1])
    return engines.select(
        *ENGINE_KEYS,
        previous_col,
        last_col,
        (col(previous_col) - col(last_col)).alias("health_drop"),
    )


def _bucketed_health(dashboard: DataFrame) -> DataFrame:
    in_range_df = dashboard.where(
        col("rul").between(BUCKETS[0].low, BUCKETS[-1].high) & col(HEALTH).isNotNull()
    )
    return in_range_df.withColumn("maintenance_bucket", maintenance_bucket(col("rul")))


def concern_threshold(dashboard: DataFrame) -> DataFrame:
    """Compute mean health per subset and bucket, flagging the bucket with the largest drop from the previous one."""
    bucket_stats = (
        _bucketed_health(dashboard)
        .groupBy(*SUBSET_KEYS, "maintenance_bucket")
        .agg(avg(HEALTH).alias("mean_health"), F.min("rul").alias("from_rul"))
    )
    # These window partitions are small: at most six rows per subset.
    rul_window = Window.partitionBy(*SUBSET_KEYS).orderBy(desc("from_rul"))
    health_drop_window = Window.partitionBy(*SUBSET_KEYS).orderBy(
        F.round("health_drop", 12).desc_nulls_last(), desc("from_rul")
    )
    return (
        bucket_stats.withColumn(
            "health_drop", lag("mean_health").over(rul_window) - col("mean_health")
        )
        .withColumn(
            "is_threshold",
            (row_number().over(health_drop_window) == 1)
            & col("health_drop").isNotNull(),
        )
        .drop("from_rul")
    )


def health_bands(dashboard: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the 10th, 50th and 90th health percentiles per subset and bucket (rank error 1/`accuracy`)."""
    return (
        _bucketed_health(dashboard)
        .groupBy(*SUBSET_KEYS, "maintenance_bucket")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(HEALTH, [0.1, 0.5, 0.9], accuracy).alias("at"),
        )
        .selectExpr(
            *SUBSET_KEYS,
            "maintenance_bucket",
            "n_values",
            "at[0] AS p10",
            "at[1] AS p50",
            "at[2] AS p90",
        )
    )


def status_as_of(scored_readings: DataFrame, as_of_cycle: int) -> DataFrame:
    """Return the latest scores of engines still in service at `as_of_cycle`, ranked by maintenance priority."""
    in_service_df = scored_readings.where(
        (col("cycle") <= as_of_cycle) & (col("cycle") + col("rul") > as_of_cycle)
    )
    latest_df = get_last_row(in_service_df, ENGINE_KEYS, HISTORY_ORDER)
    status_df = materialize(
        latest_df.select(
            *ENGINE_KEYS, "cycle", "rul", col(HEALTH).alias("health"), RISK
        ),
        "status",
    )
    return add_row_number(status_df, SUBSET_KEYS, ["rul", "unit"], "priority")


def maintenance_load(histories: DataFrame, as_of_cycle: int) -> DataFrame:
    """Count engines per subset and bucket at `as_of_cycle`. Needs only the key columns of run-to-failure histories."""
    cycle = col("cycle")
    rul = F.max(cycle) - F.max(when(cycle <= as_of_cycle, cycle))
    return (
        histories.groupBy(*ENGINE_KEYS)
        .agg(rul.alias("rul"))
        .where(col("rul").isNotNull())
        .groupBy(
            *SUBSET_KEYS,
            maintenance_bucket(col("rul"), NO_BUCKET).alias("maintenance_bucket"),
        )
        .agg(count("*").alias("n_engines"))
    )
