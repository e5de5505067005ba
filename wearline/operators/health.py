"""Engine health scores based on remaining useful life and sensor drift from an early-life baseline.

The scores use a failed engine's full history and must not be used as model features, as they would leak the target.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wearline.functions import scores
from wearline.functions.columns import (
    aggregate_sql,
    array_sql,
    quoted,
    text_literal,
    without_whole_stage_codegen,
)
from wearline.operators.life import add_failure_probability, add_maintenance_buckets
from wearline.operators.ordering import get_last_row
from wearline.operators.skew import GroupSpec, GroupSpecLike, SkewSplit
from wearline.schema import CHANNELS, ENGINE_KEYS, HISTORY_ORDER
from wearline.scratch import materialize

BASELINE_CYCLES = 5

# Schema of the flat table read by BI tools: measures first, then channels.
_DASHBOARD_TYPES = {
    "subset": "string",
    "split": "string",
    "unit": "bigint",
    "cycle": "bigint",
    "rul": "bigint",
    "failure_probability_30": "double",
    "maintenance_due_in_cycles": "bigint",
    "maintenance_bucket": "string",
    "maintenance_flag": "string",
    **dict.fromkeys(
        ("component_health_score", "health_rul", "health_sensor", "sensor_delta_norm"),
        "double",
    ),
    **dict.fromkeys(CHANNELS, "double"),
}
DASHBOARD_COLUMNS = tuple(_DASHBOARD_TYPES)
DASHBOARD_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _DASHBOARD_TYPES.items()
)


def filter_early_life(df: DataFrame, cycles: int = BASELINE_CYCLES) -> DataFrame:
    """Keep rows whose cycle number is at most `cycles`. A history that starts later yields no rows."""
    return df.where(col("cycle") <= cycles)


def early_life_baseline(
    df: DataFrame,
    keys: Sequence[str] = ENGINE_KEYS,
    channels: Sequence[str] = CHANNELS,
    cycles: int = BASELINE_CYCLES,
) -> DataFrame:
    """Aggregate early-life readings per engine into `n_rows` and each channel's mean, `{channel}_baseline`."""
    # Averaging identical values can introduce floating-point error, which would make an engine with
    # constant readings appear to be at peak drift on every cycle.
    mean_exprs = {
        f"{name}_baseline": "if(min({0}) = max({0}), min({0}), avg({0}))".format(
            quoted(name)
        )
        for name in channels
    }
    return aggregate_sql(
        filter_early_life(df, cycles), keys, {"n_rows": "count(*)", **mean_exprs}
    )


def _baseline_vectors(
    df: DataFrame, keys: Sequence[str], channels: Sequence[str], cycles: int
) -> DataFrame:
    vector_expr = array_sql(quoted(f"{name}_baseline") for name in channels)
    return early_life_baseline(df, keys, channels, cycles).selectExpr(
        *map(quoted, keys), f"{vector_expr} AS baseline"
    )


def _join_baseline(
    df: DataFrame, skew_split: SkewSplit, channels: Sequence[str], cycles: int
) -> DataFrame:
    return skew_split.join(df, _baseline_vectors(df, skew_split.keys, channels, cycles))


def _deltas_sql(channels: Sequence[str]) -> dict[str, str]:
    return {
        name: f"({quoted(name)} - baseline[{index}])"
        for index, name in enumerate(channels)
    }


def _norm_sql(channels: Sequence[str]) -> str:
    squares = (f"pow({delta}, 2)" for delta in _deltas_sql(channels).values())
    return (
        without_whole_stage_codegen(f"sqrt({' + '.join(squares)})")
        + " AS sensor_delta_norm"
    )


def add_baseline(
    df: DataFrame,
    by: GroupSpecLike = ENGINE_KEYS,
    channels: Sequence[str] = CHANNELS,
    cycles: int = BASELINE_CYCLES,
) -> DataFrame:
    """Add the engine's early-life means as the array `baseline`, null for an engine without early readings."""
    return GroupSpec.of(df, by).apply(
        df,
        lambda split_df, skew_split: _join_baseline(
            split_df, skew_split, channels, cycles
        ),
    )


def add_baseline_deviation(
    df: DataFrame,
    by: GroupSpecLike = ENGINE_KEYS,
    channels: Sequence[str] = CHANNELS,
    cycles: int = BASELINE_CYCLES,
) -> DataFrame:
    """Add each `{channel}_delta` from the baseline and their Euclidean norm, `sensor_delta_norm`."""
    delta_exprs = (
        f"{delta} AS {quoted(name + '_delta')}"
        for name, delta in _deltas_sql(channels).items()
    )
    return add_baseline(df, by, channels, cycles).selectExpr(
        *map(quoted, df.columns), _norm_sql(channels), *delta_exprs
    )


def add_health_scores(
    df: DataFrame,
    by: GroupSpecLike = ENGINE_KEYS,
    channels: Sequence[str] = CHANNELS,
    cycles: int = BASELINE_CYCLES,
    drift_tolerance: float = 0.0,
) -> DataFrame:
    """Add `rul`, `health_rul`, `sensor_delta_norm`, `health_sensor` and the combined `component_health_score`.

    An engine whose drift never exceeds `drift_tolerance` is treated as having no drift.
    """
    select_exprs = [*map(quoted, df.columns), _norm_sql(channels)]
    group_spec = GroupSpec.of(df, by)
    baselines = _baseline_vectors(df, group_spec.keys, channels, cycles)
    if group_spec.oversized is not None:
        # The skew-split plan joins the baselines three times; materialize them to avoid repeated scans.
        baselines = materialize(baselines, "baselines")

    def add_engine_stats(split_df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        drift_df = skew_split.join(split_df, baselines).selectExpr(*select_exprs)
        return skew_split.attach(
            drift_df,
            _first=F.min("cycle"),
            _last=F.max("cycle"),
            _peak=F.max("sensor_delta_norm"),
        )

    rul = col("_last") - col("cycle")
    score_cols = {
        "rul": rul,
        "health_rul": scores.remaining_life_fraction(rul, col("_last") - col("_first")),
        "health_sensor": scores.sensor_health(
            col("sensor_delta_norm"), col("_peak"), drift_tolerance
        ),
    }
    scored_df = (
        group_spec.apply(df, add_engine_stats)
        .withColumns(score_cols)
        .drop("_first", "_last", "_peak")
    )
    return scored_df.withColumn(
        "component_health_score", (col("health_rul") + col("health_sensor")) / 2.0
    )


def build_dashboard(histories: DataFrame, by: GroupSpecLike = ENGINE_KEYS) -> DataFrame:
    """Build the dashboard table from run-to-failure histories, with one row per reading."""
    return (
        add_health_scores(histories, by)
        .transform(add_failure_probability)
        .transform(add_maintenance_buckets)
        .withColumn("split", lit("train"))
        .selectExpr(*map(quoted, DASHBOARD_COLUMNS))
    )


def final_deviation_drivers(
    readings: DataFrame, top: int = 3, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return the `top` channels that deviate most from the baseline at each engine's last reading.

    `share` is the channel's fraction of the total squared deviation. Magnitudes are compared at nine
    decimal places so that floating-point noise neither counts as a deviation nor breaks a tie.
    """
    baselines = _baseline_vectors(readings, ENGINE_KEYS, channels, BASELINE_CYCLES)
    last_readings = get_last_row(readings, ENGINE_KEYS, HISTORY_ORDER).join(
        baselines, list(ENGINE_KEYS)
    )
    deltas_expr = array_sql(
        f"struct({text_literal(name)} AS channel, {delta} AS delta)"
        for name, delta in _deltas_sql(channels).items()
    )
    sortable_expr = f"transform({deltas_expr}, d -> struct(-abs(round(d.delta, 9)) AS sort_key, d.channel, d.delta))"
    deviations_df = last_readings.selectExpr(
        *ENGINE_KEYS,
        f"sort_array(filter({sortable_expr}, d -> d.sort_key < 0)) AS moved",
    )
    with_total_df = deviations_df.selectExpr(
        "*", "aggregate(moved, 0D, (total, d) -> total + d.delta * d.delta) AS total"
    )
    return with_total_df.selectExpr(
        *ENGINE_KEYS, "total", f"posexplode(slice(moved, 1, {int(top)})) AS (pos, d)"
    ).selectExpr(
        *ENGINE_KEYS,
        "pos + 1 AS driver_rank",
        "d.channel",
        "d.delta",
        "d.delta * d.delta / total AS share",
    )
