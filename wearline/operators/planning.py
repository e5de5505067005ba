"""Maintenance planning based on predicted remaining useful life (`pred_rul`)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
)

from wearline.functions.scores import is_due
from wearline.operators.life import add_failure_probability, add_maintenance_buckets
from wearline.operators.ordering import (
    add_row_number,
    add_running_aggregates,
    running_min,
    running_sum,
)
from wearline.operators.skew import GroupSpec, GroupSpecLike
from wearline.schema import ENGINE_KEYS, SUBSET_KEYS
from wearline.scratch import materialize


def build_prediction_dashboard(predictions: DataFrame) -> DataFrame:
    """Add the dashboard's failure probability and maintenance columns, using predicted instead of actual RUL."""
    return add_maintenance_buckets(
        add_failure_probability(predictions, rul="pred_rul"), rul="pred_rul"
    )


def select_most_urgent(latest_predictions: DataFrame, count: int = 25) -> DataFrame:
    """Return the `count` engines with the lowest predicted RUL, ranked in `priority`."""
    sort_keys = ["pred_rul", *ENGINE_KEYS]
    most_urgent_df = latest_predictions.orderBy(*sort_keys).limit(count)
    return most_urgent_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("priority"), "*"
    )


def stagger_maintenance(
    latest_predictions: DataFrame, cycles_per_slot: int = 10, fleet_slots: int = 15
) -> DataFrame:
    """Assign each engine to the latest hangar slot with spare capacity, no later than its due slot.

    Slot capacity is the fleet size divided by `fleet_slots`, rounded up. Engines are assigned in descending
    order of due slot; a negative `planned_slot` means that demand exceeds hangar capacity.

    This greedy assignment has a closed form. Number all hangar positions chronologically. Engines due in the
    same slot take consecutive descending positions, starting at the slot's last position or, if it is taken,
    just below those already assigned. So position + engines assigned so far is a running minimum over due slots.
    """
    due_slot = floor(greatest("pred_rul", lit(0.0)) / cycles_per_slot)
    engines = materialize(
        latest_predictions.select(*ENGINE_KEYS, due_slot.alias("due_slot")), "due-slots"
    )
    capacity = max(math.ceil(engines.count() / fleet_slots), 1)

    demand_df = (
        engines.groupBy("due_slot")
        .agg(F.count("*").alias("n_due"))
        .withColumn("hangar", lit(0))
    )
    hangar_group = GroupSpec.of(demand_df, ["hangar"])
    latest_first = [desc("due_slot")]
    cumulative_demand_df = add_running_aggregates(
        demand_df, hangar_group, latest_first, served=running_sum(col("n_due"))
    )
    already_assigned = col("served") - col("n_due")
    slot_end = (col("due_slot").cast("decimal(20, 0)") + 1) * capacity
    running_min_df = add_running_aggregates(
        cumulative_demand_df,
        hangar_group,
        latest_first,
        reach=running_min(slot_end + already_assigned),
    )
    upper_bounds_df = running_min_df.select(
        "due_slot", (col("reach") - already_assigned).alias("ceiling")
    )

    slot_groups = GroupSpec.of(engines, ["due_slot"])
    ranked_df = slot_groups.join(
        add_row_number(engines, slot_groups, ENGINE_KEYS, "turn"), upper_bounds_df
    )
    position = col("ceiling") - col("turn")
    planned_slot = ((position - pmod(position, capacity)) / capacity).cast("bigint")
    return ranked_df.select(
        *ENGINE_KEYS, "due_slot", planned_slot.alias("planned_slot")
    )


def _summarize_due_runs(
    predictions: DataFrame, by: GroupSpecLike, order: Sequence[str]
) -> DataFrame:
    """Summarize runs of consecutive due readings (gaps and islands), starting a new group at each non-due reading.

    `calm_after` counts the subsequent non-due readings; it is 0 for a run that is still open.
    """
    flagged_df = predictions.withColumn("due", is_due(col("pred_rul")))
    desc_order = [desc(name) for name in order]
    with_run_id_df = add_running_aggregates(
        flagged_df, by, desc_order, calm_after=running_sum((~col("due")).cast("int"))
    )
    due_cycle = when(col("due"), col("cycle"))
    return with_run_id_df.groupBy(*ENGINE_KEYS, "calm_after").agg(
        F.min(due_cycle).alias("first_due"),
        F.max(due_cycle).alias("last_due"),
        F.count(due_cycle).alias("n_due"),
        F.max("cycle").alias("last_seen"),
    )


def due_alerts(
    predictions: DataFrame, by: GroupSpecLike = ENGINE_KEYS, min_readings: int = 3
) -> DataFrame:
    """Return one alert per run of at least `min_readings` consecutive due predictions. Expects one row per cycle."""
    due_runs = _summarize_due_runs(predictions, by, ["cycle"]).where(
        col("n_due") >= min_readings
    )
    return due_runs.selectExpr(
        *ENGINE_KEYS,
        "first_due AS first_cycle",
        "last_due AS last_cycle",
        "n_due AS n_readings",
        "calm_after = 0 AS is_open",
    )


def warning_lead_time(
    predictions: DataFrame, order: Sequence[str], by: GroupSpecLike = ENGINE_KEYS
) -> DataFrame:
    """Compute each failed engine's lead time from first due prediction to failure, and count retracted warnings."""
    is_retracted = (col("n_due") > 0) & (col("calm_after") > 0)
    return (
        _summarize_due_runs(predictions, by, order)
        .groupBy(*ENGINE_KEYS)
        .agg(
            F.max("last_seen").alias("last_cycle"),
            F.min("first_due").alias("first_due_cycle"),
            (F.max("last_seen") - F.min("first_due")).alias("lead_cycles"),
            count_if(is_retracted).alias("n_retractions"),
        )
    )


def threshold_tradeoff(
    predictions: DataFrame, thresholds: Sequence[int], notice: int = 10
) -> DataFrame:
    """Backtest removing each failed engine from service at its first prediction below each threshold.

    Per subset and threshold, `n_missed` counts engines with no warning or fewer than `notice` cycles of
    warning, `mean_unused_cycles` is the mean remaining life of the removed engines, and `life_used` is the
    fraction of all cycles that would still have been flown.
    """

    def evaluate_threshold(threshold: int) -> Column:
        removal_cycle = F.min(when(col("pred_rul") < threshold, col("cycle")))
        return struct(lit(threshold).alias("threshold"), removal_cycle.alias("pulled"))

    policies = array(*map(evaluate_threshold, thresholds)).alias("policies")
    engines = predictions.groupBy(*ENGINE_KEYS).agg(
        F.max("cycle").alias("life"), policies
    )
    unused_cycles = col("life") - col("pulled")
    return (
        engines.select(*SUBSET_KEYS, "life", inline("policies"))
        .groupBy(*SUBSET_KEYS, "threshold")
        .agg(
            F.count("*").alias("n_engines"),
            count_if(unused_cycles.isNull() | (unused_cycles < notice)).alias(
                "n_missed"
            ),
            avg(unused_cycles).alias("mean_unused_cycles"),
            try_divide(F.sum(coalesce("pulled", "life")), F.sum("life")).alias(
                "life_used"
            ),
        )
    )
