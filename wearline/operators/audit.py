"""Data quality checks on engine histories that ingestion does not cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, count, count_if, when

from wearline.functions.columns import name_channels, quoted
from wearline.operators.health import BASELINE_CYCLES
from wearline.operators.ordering import (
    add_row_number,
    add_running_aggregates,
    running_max,
)
from wearline.schema import (
    CHANNELS,
    ENGINE_KEYS,
    ENGINE_CYCLE,
    HISTORY_ORDER,
    READING_KEY_COLUMNS,
)
from wearline.scratch import materialize


def _missing_mask_sql(channels: Sequence[str]) -> str:
    bits = (
        f"if({quoted(name)} IS NULL, {1 << index}L, 0L)"
        for index, name in enumerate(channels)
    )
    return f"{' | '.join(bits)} AS missing"


def audit_histories(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Report duplicates, conflicts, cycle gaps, late-arriving rows, missing values and baseline coverage per engine.

    Each row's channels are reduced to a null bitmask and a 64-bit fingerprint before the shuffle.
    """
    fingerprint = f"xxhash64({', '.join(map(quoted, channels))}) AS fingerprint"
    projected = readings.selectExpr(
        *READING_KEY_COLUMNS, _missing_mask_sql(channels), fingerprint
    )
    with_max_cycle = add_running_aggregates(
        projected, ENGINE_KEYS, ["reading_id"], furthest=running_max(col("cycle"))
    )
    cycle_stats = with_max_cycle.groupBy(*ENGINE_CYCLE).agg(
        count("*").alias("rows"),
        (
            (F.min("fingerprint") != F.max("fingerprint"))
            | (F.min("missing") != F.max("missing"))
        ).alias("conflicts"),
        count_if(col("cycle") < col("furthest")).alias("late"),
        count_if(col("missing") != 0).alias("incomplete"),
        bit_and("missing").alias("always_missing"),
    )
    baseline_null_mask = bit_and(
        when(col("cycle") <= BASELINE_CYCLES, col("always_missing"))
    )
    return cycle_stats.groupBy(*ENGINE_KEYS).agg(
        F.sum("rows").alias("n_rows"),
        count("*").alias("n_cycles"),
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        (F.max("cycle") - F.min("cycle") + 1 - count("*")).alias("absent_cycles"),
        count_if("conflicts").alias("conflicting_cycles"),
        F.sum("late").alias("late_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
        baseline_null_mask.eqNullSafe(0).alias("has_baseline"),
    )


def find_channel_outages(
    readings: DataFrame, min_rows: int = 3, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Find runs of at least `min_rows` consecutive null readings per engine and channel.

    Only null values are exploded into rows. Runs are grouped with the gaps-and-islands technique: the difference
    between the reading's row number and the null value's row number is constant within a run.
    """
    numbered = add_row_number(
        readings.selectExpr(*READING_KEY_COLUMNS, _missing_mask_sql(channels)),
        ENGINE_KEYS,
        HISTORY_ORDER,
        "row",
    )
    null_indices_sql = f"explode(filter(sequence(0, {len(channels) - 1}), place -> bit_get(missing, place) = 1)) AS place"
    null_cells = materialize(
        numbered.where("missing != 0").selectExpr(
            *ENGINE_CYCLE, "row", null_indices_sql
        ),
        "missing-cells",
    )
    outages = (
        add_row_number(null_cells, (*ENGINE_KEYS, "place"), ["row"], "hole")
        .groupBy(*ENGINE_KEYS, "place", (col("row") - col("hole")).alias("stretch"))
        .agg(
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            count("*").alias("n_rows"),
        )
    )
    return name_channels(
        outages.where(col("n_rows") >= min_rows).drop("stretch"), channels
    )
