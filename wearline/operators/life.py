"""Remaining useful life (RUL) and derived metrics: failure probability and cycles until maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wearline.functions import scores
from wearline.operators.skew import GroupSpec, GroupSpecLike, SkewSplit
from wearline.schema import ENGINE_KEYS


def label_with_rul(rows: DataFrame, portion: SkewSplit) -> DataFrame:
    """Add `rul` within one skew split. Operators can call this instead of `add_rul` to reuse their own shuffle."""
    with_last_cycle_df = portion.attach(rows, _last_cycle=F.max("cycle"))
    return with_last_cycle_df.withColumn("rul", col("_last_cycle") - col("cycle")).drop(
        "_last_cycle"
    )


def add_rul(df: DataFrame, by: GroupSpecLike = ENGINE_KEYS) -> DataFrame:
    """Add `rul`, the number of cycles until the engine's last cycle. Only valid for engines that ran to failure."""
    return GroupSpec.of(df, by).apply(df, label_with_rul)


def add_failure_probability(
    df: DataFrame,
    horizons: Sequence[int] = (scores.RISK_HORIZON,),
    scale: float = scores.RISK_SCALE,
    rul: str = "rul",
) -> DataFrame:
    """Add `failure_probability_{horizon}` for each horizon."""
    rul_col = col(rul)
    return df.withColumns(
        {
            f"failure_probability_{h}": scores.failure_probability(rul_col, h, scale)
            for h in horizons
        }
    )


def add_maintenance_buckets(df: DataFrame, rul: str = "rul") -> DataFrame:
    """Add the integer number of cycles until maintenance, the maintenance bucket and the due flag."""
    with_due_cycles_df = df.withColumn(
        "maintenance_due_in_cycles", col(rul).try_cast("bigint")
    )
    return with_due_cycles_df.withColumns(
        {
            "maintenance_bucket": scores.maintenance_bucket(
                col("maintenance_due_in_cycles")
            ),
            "maintenance_flag": scores.maintenance_flag(col(rul)),
        }
    )
