"""Corrections, late-arriving cycles and withdrawals (deletes) received after the readings were loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wearline.operators.lookups import join_summary
from wearline.operators.ordering import get_last_row
from wearline.schema import CHANNELS, ENGINE_CYCLE

# Loaded readings have a null `fix_id` and nulls sort first, so any fix takes precedence over them.
PRECEDENCE = ("fix_id", "reading_id")


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix for each engine and cycle."""
    return get_last_row(fixes, ENGINE_CYCLE, ["fix_id"])


def apply_fixes(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Upsert the latest fix per engine and cycle, replacing all matching readings; a withdrawal deletes them.

    Other rows are unchanged, including duplicates. Rows that come from a fix are null in columns that
    exist only in `readings`.
    """
    unchanged_df = join_summary(
        readings, fixes.select(*ENGINE_CYCLE).distinct(), ENGINE_CYCLE, "left_anti"
    )
    upserts_df = (
        get_latest_fixes(fixes)
        .where(~col("withdrawn"))
        .selectExpr(*ENGINE_CYCLE, *CHANNELS)
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


def corrected_readings(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the latest fix, or else the last loaded reading, per engine and cycle. Withdrawn cycles are dropped."""
    candidates_df = readings.withColumn("withdrawn", lit(False)).unionByName(
        fixes, allowMissingColumns=True
    )
    latest_df = get_last_row(candidates_df, ENGINE_CYCLE, PRECEDENCE)
    return latest_df.where(~col("withdrawn")).selectExpr(*ENGINE_CYCLE, *CHANNELS)
