"""Persistent tables updated with fixes. Applying fixes is idempotent and safe to retry after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearline.operators.fixes import PRECEDENCE, apply_fixes, get_latest_fixes
from wearline.operators.health import DASHBOARD_DDL, build_dashboard
from wearline.operators.lookups import join_summary
from wearline.operators.ordering import get_last_row
from wearline.schema import CHANNELS, ENGINE_KEYS, ENGINE_CYCLE, TABLE_SCHEMAS
from wearline.scratch import materialize, scratch_scope
from wearline.sources.stored_tables import GroupOverwriteTable, UpsertTable


class ReadingStore:
    """Stores one reading per engine and cycle. The latest fix takes precedence over older fixes and loaded readings."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"reading_id bigint, {TABLE_SCHEMAS['reading_fixes']}"
        self.table = UpsertTable(spark, path, schema, ENGINE_CYCLE, sequence=PRECEDENCE)

    def load(self, readings: DataFrame) -> None:
        self.table.commit(
            get_last_row(readings, ENGINE_CYCLE, ["reading_id"]).withColumn(
                "withdrawn", lit(False)
            )
        )

    def apply(self, fixes: DataFrame) -> None:
        """Upsert the latest fixes. Withdrawals are kept as tombstones so that late-arriving older fixes are ignored."""
        self.table.commit(get_latest_fixes(fixes))

    def read(self) -> DataFrame:
        origin_expr = "if(fix_id IS NULL, 'reading', 'fix') AS origin"
        return (
            self.table.read()
            .where(~col("withdrawn"))
            .selectExpr(*ENGINE_CYCLE, origin_expr, *CHANNELS)
        )


class DashboardStore:
    """Stores the dashboard table. One fix can change all of an engine's scores, so all of its rows are overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = GroupOverwriteTable(spark, path, DASHBOARD_DDL, ENGINE_KEYS)

    def build(self, readings: DataFrame) -> None:
        """Run the initial load from `readings`, unless the table already has a commit."""
        if self.table.version() < 0:
            self.table.commit(build_dashboard(readings))

    def refresh(
        self, readings: DataFrame, fixes: DataFrame, after_fix_id: int | None = None
    ) -> None:
        """Recompute scores for engines with fixes, using their readings and full fix history.

        If `after_fix_id` is set, engines without a newer fix are assumed to be up to date.
        """
        new_fixes = (
            fixes if after_fix_id is None else fixes.where(col("fix_id") > after_fix_id)
        )
        affected_engines = new_fixes.select(*ENGINE_KEYS).distinct()
        with scratch_scope(self.table.spark):
            if after_fix_id is not None:
                fixes = join_summary(fixes, affected_engines, ENGINE_KEYS, "left_semi")
            affected_readings = join_summary(
                readings, affected_engines, ENGINE_KEYS, "left_semi"
            )
            histories = materialize(
                apply_fixes(affected_readings, fixes), "fixed-histories"
            )
            self.table.replace(affected_engines, build_dashboard(histories))

    def read(self) -> DataFrame:
        return self.table.read()
