"""Queries that apply reading corrections to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wearline.plans.corrections import DashboardStore, ReadingStore
from wearline.queries import sql
from wearline.schema import ENGINE_CYCLE
from wearline.scratch import new_scratch_path
from wearline.sources.tables import read_table


def merge_reading_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store readings deduplicated by engine and cycle, then upsert corrections and late cycles and delete withdrawals."""
    store = ReadingStore(spark, new_scratch_path(spark, "reading-store"))
    store.load(read_table(spark, data_dir, "readings"))
    store.apply(read_table(spark, data_dir, "reading_fixes"))
    return store.read()


MERGE_READING_FIXES_SQL = f"""
    SELECT subset, unit, cycle, 'fix' AS origin, {sql.for_each_channel("{c}")} FROM {sql.LATEST_FIXES} WHERE NOT withdrawn
    UNION ALL
    SELECT subset, unit, cycle, 'reading', {sql.for_each_channel("{c}")}
    FROM {sql.READINGS} ANTI JOIN reading_fixes USING (subset, unit, cycle)
    QUALIFY row_number() OVER (PARTITION BY subset, unit, cycle ORDER BY reading_id DESC) = 1"""

_SUMMARY_COLUMNS = (
    *ENGINE_CYCLE,
    "rul",
    "failure_probability_30",
    "maintenance_bucket",
    "component_health_score",
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table, then refresh it incrementally by rescoring only engines with corrections."""
    readings = read_table(spark, data_dir, "readings")
    store = DashboardStore(spark, new_scratch_path(spark, "dashboard-store"))
    store.build(readings)
    store.refresh(readings, read_table(spark, data_dir, "reading_fixes"))
    return store.read().select(*_SUMMARY_COLUMNS)


DASHBOARD_REFRESH_SQL = f"""
    WITH fixed AS (
        SELECT subset, unit, cycle, {sql.for_each_channel("{c}")} FROM {sql.LATEST_FIXES} WHERE NOT withdrawn
        UNION ALL
        SELECT subset, unit, cycle, {sql.for_each_channel("{c}")}
        FROM {sql.READINGS} ANTI JOIN reading_fixes USING (subset, unit, cycle))
    SELECT {", ".join(_SUMMARY_COLUMNS)} FROM {sql.dashboard("fixed")}"""
