"""Queries that replay a full table through a streaming job and return the job's final persisted state."""

import math

from pyspark.sql import DataFrame, SparkSession

from wearline.models.linear import coefficients
from wearline.queries import sql
from wearline.queries.logs import export_archived_logs
from wearline.scratch import new_scratch_path
from wearline.sources.logs import scan_lines, stream_lines
from wearline.sources.tables import table_path
from wearline.streaming import feed
from wearline.streaming.base import REPLAY_BATCHES, replay_table
from wearline.streaming.logs import LogIngest
from wearline.streaming.ridge import RidgeRefresh


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as they arrive into a typed table of deduplicated readings."""
    logs = export_archived_logs(spark, data_dir)
    files_per_batch = math.ceil(
        len(scan_lines(spark, logs.paths).inputFiles()) / REPLAY_BATCHES
    )
    job = LogIngest(spark, new_scratch_path(spark, "log-ingest"), logs.catalog)
    return job.catch_up(stream_lines(spark, logs.paths, max(files_per_batch, 1)))


STREAM_LOG_INGEST_SQL = (
    f"SELECT DISTINCT * EXCLUDE (folder, line_no) FROM {sql.TOLERANT_TELEMETRY}"
)


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current readings from a feed that contains duplicates, corrections and late messages."""
    job = feed.CurrentReadings(spark, new_scratch_path(spark, "current-readings"))
    return job.catch_up(replay_table(spark, data_dir, "service_feed"))


STREAM_FEED_UPSERT_SQL = f"SELECT subset, unit, cycle, message_id, {sql.for_each_channel('{c}')} FROM {sql.CURRENT_READINGS}"


def stream_rul_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict remaining useful life as readings arrive, rescoring rows whose rolling windows change."""
    job = feed.LifePredictions(
        spark,
        new_scratch_path(spark, "life-predictions"),
        table_path(data_dir, "live_models"),
    )
    return job.catch_up(replay_table(spark, data_dir, "service_feed"))


STREAM_RUL_SCORING_SQL = (
    f"SELECT subset, unit, cycle, pred_rul FROM {sql.CURRENT_PREDICTIONS}"
)


def stream_due_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per run of three or more consecutive readings that predict an engine is due for maintenance."""
    job = feed.DueAlerts(
        spark,
        new_scratch_path(spark, "due-alerts"),
        table_path(data_dir, "live_models"),
    )
    return job.catch_up(replay_table(spark, data_dir, "service_feed"))


STREAM_DUE_ALERTS_SQL = f"""
    SELECT subset, unit, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS n_readings,
        max(cycle) = latest AS is_open
    FROM (
        SELECT *, count(*) FILTER (pred_rul >= 31) OVER (engine ORDER BY cycle) AS stretch,
            max(cycle) OVER engine AS latest
        FROM ({STREAM_RUL_SCORING_SQL}) WINDOW engine AS (PARTITION BY subset, unit))
    WHERE pred_rul < 31 GROUP BY subset, unit, stretch, latest HAVING count(*) >= 3"""


def stream_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each in-service engine's sensor health against its own early-life baseline."""
    job = feed.SensorHealth(spark, new_scratch_path(spark, "sensor-health"))
    return job.catch_up(replay_table(spark, data_dir, "service_feed"))


STREAM_SENSOR_HEALTH_SQL = f"""
    SELECT subset, unit, cycle AS last_cycle, sensor_delta_norm, peak_norm AS max_delta_norm, health_sensor
    FROM {sql.with_health_scores(sql.CURRENT_READINGS)} WHERE rul = 0"""


def stream_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed metrics by event date: volume, reporting engines, and late and incomplete messages."""
    job = feed.DailyFeedMonitor(spark, new_scratch_path(spark, "feed-monitor"))
    return job.catch_up(replay_table(spark, data_dir, "service_feed"))


STREAM_FEED_DAILY_SQL = f"""
    SELECT subset, coalesce(recorded_at, sent_at)::DATE AS feed_day, count(*) AS n_messages,
        count(DISTINCT unit) AS n_engines, count(*) FILTER (sent_at > recorded_at + INTERVAL 24 HOUR) AS n_late,
        count(*) FILTER ({sql.for_each_channel("{c} IS NULL", separator=" OR ")}) AS n_incomplete
    FROM (SELECT DISTINCT ON (message_id) * FROM {sql.nan_to_null("service_feed")}) GROUP BY ALL"""


def stream_ridge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ridge model as readings arrive, accounting for later cycles that change earlier labels."""
    job = RidgeRefresh(spark, new_scratch_path(spark, "ridge-refresh"))
    return coefficients(job.catch_up(replay_table(spark, data_dir, "readings")))
