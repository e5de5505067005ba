"""Fleet-level queries: maintenance priority, health variation and degradation thresholds."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import fleet
from wearline.operators.health import add_health_scores
from wearline.operators.life import add_failure_probability
from wearline.queries import sql
from wearline.sources.tables import read_table

CUT_OFF_CYCLE = 100


def _load_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_failure_probability(
        add_health_scores(read_table(spark, data_dir, "readings"))
    )


def _load_engine_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.summarize_engines(_load_scored_readings(spark, data_dir))


def _mean_health_sql(min_rul: int, max_rul: int) -> str:
    return f"avg(component_health_score) FILTER (rul BETWEEN {min_rul} AND {max_rul})"


def fleet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's mean health, failure probability and remaining useful life (RUL) for triage."""
    return fleet.scorecard(_load_engine_summaries(spark, data_dir))


FLEET_SCORECARD_SQL = f"SELECT * FROM {sql.engine_means(sql.READINGS)}"


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engine's mean health with its subset's to show variation across the fleet."""
    return fleet.overview(_load_engine_summaries(spark, data_dir))


FLEET_OVERVIEW_SQL = f"""
    SELECT subset, unit, mean_health, min(mean_health) OVER fleet AS fleet_min,
        avg(mean_health) OVER fleet AS fleet_mean, max(mean_health) OVER fleet AS fleet_max,
        mean_health - fleet_mean AS gap_to_fleet
    FROM ({FLEET_SCORECARD_SQL}) WINDOW fleet AS (PARTITION BY subset)"""


def maintenance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean health by engine and maintenance bucket, ranking the most urgent engines first."""
    return fleet.heatmap(_load_engine_summaries(spark, data_dir))


MAINTENANCE_HEATMAP_SQL = f"""
    SELECT subset, unit,
        row_number() OVER (PARTITION BY subset ORDER BY round(avg(health_rul), 9), avg(rul), unit) AS sort_pos,
        avg(health_rul) AS mean_health_rul, {_mean_health_sql(0, 10)} AS health_0_10,
        {_mean_health_sql(11, 20)} AS health_11_20, {_mean_health_sql(21, 30)} AS health_21_30,
        {_mean_health_sql(31, 50)} AS health_31_50, {_mean_health_sql(51, 100)} AS health_51_100,
        {_mean_health_sql(101, 10000)} AS health_100_plus
    FROM {sql.SCORED_READINGS} GROUP BY subset, unit"""


def health_risk_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag engines whose health and failure probability are both at or above their subset's mean."""
    return fleet.divergence(_load_engine_summaries(spark, data_dir))


HEALTH_RISK_DIVERGENCE_SQL = f"""
    SELECT subset, unit, mean_health, mean_failure_probability, avg(mean_health) OVER fleet AS min_health,
        avg(mean_failure_probability) OVER fleet AS min_risk,
        coalesce(mean_health >= min_health - 1e-9 AND mean_failure_probability >= min_risk - 1e-9, false)
            AS is_divergent
    FROM ({FLEET_SCORECARD_SQL}) WINDOW fleet AS (PARTITION BY subset)"""


def concern_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the maintenance bucket with the largest health drop per subset, to show when spares should be on site."""
    return fleet.concern_threshold(_load_scored_readings(spark, data_dir))


CONCERN_THRESHOLD_SQL = f"""
    WITH buckets AS (
        SELECT subset, {sql.bucket()} AS maintenance_bucket, avg(component_health_score) AS mean_health, min(rul) AS low
        FROM {sql.SCORED_READINGS} WHERE rul <= 10000 AND component_health_score IS NOT NULL GROUP BY ALL),
    drops AS (
        SELECT *, lead(mean_health) OVER (PARTITION BY subset ORDER BY low) - mean_health AS health_drop FROM buckets)
    SELECT * EXCLUDE (low), health_drop IS NOT NULL
        AND row_number() OVER (PARTITION BY subset ORDER BY health_drop DESC NULLS LAST, low DESC) = 1 AS is_threshold
    FROM drops"""


def degradation_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health drop over each engine's final cycles to distinguish gradual from sudden failures."""
    return fleet.degradation_velocity(_load_engine_summaries(spark, data_dir))


DEGRADATION_VELOCITY_SQL = f"""
    SELECT subset, unit, {_mean_health_sql(11, 20)} AS health_11_20, {_mean_health_sql(0, 10)} AS health_0_10,
        health_11_20 - health_0_10 AS health_drop
    FROM {sql.SCORED_READINGS} GROUP BY subset, unit"""


def maintenance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engines per maintenance bucket as of cycle 100 to anticipate hangar bottlenecks."""
    return fleet.maintenance_load(
        read_table(spark, data_dir, "readings"), CUT_OFF_CYCLE
    )


MAINTENANCE_LOAD_SQL = f"""
    SELECT subset, {sql.bucket(outside="'none'")} AS maintenance_bucket, count(*) AS n_engines
    FROM (
        SELECT subset, max(cycle) - max(cycle) FILTER (cycle <= {CUT_OFF_CYCLE}) AS rul
        FROM readings GROUP BY subset, unit)
    WHERE rul IS NOT NULL GROUP BY ALL"""


def fleet_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health, failure probability and RUL for engines still running at cycle 100, ranked by maintenance priority."""
    return fleet.status_as_of(_load_scored_readings(spark, data_dir), CUT_OFF_CYCLE)


FLEET_STATUS_AS_OF_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY subset ORDER BY rul, unit) AS priority
    FROM (
        SELECT subset, unit, cycle, rul, component_health_score AS health, {sql.risk()} AS failure_probability_30
        FROM {sql.SCORED_READINGS} WHERE cycle <= {CUT_OFF_CYCLE} AND cycle + rul > {CUT_OFF_CYCLE}
        QUALIFY row_number() OVER (PARTITION BY subset, unit ORDER BY cycle DESC, reading_id DESC) = 1)"""


def approx_health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 10th, 50th and 90th health percentiles per bucket, as bands around the heatmap means."""
    return fleet.health_bands(_load_scored_readings(spark, data_dir))
