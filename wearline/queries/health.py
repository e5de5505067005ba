"""Remaining useful life (RUL), failure risk and health queries over run-to-failure data."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import audit, health, life, regimes
from wearline.queries import sql
from wearline.schema import CHANNELS, READING_KEY_COLUMNS, SENSORS
from wearline.sources.tables import read_table

_KEYS = ", ".join(READING_KEY_COLUMNS)


def rul_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its remaining useful life."""
    return life.add_rul(
        read_table(spark, data_dir, "readings").select(*READING_KEY_COLUMNS)
    ).select(*READING_KEY_COLUMNS, "rul")


RUL_LABEL_SQL = f"SELECT {_KEYS}, rul FROM {sql.with_rul('readings')}"


def failure_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heuristic probability of failure within 10, 30 and 50 cycles for each reading."""
    return life.add_failure_probability(
        rul_label(spark, data_dir), horizons=(10, 30, 50)
    )


FAILURE_PROBABILITY_SQL = f"""
    SELECT *, {", ".join(f"{sql.risk(horizon=h)} AS failure_probability_{h}" for h in (10, 30, 50))}
    FROM ({RUL_LABEL_SQL})"""


def maintenance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's cycles until maintenance, its bucket, and a flag for maintenance due within 30 cycles."""
    return life.add_maintenance_buckets(rul_label(spark, data_dir)).drop("rul")


MAINTENANCE_BUCKETS_SQL = f"""
    SELECT {_KEYS}, rul AS maintenance_due_in_cycles, {sql.bucket()} AS maintenance_bucket,
        {sql.maintenance_flag()} AS maintenance_flag
    FROM ({RUL_LABEL_SQL})"""


def early_life_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engine's healthy baseline as its mean channel values over cycles 1 to 5."""
    return health.early_life_baseline(read_table(spark, data_dir, "readings"))


EARLY_LIFE_BASELINE_SQL = f"SELECT * FROM {sql.baselines(sql.READINGS)}"


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's per-channel deviation from the engine's baseline."""
    deviation = health.add_baseline_deviation(read_table(spark, data_dir, "readings"))
    return deviation.selectExpr(
        *READING_KEY_COLUMNS,
        "sensor_delta_norm",
        *(f"{name}_delta" for name in CHANNELS),
    )


BASELINE_DEVIATION_SQL = f"""
    SELECT {_KEYS}, sensor_delta_norm, {sql.for_each_channel("{c} - {c}_baseline AS {c}_delta")} FROM {sql.SCORED_READINGS}"""

_SCORE_COLUMNS = (
    "rul",
    "health_rul",
    "sensor_delta_norm",
    "health_sensor",
    "component_health_score",
)


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RUL-based, sensor-drift and combined health scores for each reading."""
    return health.add_health_scores(read_table(spark, data_dir, "readings")).select(
        *READING_KEY_COLUMNS, *_SCORE_COLUMNS
    )


HEALTH_SCORES_SQL = (
    f"SELECT {_KEYS}, {', '.join(_SCORE_COLUMNS)} FROM {sql.SCORED_READINGS}"
)


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dashboard table from typed readings instead of raw logs."""
    return health.build_dashboard(read_table(spark, data_dir, "readings"))


DASHBOARD_TABLE_SQL = f"SELECT * FROM {sql.dashboard(sql.READINGS)}"


def deviation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three channels that contribute most to each engine's final deviation from baseline."""
    return health.final_deviation_drivers(read_table(spark, data_dir, "readings"))


DEVIATION_DRIVERS_SQL = f"""
    WITH final AS (
        SELECT * FROM {sql.READINGS}
        QUALIFY row_number() OVER (PARTITION BY subset, unit ORDER BY cycle DESC, reading_id DESC) = 1),
    deltas AS (
        SELECT subset, unit, {sql.for_each_channel("{c} - {c}_baseline AS {c}")}
        FROM final JOIN {sql.baselines(sql.READINGS)} USING (subset, unit))
    SELECT subset, unit,
        row_number() OVER (PARTITION BY subset, unit ORDER BY abs(round(value, 9)) DESC, channel)::INT AS driver_rank,
        channel, value AS delta, value ** 2 / sum(value ** 2) OVER (PARTITION BY subset, unit) AS share
    FROM {sql.unpivot_channels("deltas")} WHERE round(value, 9) <> 0 QUALIFY driver_rank <= 3"""


def regime_adjusted_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's sensor health after normalizing for its operating regime."""
    return regimes.regime_adjusted_health(read_table(spark, data_dir, "readings"))


REGIME_ADJUSTED_HEALTH_SQL = f"""
    WITH z_scores AS (
        SELECT {_KEYS}, regime, {sql.for_each_channel("if(regime IS NULL, NULL, " + sql.Z_SCORE + ") AS {c}", SENSORS)}
        FROM (SELECT *, floor(setting_1 + 0.5)::BIGINT AS regime FROM {sql.READINGS})
        WINDOW peers AS (PARTITION BY subset, regime))
    SELECT {_KEYS}, regime, sensor_delta_norm AS adjusted_norm, health_sensor AS adjusted_health
    FROM {sql.with_health_scores("z_scores", SENSORS, 1e-9)}"""


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each engine's history for duplicates, conflicts, gaps, late rows, missing values and baseline availability."""
    return audit.audit_histories(read_table(spark, data_dir, "readings"))


HISTORY_AUDIT_SQL = f"""
    WITH marked AS (
        SELECT *, cycle < max(cycle) OVER (PARTITION BY subset, unit ORDER BY reading_id) AS is_late,
            count(DISTINCT [{sql.for_each_channel("{c}")}]) OVER (PARTITION BY subset, unit, cycle) AS versions
        FROM {sql.READINGS})
    SELECT subset, unit, count(*) AS n_rows, count(DISTINCT cycle) AS n_cycles, min(cycle) AS first_cycle,
        max(cycle) AS last_cycle, last_cycle - first_cycle + 1 - n_cycles AS absent_cycles,
        count(DISTINCT cycle) FILTER (versions > 1) AS conflicting_cycles, count(*) FILTER (is_late) AS late_rows,
        count(*) FILTER ({sql.for_each_channel("{c} IS NULL", separator=" OR ")}) AS incomplete_rows,
        {sql.for_each_channel("count({c}) FILTER (cycle <= 5) > 0", separator=" AND ")} AS has_baseline
    FROM marked GROUP BY subset, unit"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive nulls in a channel, which suggest a failing sensor."""
    return audit.find_channel_outages(read_table(spark, data_dir, "readings"))


SENSOR_OUTAGES_SQL = f"""
    SELECT subset, unit, channel, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS n_rows
    FROM (
        SELECT *, count(value) OVER (PARTITION BY subset, unit, channel ORDER BY cycle, reading_id) AS stretch
        FROM {sql.unpivot_channels(sql.READINGS)})
    WHERE value IS NULL GROUP BY subset, unit, channel, stretch HAVING count(*) >= 3"""
