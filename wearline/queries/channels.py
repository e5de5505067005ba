"""Channel-level fleet queries: normal ranges, wear, operating points, drift and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models.failure_patterns import group_failure_patterns
from wearline.models.operating_points import OperatingPoints
from wearline.operators import channels, regimes
from wearline.operators.feed import current_readings
from wearline.queries import sql
from wearline.queries.outputs import write_output
from wearline.schema import READING_KEY_COLUMNS, SENSORS
from wearline.sources.tables import read_table


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal range and median of each channel."""
    return channels.channel_quantiles(read_table(spark, data_dir, "readings"))


def channel_wear_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-engine correlation between each channel and remaining useful life."""
    return channels.wear_correlation(read_table(spark, data_dir, "readings"))


CHANNEL_WEAR_CORRELATION_SQL = f"""
    SELECT subset, channel, count(r) AS n_engines, avg(r) AS mean_corr, avg(abs(r)) AS mean_abs_corr
    FROM (
        SELECT subset, channel,
            CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT rul) FILTER (value IS NOT NULL) > 1
            THEN corr(value, rul) END AS r
        FROM {sql.unpivot_channels(sql.with_rul(sql.READINGS))} GROUP BY subset, unit, channel)
    GROUP BY ALL"""


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the training histories and in-service readings."""
    service_readings = current_readings(read_table(spark, data_dir, "service_feed"))
    return channels.drift(read_table(spark, data_dir, "readings"), service_readings)


CHANNEL_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT subset, channel, value, value AS train, NULL::DOUBLE AS service FROM {sql.unpivot_channels(sql.READINGS)}
        UNION ALL SELECT subset, channel, value, NULL, value FROM {sql.unpivot_channels(sql.CURRENT_READINGS)}),
    shares AS (
        SELECT *, count(train) OVER so_far / nullif(count(train) OVER whole, 0)
            - count(service) OVER so_far / nullif(count(service) OVER whole, 0) AS gap
        FROM cells WINDOW whole AS (PARTITION BY subset, channel), so_far AS (whole ORDER BY value))
    SELECT subset, channel, count(train) AS n_train, count(service) AS n_service,
        (avg(service) - avg(train)) / {sql.divisor("stddev_pop(train)")} AS mean_shift, max(abs(gap)) AS ks_distance
    FROM shares GROUP BY subset, channel"""


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-service sensor values over four standard deviations from their operating point's historical mean."""
    service_readings = current_readings(read_table(spark, data_dir, "service_feed"))
    return regimes.sensor_anomalies(
        read_table(spark, data_dir, "readings"), service_readings
    )


SENSOR_ANOMALIES_SQL = f"""
    WITH normal AS (
        SELECT subset, floor(setting_1 + 0.5) AS regime, channel, avg(value) AS mean, stddev_pop(value) AS deviation
        FROM {sql.unpivot_channels(sql.READINGS, SENSORS)} GROUP BY ALL)
    SELECT subset, unit, cycle, channel, value AS sensor_value, (value - mean) / {sql.divisor("deviation")} AS z_score
    FROM (SELECT *, floor(setting_1 + 0.5) AS regime FROM {sql.unpivot_channels(sql.CURRENT_READINGS, SENSORS)})
    JOIN normal USING (subset, regime, channel) WHERE abs(round(z_score, 9)) > 4"""


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading an operating point by clustering the settings, and save the centroids and cluster sizes."""
    readings = read_table(spark, data_dir, "readings")
    model = OperatingPoints.fit(readings)
    write_output(model.table(spark), "operating-points")
    return model.assign(readings).select(*READING_KEY_COLUMNS, "regime")


def failure_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed engines by sensor drift pattern to distinguish failure modes."""
    return group_failure_patterns(read_table(spark, data_dir, "readings"))
