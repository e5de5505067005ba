"""Reliability queries: lifetime distributions and hazard models for each fleet."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models import survival
from wearline.models.hazard import fit_hazard_model
from wearline.models.scoring import Scorer
from wearline.models.spares import forecast_failures
from wearline.schema import ENGINE_KEYS
from wearline.sources.tables import read_table


def _load_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.build_life_table(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "service_feed"),
    )


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival at each failure age and the probability of failure within the next 30 cycles."""
    return survival.kaplan_meier(_load_life_table(spark, data_dir))


SURVIVAL_CURVE_SQL = """
    WITH lives AS (
        SELECT subset, max(cycle) AS cycle, true AS failed FROM readings GROUP BY subset, unit
        UNION ALL SELECT subset, max(cycle), false FROM service_feed GROUP BY subset, unit),
    ages AS (
        SELECT subset, cycle, sum(count(*)) OVER (PARTITION BY subset ORDER BY cycle DESC)::BIGINT AS n_at_risk,
            count(*) FILTER (failed) AS n_failed
        FROM lives GROUP BY subset, cycle)
    SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY subset ORDER BY cycle) AS survival,
        1 - product(1 - n_failed / n_at_risk) OVER (
            PARTITION BY subset ORDER BY cycle RANGE BETWEEN UNBOUNDED PRECEDING AND 30 FOLLOWING
        ) / nullif(survival, 0) AS failure_probability_30
    FROM ages WHERE n_failed > 0"""


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per subset from failed and in-service (right-censored) engines."""
    return survival.fit_weibull(_load_life_table(spark, data_dir))


def spare_engine_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of in-service engine failures within 10, 30, 50 and 100 cycles for spares planning."""
    feed = read_table(spark, data_dir, "service_feed")
    predictions = Scorer(read_table(spark, data_dir, "live_models")).score_latest(feed)
    engine_predictions = (
        feed.select(*ENGINE_KEYS)
        .distinct()
        .join(predictions, list(ENGINE_KEYS), "left")
    )
    return forecast_failures(
        engine_predictions, read_table(spark, data_dir, "service_outcomes")
    )


def sensor_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Cox model and return coefficients measuring each channel's effect on the hazard rate."""
    return fit_hazard_model(read_table(spark, data_dir, "readings"))
