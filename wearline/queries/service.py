"""Queries that apply saved models: in-service predictions, maintenance planning and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.feature_names import model_feature_names
from wearline.models import evaluation, neighbours
from wearline.models.scoring import Scorer, filter_valid_models
from wearline.operators import feed, planning
from wearline.operators.rolling import FeatureScan
from wearline.operators.skew import GroupSpec
from wearline.queries import sql
from wearline.schema import ENGINE_KEYS, HISTORY_ORDER, READING_KEY_COLUMNS
from wearline.scratch import materialize
from wearline.sources.tables import read_table


def _score_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Scorer(read_table(spark, data_dir, "live_models")).score_latest(
        read_table(spark, data_dir, "service_feed")
    )


def in_service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard row per in-service engine using predicted instead of actual remaining useful life (RUL)."""
    return planning.build_prediction_dashboard(_score_latest_readings(spark, data_dir))


IN_SERVICE_DASHBOARD_SQL = f"""
    SELECT *, {sql.risk("pred_rul")} AS failure_probability_30, trunc(pred_rul)::BIGINT AS maintenance_due_in_cycles,
        {sql.bucket("trunc(pred_rul)")} AS maintenance_bucket, {sql.maintenance_flag("trunc(pred_rul)")} AS maintenance_flag
    FROM {sql.LATEST_PREDICTIONS}"""


def most_urgent_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 in-service engines with the lowest predicted RUL."""
    return planning.select_most_urgent(_score_latest_readings(spark, data_dir))


MOST_URGENT_ENGINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY pred_rul, subset, unit)::INT AS priority, *
    FROM {sql.LATEST_PREDICTIONS} QUALIFY priority <= 25"""


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three channels that reduce each engine's predicted RUL the most, to guide inspection."""
    scorer = Scorer(read_table(spark, data_dir, "live_models"))
    return scorer.explain_latest(read_table(spark, data_dir, "service_feed"))


PREDICTION_REASONS_SQL = f"""
    WITH latest AS (
        SELECT * FROM {sql.with_rolling_features(sql.CURRENT_READINGS, "cycle")}
        QUALIFY cycle = max(cycle) OVER (PARTITION BY subset, unit)),
    terms AS (
        SELECT subset, unnest(feature_names) AS name, unnest(coef) AS coef, unnest(x_mean) AS x_mean,
            unnest(x_std) AS x_std
        FROM live_models),
    parts AS (
        SELECT subset, unit, cycle, split_part(name, '_roll_', 1) AS channel,
            sum(coef * (coalesce(value, 0) - x_mean) / x_std) AS contribution
        FROM (SELECT * RENAME (channel AS name) FROM {sql.unpivot_channels("latest", model_feature_names())})
        JOIN terms USING (subset, name) GROUP BY ALL)
    SELECT subset, unit, cycle,
        row_number() OVER (PARTITION BY subset, unit ORDER BY round(contribution, 9), channel)::INT AS reason_rank,
        channel, contribution
    FROM parts WHERE round(contribution, 9) < 0 QUALIFY reason_rank <= 3"""


def staggered_maintenance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each in-service engine the latest maintenance slot that its predicted RUL and hangar capacity allow."""
    return planning.stagger_maintenance(_score_latest_readings(spark, data_dir))


STAGGERED_MAINTENANCE_PLAN_SQL = f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY due_slot DESC, subset, unit) AS turn, ceil(count(*) OVER () / 15) AS room
        FROM (SELECT *, floor(greatest(pred_rul, 0) / 10)::BIGINT AS due_slot FROM {sql.LATEST_PREDICTIONS})),
    booked(turn, slot, taken) AS (
        SELECT turn, due_slot, 1 FROM queue WHERE turn = 1
        UNION ALL
        SELECT queue.turn, least(due_slot, slot - (taken >= room)::INT),
            CASE WHEN due_slot >= slot AND taken < room THEN taken + 1 ELSE 1 END
        FROM booked JOIN queue ON queue.turn = booked.turn + 1)
    SELECT subset, unit, due_slot, slot AS planned_slot FROM queue JOIN booked USING (turn)"""


def rul_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each engine's RUL from the residuals on known outcomes."""
    outcomes = read_table(spark, data_dir, "service_outcomes")
    return evaluation.prediction_intervals(
        _score_latest_readings(spark, data_dir), outcomes
    )


RUL_PREDICTION_INTERVALS_SQL = f"""
    WITH latest AS {sql.LATEST_PREDICTIONS},
    known AS (
        SELECT subset, list_sort(list(remaining_cycles - pred_rul)) AS misses, count(*) AS n
        FROM latest JOIN service_outcomes USING (subset, unit) WHERE remaining_cycles IS NOT NULL GROUP BY subset)
    SELECT subset, unit, pred_rul, pred_rul + misses[(n + 19) // 20] AS rul_low,
        pred_rul + misses[(19 * n + 19) // 20] AS rul_high
    FROM latest LEFT JOIN known USING (subset)"""


def bucket_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted maintenance buckets for the live models."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("live_models", "service_feed", "service_outcomes")
    )
    return evaluation.bucket_confusion_matrix(*tables)


BUCKET_CONFUSION_SQL = f"""
    SELECT subset, {sql.bucket("rul + remaining_cycles", "'none'")} AS true_bucket,
        {sql.bucket("trunc(pred_rul)", "'none'")} AS pred_bucket, count(*) AS n_readings
    FROM {sql.with_rul(sql.CURRENT_PREDICTIONS)} JOIN service_outcomes USING (subset, unit)
    WHERE remaining_cycles IS NOT NULL GROUP BY ALL"""


def _load_valid_archived_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_models(read_table(spark, data_dir, "model_archive"), "model_id")


def score_archived_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each current reading with every valid archived model for its subset, using each model's rolling window."""
    scorer = Scorer(_load_valid_archived_models(spark, data_dir), ["model_id"])
    return scorer.score_feed(read_table(spark, data_dir, "service_feed"))


_FEATURE_NAME_PATTERN = f"^({sql.for_each_channel('{c}', separator='|')})(?:_roll_(mean|std)_([1-9][0-9]*))?$"
_VALID_MODEL_TERMS_SQL = f"""(
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(name, '{_FEATURE_NAME_PATTERN}', ['channel', 'statistic', 'width']))
        FROM (
            SELECT model_id, subset, intercept, unnest(feature_names) AS name, unnest(coef) AS coef,
                unnest(x_mean) AS x_mean, unnest(x_std) AS x_std
            FROM model_archive))
    WINDOW model AS (PARTITION BY model_id)
    QUALIFY bool_and(channel <> '' AND width <> '1') OVER model
        AND count(DISTINCT nullif(width, '')) OVER model <= 1)"""
SCORE_ARCHIVED_MODELS_SQL = f"""
    WITH terms AS {_VALID_MODEL_TERMS_SQL},
    features AS (
        SELECT subset, unit, cycle, channel, width, value,
            avg(value) OVER frame AS mean, stddev_pop(value) OVER frame AS std
        FROM {sql.unpivot_channels(sql.CURRENT_READINGS)}
        JOIN (SELECT DISTINCT subset, channel, width FROM terms) USING (subset, channel)
        WINDOW frame AS (
            PARTITION BY subset, unit, channel, width ORDER BY cycle
            ROWS coalesce(try_cast(width AS BIGINT), 1) - 1 PRECEDING))
    SELECT model_id, subset, unit, cycle, intercept + sum(
        coef * (coalesce(CASE statistic WHEN 'mean' THEN mean WHEN 'std' THEN std ELSE value END, 0) - x_mean) / x_std
    ) AS pred_rul
    FROM features JOIN terms USING (subset, channel, width) GROUP BY model_id, subset, unit, cycle, intercept"""


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each valid archived model against the actual RUL of in-service engines."""
    service_feed, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("service_feed", "service_outcomes")
    )
    return evaluation.evaluate_models(
        _load_valid_archived_models(spark, data_dir),
        ["model_id"],
        service_feed,
        outcomes,
    )


SAVED_MODEL_EVALUATION_SQL = f"""
    WITH errors AS (
        SELECT model_id, pred_rul - remaining_cycles AS miss
        FROM ({SCORE_ARCHIVED_MODELS_SQL}) JOIN service_outcomes USING (subset, unit)
        QUALIFY cycle = max(cycle) OVER (PARTITION BY subset, unit))
    SELECT model_id, subset, count(miss) AS n_engines, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
        avg(miss) AS bias
    FROM (SELECT DISTINCT model_id, subset FROM {_VALID_MODEL_TERMS_SQL}) LEFT JOIN errors USING (model_id) GROUP BY ALL"""


def _score_histories(
    readings: DataFrame, engine_groups: GroupSpec, models: DataFrame
) -> DataFrame:
    scorer = Scorer(models)
    return scorer.score(
        FeatureScan.ordered(readings, scorer.window, engine_groups), READING_KEY_COLUMNS
    )


def ridge_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live models by predicting RUL for every historical reading of the failed engines."""
    readings = read_table(spark, data_dir, "readings")
    return _score_histories(
        readings,
        GroupSpec.of(readings, ENGINE_KEYS),
        read_table(spark, data_dir, "live_models"),
    )


RIDGE_PREDICT_SQL = f"""
    SELECT reading_id, subset, unit, cycle, pred_rul FROM {sql.predicted(sql.READINGS, "cycle, reading_id")}"""


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live models to measure warning lead time and count retracted warnings for each past failure."""
    readings = read_table(spark, data_dir, "readings")
    engine_groups = GroupSpec.of(readings, ENGINE_KEYS)
    predictions = materialize(
        _score_histories(
            readings, engine_groups, read_table(spark, data_dir, "live_models")
        ),
        "replay",
    )
    return planning.warning_lead_time(predictions, HISTORY_ORDER, engine_groups)


WARNING_LEAD_TIME_SQL = f"""
    SELECT subset, unit, max(cycle) AS last_cycle, min(cycle) FILTER (due) AS first_due_cycle,
        last_cycle - first_due_cycle AS lead_cycles, count(*) FILTER (was_due AND NOT due) AS n_retractions
    FROM (
        SELECT *, pred_rul < 31 AS due, lag(due) OVER (PARTITION BY subset, unit ORDER BY cycle, reading_id) AS was_due
        FROM ({RIDGE_PREDICT_SQL}))
    GROUP BY subset, unit"""


REMOVAL_THRESHOLDS = (10, 20, 30, 40, 50, 60)


def removal_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed failures with unused cycles when simulating engine removal at each predicted RUL threshold."""
    return planning.threshold_tradeoff(
        ridge_predict(spark, data_dir), REMOVAL_THRESHOLDS
    )


REMOVAL_THRESHOLD_TRADEOFF_SQL = f"""
    SELECT subset, threshold, count(*) AS n_engines, count(*) FILTER (pulled IS NULL OR life - pulled < 10) AS n_missed,
        avg(life - pulled) AS mean_unused_cycles, sum(coalesce(pulled, life)) / nullif(sum(life), 0) AS life_used
    FROM (
        SELECT subset, threshold, max(cycle) AS life, min(cycle) FILTER (pred_rul < threshold) AS pulled
        FROM (SELECT *, unnest({list(REMOVAL_THRESHOLDS)}) AS threshold FROM ({RIDGE_PREDICT_SQL}))
        GROUP BY subset, unit, threshold)
    GROUP BY ALL"""


def silent_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-service engines that have not reported for over 14 days and therefore have stale dashboard rows."""
    return feed.find_inactive_engines(read_table(spark, data_dir, "service_feed"))


SILENT_ENGINES_SQL = """
    SELECT subset, unit, max(cycle) AS last_cycle, max(sent_at)::DATE AS last_sent,
        (max(max(sent_at)::DATE) OVER () - last_sent)::INT AS days_silent
    FROM service_feed GROUP BY subset, unit QUALIFY days_silent > 14"""


def approx_active_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet availability as the approximate distinct count of engines reporting in the trailing seven days."""
    return feed.active_engines(read_table(spark, data_dir, "service_feed"))


def similar_past_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-service engine's ten nearest neighbours among failed engines' readings, with their RUL."""
    histories, service_feed = (
        read_table(spark, data_dir, name) for name in ("readings", "service_feed")
    )
    return neighbours.similar_past_readings(histories, service_feed)
