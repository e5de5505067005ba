"""Retraining of RUL models and promotion of candidates that outperform the live models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, row_number, when

from wearline.models.evaluation import evaluate_models
from wearline.models.linear import MODEL_COLUMNS
from wearline.models.ridge import select_best_trials, cross_validate
from wearline.operators.fixes import corrected_readings
from wearline.operators.lookups import compute_once
from wearline.schema import SUBSET_KEYS
from wearline.scratch import materialize, scratch_scope

INPUT_TABLES = (
    "readings",
    "reading_fixes",
    "service_feed",
    "service_outcomes",
    "live_models",
    "model_archive",
)
PROMOTED = "promoted"
KEPT_LIVE = "kept_live"


def _decide_promotions(
    candidates: DataFrame, metrics: DataFrame, min_gain: float
) -> DataFrame:
    """Promote a candidate if its subset has no live model or its relative RMSE improvement exceeds `min_gain`."""
    comparison = metrics.groupBy(*SUBSET_KEYS).agg(
        F.max("n_engines").alias("n_engines"),
        expr("max(rmse) FILTER (WHERE is_live) AS live_rmse"),
        expr("max(rmse) FILTER (WHERE NOT is_live) AS candidate_rmse"),
        bool_or("is_live").alias("has_live"),
    )
    should_promote = ~col("has_live") | (
        col("candidate_rmse") < col("live_rmse") * (1 - min_gain)
    )
    cv_results = candidates.selectExpr(
        *SUBSET_KEYS, "rolling_window", "l2", "rmse AS cv_rmse"
    )
    decisions = comparison.withColumn(
        "decision", when(should_promote, PROMOTED).otherwise(KEPT_LIVE)
    ).drop("has_live")
    return cv_results.join(decisions, list(SUBSET_KEYS), "right")


def retrain_and_promote(
    readings: DataFrame,
    fixes: DataFrame,
    feed: DataFrame,
    outcomes: DataFrame,
    live_models: DataFrame,
    archive: DataFrame,
    out_dir: str,
    min_gain: float = 0.0,
) -> DataFrame:
    """Write a model release to the new directory `out_dir` and return its `decisions` per subset.

    Each subset's candidate is tuned by cross-validation on the corrected readings, then compared with the live
    model on a holdout set of in-service engines with known outcomes. The selected model is written to
    `live_models` and the other is added to `model_archive`. If there are no holdout engines, the live model is
    retained. Nothing in use is overwritten, and `decisions` is written last to mark the release as complete.
    """
    spark = readings.sparkSession
    columns = [*SUBSET_KEYS, *MODEL_COLUMNS]
    with scratch_scope(spark):
        corrected = materialize(
            corrected_readings(readings, fixes), "corrected-readings"
        )
        candidates = materialize(
            select_best_trials(cross_validate(corrected, order=["cycle"])), "candidates"
        )
        models = compute_once(
            live_models.selectExpr(*columns, "true AS is_live").union(
                candidates.selectExpr(*columns, "false AS is_live")
            )
        )
        decisions = compute_once(
            _decide_promotions(
                candidates,
                evaluate_models(models, ["is_live"], feed, outcomes),
                min_gain,
            )
        )

        models_with_decision = models.join(
            decisions.select(*SUBSET_KEYS, "decision"), list(SUBSET_KEYS)
        )
        is_selected = col("is_live") == (col("decision") == KEPT_LIVE)
        max_id = archive.agg(F.max("model_id")).first()[0] or 0
        # The unpartitioned window is safe because at most one model per subset is archived.
        new_id = row_number().over(Window.orderBy(*SUBSET_KEYS)).cast("bigint") + max_id
        archived = compute_once(
            models_with_decision.where(~is_selected).select(
                new_id.alias("model_id"), *columns
            )
        )

        archive.unionByName(archived).write.parquet(f"{out_dir}/model_archive")
        models_with_decision.where(is_selected).select(*columns).write.parquet(
            f"{out_dir}/live_models"
        )
        report = decisions.join(
            archived.selectExpr(*SUBSET_KEYS, "model_id AS archived_model_id"),
            list(SUBSET_KEYS),
            "left",
        )
        report.write.parquet(f"{out_dir}/decisions")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/decisions")
