"""Evaluation of remaining useful life (RUL) predictions against observed outcomes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, when

from wearline.functions.feature_names import DEFAULT_WINDOW
from wearline.functions.scores import NO_BUCKET, maintenance_bucket
from wearline.models.ridge import DEFAULT_L2, train_rul_models
from wearline.models.scoring import Scorer
from wearline.operators.features import build_training_scan
from wearline.operators.feed import build_current_scan
from wearline.operators.life import label_with_rul
from wearline.operators.lookups import compute_once, join_summary
from wearline.operators.ordering import add_row_number
from wearline.operators.skew import GroupSpec, SkewSplit
from wearline.operators.split import TRAIN, add_side
from wearline.schema import ENGINE_KEYS, READING_KEY_COLUMNS, SUBSET_KEYS
from wearline.scratch import materialize


def _known(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(col("remaining_cycles").isNotNull())


def error_summary(
    predictions: DataFrame,
    keys: Sequence[str],
    label_col: str = "rul",
    count_col: str = "n_rows",
) -> DataFrame:
    """Compute the row count, RMSE, MAE and bias per group, over rows with both a label and a prediction."""
    error = col("pred_rul") - col(label_col)
    return predictions.groupBy(*keys).agg(
        count(error).alias(count_col),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
    )


def evaluate_models(
    models: DataFrame, model_keys: Sequence[str], feed: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Evaluate each model, identified by `model_keys`, on the latest reading of every engine in its subset."""
    keys = [*model_keys, *SUBSET_KEYS]
    latest_predictions = (
        Scorer(models, model_keys)
        .score_latest(feed)
        .join(_known(outcomes), list(ENGINE_KEYS))
    )
    # Add a placeholder row per model so that models with no engines to evaluate still appear in the result.
    with_placeholders = latest_predictions.unionByName(
        models.select(*keys), allowMissingColumns=True
    )
    return error_summary(with_placeholders, keys, "remaining_cycles", "n_engines")


def bucket_confusion_matrix(
    models: DataFrame, feed: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count current readings per subset by true and predicted maintenance bucket."""

    def add_true_life(df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        labelled = skew_split.join(
            label_with_rul(df, skew_split), _known(outcomes), "inner"
        )
        return labelled.withColumn("true_life", col("rul") + col("remaining_cycles"))

    scorer = Scorer(models)
    predictions = scorer.score(
        build_current_scan(feed, scorer.window, then=add_true_life),
        [*SUBSET_KEYS, "true_life"],
    )
    return predictions.groupBy(
        *SUBSET_KEYS,
        maintenance_bucket(col("true_life"), NO_BUCKET).alias("true_bucket"),
        maintenance_bucket(col("pred_rul").try_cast("bigint"), NO_BUCKET).alias(
            "pred_bucket"
        ),
    ).agg(count("*").alias("n_readings"))


def prediction_intervals(
    latest_predictions: DataFrame, outcomes: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Compute each engine's prediction interval from the exact quantiles of its subset's observed residuals."""
    if not 0 < coverage < 1:
        raise ValueError(
            f"The coverage must lie strictly between 0 and 1, not {coverage}"
        )
    tail_prob = (1 - Fraction(coverage).limit_denominator(10_000)) / 2

    def residual_quantile(prob: Fraction) -> Column:
        at_or_above_quantile = (
            col("rank") * prob.denominator >= col("n_misses") * prob.numerator
        )
        return F.min(when(at_or_above_quantile, col("miss")))

    residual = (col("remaining_cycles") - col("pred_rul")).alias("miss")
    engines = materialize(
        latest_predictions.join(outcomes, list(ENGINE_KEYS), "left").select(
            *ENGINE_KEYS, "pred_rul", residual
        ),
        "misses",
    )
    residuals = engines.where(col("miss").isNotNull())
    ranked = add_row_number(residuals, SUBSET_KEYS, ["miss", "unit"], "rank")
    margins = (
        join_summary(
            ranked,
            residuals.groupBy(*SUBSET_KEYS).agg(count("*").alias("n_misses")),
            SUBSET_KEYS,
        )
        .groupBy(*SUBSET_KEYS)
        .agg(
            residual_quantile(tail_prob).alias("low"),
            residual_quantile(1 - tail_prob).alias("high"),
        )
    )
    return join_summary(engines, margins, SUBSET_KEYS).selectExpr(
        *ENGINE_KEYS,
        "pred_rul",
        "pred_rul + low AS rul_low",
        "pred_rul + high AS rul_high",
    )


def holdout_predictions(
    readings: DataFrame,
    l2: float = DEFAULT_L2,
    window: int = DEFAULT_WINDOW,
    fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Fit the ridge model on training engines only and score all readings. `side` identifies each row's split."""
    engine_groups = GroupSpec.of(readings, ENGINE_KEYS)
    split_readings = add_side(readings, fraction, seed)
    models = compute_once(
        train_rul_models(
            split_readings.where(col("side") == TRAIN), l2, window, engine_groups
        )
    )
    scan = build_training_scan(split_readings, window, engine_groups)
    return Scorer(models).score(
        scan, [*READING_KEY_COLUMNS, "rul", "side"], keep_unscored=True
    )
