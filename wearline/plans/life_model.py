"""Jobs that train remaining useful life (RUL) models on raw logs and run batch scoring."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.columns import require_columns
from wearline.functions.feature_names import DEFAULT_WINDOW, model_feature_names
from wearline.models.linear import load_models, save_models
from wearline.models.ridge import DEFAULT_L2, validate_penalty, fit_ridge
from wearline.models.scoring import Scorer
from wearline.operators.features import build_training_scan
from wearline.operators.rolling import FeatureScan
from wearline.schema import ENGINE_CYCLE, ENGINE_CYCLE_DDL
from wearline.scratch import materialize, scratch_scope
from wearline.sources.catalog import TEST, TRAIN
from wearline.sources.logs import LOG_ORDER, LogSource
from wearline.sources.sinks import read_csv, write_csv

log = logging.getLogger(__name__)

# Train and test files number their units independently, so the key includes the split.
_LOGGED_ENGINE = ("subset", "split", "unit")
PREDICTIONS_DDL = (
    "subset string, split string, unit bigint, cycle bigint, pred_rul double"
)
BACKTEST_DDL = f"folder string, {ENGINE_CYCLE_DDL}, rul bigint, pred_rul double"


def train_from_logs(
    spark: SparkSession,
    logs: LogSource,
    model_path: str,
    l2: float = DEFAULT_L2,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Fit one ridge model per subset on its train files, then save, reload and return the models."""
    features = model_feature_names(window)
    validate_penalty(l2)
    with scratch_scope(spark):
        scan = build_training_scan(logs.read(spark, [TRAIN]), window, order=LOG_ORDER)
        models = fit_ridge(scan, features, l2).selectExpr(
            "*", f"{int(window)} AS rolling_window", f"{float(l2)}D AS l2"
        )
        save_models(models, model_path)
    log.info("Saved models of %d features at %s", len(features), model_path)
    return load_models(spark, model_path)


def score_logs(
    spark: SparkSession,
    model_path: str,
    logs: LogSource,
    out_path: str,
    window: int | None = None,
    splits: Sequence[str] = (TRAIN, TEST),
) -> int:
    """Write one prediction per log line to CSV, sorted by engine and cycle, and return the row count.

    `window` defaults to the training window. If it does not provide all the features the models require,
    the job raises `KeyError` before reading any logs.
    """
    scorer = Scorer(load_models(spark, model_path))
    if window is not None:
        require_columns(
            model_feature_names(window),
            scorer.feature_names,
            f"the features of window {window}",
        )
    key_cols = [*_LOGGED_ENGINE, "cycle"]
    with scratch_scope(spark):
        scan = FeatureScan.ordered(
            logs.read(spark, splits), scorer.window, _LOGGED_ENGINE, LOG_ORDER
        )
        return _write_predictions(scorer.score(scan, key_cols), key_cols, out_path)


def backtest_logs(
    spark: SparkSession, model_path: str, logs: LogSource, out_path: str
) -> int:
    """Score run-to-failure logs like `score_logs`, adding each line's delivery `folder` and actual `rul`."""
    scorer = Scorer(load_models(spark, model_path))
    with scratch_scope(spark):
        scan = build_training_scan(
            logs.read(spark, [TRAIN]), scorer.window, order=LOG_ORDER
        )
        return _write_predictions(
            scorer.score(scan, ["folder", *ENGINE_CYCLE, "rul"]), ENGINE_CYCLE, out_path
        )


def _write_predictions(
    predictions: DataFrame, sort_cols: Sequence[str], out_path: str
) -> int:
    # Materialize because a global sort reads its input twice, first to sample the range partition boundaries.
    row_count = write_csv(
        materialize(predictions, "predictions").orderBy(*sort_cols),
        out_path,
        "predictions",
    )
    log.info("There are %d predictions at %s", row_count, out_path)
    return row_count


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PREDICTIONS_DDL)


def train_then_score(
    spark: SparkSession,
    logs: LogSource,
    model_path: str,
    out_path: str,
    l2: float = DEFAULT_L2,
    window: int = DEFAULT_WINDOW,
) -> int:
    """Fit models on the train files and score the test files.

    The two steps share only the saved models, so a run that failed during scoring can resume with `score_logs`.
    Each step writes rejected lines to its own subdirectory of the source's `rejects_path`.
    """

    def get_split_source(split: str) -> LogSource:
        return replace(
            logs, rejects_path=logs.rejects_path and f"{logs.rejects_path}/{split}"
        )

    train_from_logs(spark, get_split_source(TRAIN), model_path, l2, window)
    return score_logs(
        spark, model_path, get_split_source(TEST), out_path, window, [TEST]
    )
