"""Linear model of remaining useful life, with helpers to save, load and validate model tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    transform,
    when,
)

from wearline.functions.columns import array_sql, text_literal
from wearline.schema import CHANNELS, SUBSET_KEYS, TABLE_SCHEMAS
from wearline.sources.sinks import write_table

MODEL_COLUMNS = ("feature_names", "coef", "intercept", "x_mean", "x_std")


@dataclass(frozen=True)
class LinearModel:
    """Predicts `intercept + sum(coef * (x - x_mean) / x_std)`; the arrays match `feature_names` by position."""

    feature_names: Sequence[str]
    coef: np.ndarray
    intercept: float
    x_mean: np.ndarray
    x_std: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> LinearModel:
        coef, x_mean, x_std = (
            np.array(values, dtype=float)
            for values in (row.coef, row.x_mean, row.x_std)
        )
        return cls(row.feature_names, coef, row.intercept, x_mean, x_std)

    def record(self) -> dict:
        return {name: getattr(self, name) for name in MODEL_COLUMNS}

    @property
    def weights(self) -> np.ndarray:
        """The coefficients in units of the unscaled features."""
        return self.coef / self.x_std

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Predict from a matrix of shape (n_features, n_rows). Predictions are not clamped and can be negative."""
        return self.intercept + self.weights @ (matrix - self.x_mean[:, None])


def save_models(models: DataFrame, path: str) -> None:
    """Write a model table as plain Parquet, which is portable and executes no code on load."""
    write_table(models, path, "models")


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table written by `save_models`, with one model per subset."""
    return spark.read.schema(TABLE_SCHEMAS["live_models"]).parquet(path)


def coefficients(models: DataFrame, keys: Sequence[str] = SUBSET_KEYS) -> DataFrame:
    """Explode a model table into one row per model and feature."""
    features = models.selectExpr(
        "*", "posexplode(feature_names) AS (feature_pos, feature_name)"
    )
    return features.selectExpr(
        *keys,
        "feature_name",
        "feature_pos",
        "coef[feature_pos] AS coef",
        "intercept",
        "x_mean[feature_pos] AS x_mean",
        "x_std[feature_pos] AS x_std",
    )


def validate_models(models: DataFrame) -> DataFrame:
    """Add `rolling_window`, parsed from the feature names, and `problem`, which is null for valid models.

    A model is valid if every feature is a channel or a rolling feature of a channel, and all rolling features
    share one window size greater than 1.
    """
    rolling_pattern = rf"\A(?:{'|'.join(CHANNELS)})_roll_(?:mean|std)_(0|[1-9][0-9]*)\z"
    derived = array_except(
        "feature_names", expr(array_sql(map(text_literal, CHANNELS)))
    )
    unknown = F.filter(derived, lambda name: ~name.rlike(rolling_pattern))
    windows = array_distinct(
        transform(derived, lambda name: regexp_extract(name, rolling_pattern, 1))
    )
    window = get(windows, 0).try_cast("int")
    validation_error = (
        when(
            size(unknown) > 0,
            concat(lit("unknown features: "), array_join(unknown, ", ")),
        )
        .when(
            size(windows) > 1,
            concat(lit("several windows: "), array_join(windows, ", ")),
        )
        .when(
            (size(windows) == 1) & ~(window > 1).eqNullSafe(True),
            concat(lit("bad window: "), windows[0]),
        )
    )
    return models.withColumns({"rolling_window": window, "problem": validation_error})
