"""Ridge regression for remaining useful life (RUL).

A single pass aggregates the training rows into moments. Scaling, fits for any penalty and cross-validation errors
are then computed from those small matrices, in one task per subset, without rescanning the rows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, lit, pmod, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.functions.columns import array_sql, quoted
from wearline.functions.feature_names import DEFAULT_WINDOW, model_feature_names
from wearline.models.linear import LinearModel
from wearline.models.moments import Moments, group_moments, iter_keyed_moments
from wearline.operators.features import build_training_scan
from wearline.operators.lookups import compute_once, join_summary
from wearline.operators.rolling import FeatureScan
from wearline.operators.skew import GroupSpecLike
from wearline.schema import ENGINE_KEYS, HISTORY_ORDER, MODEL_DDL, SUBSET_KEYS

DEFAULT_L2 = 10.0
TUNING_WINDOWS = (5, 10, 20)
TUNING_PENALTIES = (1, 10, 100, 1000)
FOLDS = 5
_TRIAL_DDL = f"subset string, rolling_window int, l2 double, n_rows bigint, rmse double, {MODEL_DDL}"


def validate_penalty(l2: float) -> None:
    if not l2 >= 0:
        raise ValueError(f"The ridge penalty must not be negative, but is {l2}")


def solve_ridge(
    moments: Moments, feature_names: Sequence[str], l2: float, standardize: bool = True
) -> LinearModel:
    """Minimise the sum of squared errors plus `l2` times the sum of squared coefficients.

    The label is the last variable of `moments`, and its mean is the intercept. The coefficients apply to
    the features' z-scores, or to the raw features if `standardize` is false.
    """
    means = moments.means[:-1]
    products = moments.products[:-1, :-1]
    if standardize:
        x_mean, x_std = means, moments.divisors()[:-1]
    else:
        x_mean = np.zeros(len(feature_names))
        x_std = np.ones(len(feature_names))
        products = products + moments.n_rows * np.outer(means, means)
    lhs = products / np.outer(x_std, x_std) + l2 * np.identity(len(feature_names))
    rhs = moments.products[:-1, -1] / x_std
    coef = np.linalg.solve(lhs, rhs) if l2 > 0 else np.linalg.lstsq(lhs, rhs)[0]
    return LinearModel(
        list(feature_names), coef, float(moments.means[-1]), x_mean, x_std
    )


def squared_error(model: LinearModel, moments: Moments) -> float:
    """Return the model's sum of squared errors on the rows summarized by `moments`."""
    residual_weights = np.append(model.weights, -1.0)
    bias = model.predict(moments.means[:-1, None])[0] - moments.means[-1]
    return (
        max(float(residual_weights @ moments.products @ residual_weights), 0.0)
        + moments.n_rows * bias**2
    )


def solve_groups(
    moments: DataFrame,
    feature_names: Sequence[str],
    l2: float,
    keys: Sequence[str] = SUBSET_KEYS,
    standardize: bool = True,
) -> DataFrame:
    """Fit a ridge model to each group's moments and return the model table."""
    validate_penalty(l2)
    schema = StructType([*moments.select(*keys).schema, *StructType.fromDDL(MODEL_DDL)])
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(batches):
        for key, group in iter_keyed_moments(batches, keys):
            record = {
                **dict(zip(keys, key)),
                **solve_ridge(group, feature_names, l2, standardize).record(),
            }
            yield pa.RecordBatch.from_pylist([record], arrow_schema)

    return moments.mapInArrow(solve_partition, schema)


def fit_ridge(
    training_data: FeatureScan | DataFrame,
    feature_names: Sequence[str],
    l2: float = 1.0,
    label: str = "rul",
    keys: Sequence[str] = SUBSET_KEYS,
    standardize: bool = True,
) -> DataFrame:
    """Fit one model per group on labelled rows; see `solve_ridge`. Missing features and labels are treated as 0."""
    scan = (
        training_data
        if isinstance(training_data, FeatureScan)
        else FeatureScan(training_data)
    )
    return solve_groups(
        group_moments(scan, keys, [*feature_names, label]),
        feature_names,
        l2,
        keys,
        standardize,
    )


def refine_models(
    models: DataFrame, training_df: DataFrame, feature_names: Sequence[str], l2: float
) -> DataFrame:
    """Apply one step of iterative refinement to models of `rul` on `feature_names`, using their training rows.

    With nearly collinear features, rounding error in the moments halves the coefficients' significant digits.
    Fitting the residuals, which are computed directly from the rows, recovers the lost precision.
    """
    models = compute_once(models)
    schema = models.schema
    arrow_schema = to_arrow_schema(schema)

    def refine_partition(batches):
        for batch in batches:
            for row, (_, moments) in zip(
                batch.select(schema.names).to_pylist(), iter_keyed_moments([batch], ())
            ):
                products = moments.products.copy()
                products[:-1, -1] -= l2 * np.multiply(row["coef"], row["x_std"])
                coef = (
                    row["coef"]
                    + solve_ridge(
                        Moments(moments.n_rows, moments.means, products),
                        feature_names,
                        l2,
                    ).coef
                )
                yield pa.RecordBatch.from_pylist([{**row, "coef": coef}], arrow_schema)

    values = array_sql(f"coalesce({quoted(name)}, 0D)" for name in feature_names)
    terms = f"transform({values}, (x, at) -> coef[at] * (x - x_mean[at]) / x_std[at])"
    residual = expr(f"aggregate({terms}, rul - intercept, (rest, term) -> rest - term)")
    residuals = FeatureScan(
        join_summary(training_df, models, SUBSET_KEYS).withColumn("_residual", residual)
    )
    residual_moments = group_moments(
        residuals, SUBSET_KEYS, [*feature_names, "_residual"]
    )
    return residual_moments.join(models, list(SUBSET_KEYS)).mapInArrow(
        refine_partition, schema
    )


def train_rul_models(
    histories: DataFrame,
    l2: float = DEFAULT_L2,
    window: int = DEFAULT_WINDOW,
    by: GroupSpecLike = ENGINE_KEYS,
    order: Sequence[str] = HISTORY_ORDER,
) -> DataFrame:
    """Train one model per subset on run-to-failure histories, using the channels and their rolling features."""
    feature_names = model_feature_names(window)
    return fit_ridge(
        build_training_scan(histories, window, by, order), feature_names, l2
    )


def _validation_rmse(
    folds: Sequence[Moments], feature_names: Sequence[str], l2: float
) -> float | None:
    if len(folds) < 2:
        return None
    errors = (
        squared_error(
            solve_ridge(
                reduce(add, (other for other in folds if other is not fold)),
                feature_names,
                l2,
            ),
            fold,
        )
        for fold in folds
    )
    return float(np.sqrt(sum(errors) / sum(fold.n_rows for fold in folds)))


def cross_validate(
    histories: DataFrame,
    windows: Sequence[int] = TUNING_WINDOWS,
    penalties: Sequence[float] = TUNING_PENALTIES,
    n_folds: int = FOLDS,
    order: Sequence[str] = HISTORY_ORDER,
) -> DataFrame:
    """Grid-search windows and penalties for each subset in a single pass, with folds grouped by engine.

    Each trial contains its cross-validated `rmse` (null if all of the subset's engines are in one fold) and
    the model fitted with those hyperparameters on all of the subset's rows.
    """
    for l2 in penalties:
        validate_penalty(l2)
    features_by_window = {window: model_feature_names(window) for window in windows}
    variables = [
        *dict.fromkeys(name for names in features_by_window.values() for name in names),
        "rul",
    ]
    schema = StructType.fromDDL(_TRIAL_DDL)
    arrow_schema = to_arrow_schema(schema)

    def run_trials(subset_folds: pa.Table) -> pa.Table:
        subset = subset_folds["subset"][0].as_py()
        trials = []
        for window, feature_names in features_by_window.items():
            indices = [variables.index(name) for name in (*feature_names, "rul")]
            fold_moments = [
                fold.pick(indices)
                for _, fold in iter_keyed_moments([subset_folds.sort_by("fold")], ())
            ]
            total_moments = reduce(add, fold_moments)
            for l2 in penalties:
                trial = {
                    "subset": subset,
                    "rolling_window": window,
                    "l2": float(l2),
                    "n_rows": total_moments.n_rows,
                }
                rmse = _validation_rmse(fold_moments, feature_names, l2)
                trials.append(
                    {
                        **trial,
                        "rmse": rmse,
                        **solve_ridge(total_moments, feature_names, l2).record(),
                    }
                )
        return pa.Table.from_pylist(trials, arrow_schema)

    scan = build_training_scan(
        histories.withColumn("fold", pmod("unit", lit(n_folds))),
        max(windows),
        order=order,
    )
    return (
        group_moments(scan, [*SUBSET_KEYS, "fold"], variables)
        .groupBy(*SUBSET_KEYS)
        .applyInArrow(run_trials, schema)
    )


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Select the lowest-RMSE trial per subset, breaking ties by shorter window, then stronger penalty."""
    rank_window = Window.partitionBy(*SUBSET_KEYS).orderBy(
        asc_nulls_last("rmse"), "rolling_window", desc("l2")
    )
    return (
        trials.withColumn("_place", row_number().over(rank_window))
        .where("_place = 1")
        .drop("_place")
    )
