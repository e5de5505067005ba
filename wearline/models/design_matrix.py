"""Standardised design matrix as a DataFrame, for use with external ML libraries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wearline.functions.columns import array_sql, text_literal
from wearline.functions.feature_names import DEFAULT_WINDOW, model_feature_names
from wearline.models.moments import group_moments, with_divisors
from wearline.operators.features import NAMES_METADATA, build_training_scan
from wearline.operators.lookups import compute_once, join_summary, try_collect
from wearline.operators.rolling import FeatureBatch, to_list_array
from wearline.operators.stretches import MaterializedScan
from wearline.schema import READING_KEY_COLUMNS, SUBSET_KEYS


def standardized_features(
    readings: DataFrame, window: int = DEFAULT_WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Return the standardised design matrix and its scaling parameters.

    The matrix has one row per reading, with `rul` and a `features` array. The parameters have one row per subset,
    with `feature_names`, `x_mean` and `x_std`.

    Missing features are filled with 0 before scaling, as in training and scoring. The readings are sorted once;
    the features are computed twice, which is cheaper than persisting them between the two passes. With few subsets
    the scaling parameters are sent in the task closure; otherwise they are joined to the unscaled features.
    """
    feature_names = model_feature_names(window)
    passthrough_cols = [*READING_KEY_COLUMNS, "rul"]
    scan = MaterializedScan.of(readings, window)
    scaling_params = compute_once(
        with_divisors(group_moments(scan, SUBSET_KEYS, feature_names)).selectExpr(
            *SUBSET_KEYS,
            f"{array_sql(map(text_literal, feature_names))} AS feature_names",
            "means AS x_mean",
            "divisors AS x_std",
        )
    )
    collected_params = try_collect(scaling_params)
    params_by_subset = {
        row.subset: (np.array(row.x_mean), np.array(row.x_std))
        for row in collected_params or ()
    }

    def standardize(batches: Iterator[FeatureBatch]) -> Iterator[pa.RecordBatch]:
        for (subset,), rows in (
            group for batch in batches for group in batch.split(SUBSET_KEYS)
        ):
            x_mean, x_std = params_by_subset.get(subset, (0.0, 1.0))
            features = to_list_array((rows.matrix(feature_names).T - x_mean) / x_std)
            yield pa.record_batch(
                [*rows.columns(passthrough_cols), features],
                [*passthrough_cols, "features"],
            )

    schema = StructType(
        [
            *scan.fields(passthrough_cols),
            StructField("features", ArrayType(DoubleType())),
        ]
    )
    matrix = scan.map(standardize, [*passthrough_cols, *feature_names], schema)
    if collected_params is None:
        z_scores = expr(
            "transform(features, (x, place) -> (x - x_mean[place]) / x_std[place]) AS features"
        )
        matrix = join_summary(
            matrix, scaling_params.drop("feature_names"), SUBSET_KEYS
        ).select(*passthrough_cols, z_scores)
    return (
        matrix.withMetadata("features", {NAMES_METADATA: feature_names}),
        scaling_params,
    )


def gram_matrix(readings: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return the upper triangle of each subset's Gram matrix of standardised features and the centred label.

    The label is indexed after the last feature.
    """
    feature_names = model_feature_names(window)
    n_variables = len(feature_names) + 1
    moments = with_divisors(
        group_moments(
            build_training_scan(readings, window), SUBSET_KEYS, [*feature_names, "rul"]
        )
    )
    entries = moments.selectExpr(
        *SUBSET_KEYS,
        "n_rows",
        "products",
        f"array_append(slice(divisors, 1, {len(feature_names)}), 1D) AS units",
    ).selectExpr(
        *SUBSET_KEYS, "n_rows", "units", "posexplode(products) AS (at, product)"
    )
    return (
        entries.selectExpr(
            "*",
            f"CAST(at DIV {n_variables} AS int) AS pos_a",
            f"at % {n_variables} AS pos_b",
        )
        .where("pos_a <= pos_b")
        .selectExpr(
            *SUBSET_KEYS,
            "pos_a",
            "pos_b",
            "n_rows",
            "product / units[pos_a] / units[pos_b] AS product_sum",
        )
    )
