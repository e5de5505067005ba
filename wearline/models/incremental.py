"""Incremental ridge regression on the raw channels, using label-independent sufficient statistics.

A row's label is its engine's last cycle minus its own cycle, so a new reading can change every label of that
engine. However, the last cycle is constant within an engine, so its cross-products with the channels depend
only on each engine's row count and means. The model can therefore be fitted from mergeable summaries:

* per subset, the moments of the channels and the cycle;
* per engine, the row count, last cycle and means;
* per subset, the moments of the engine summaries, where an updated summary replaces the previous version.

Readings are never shuffled, labelled or re-read when new data arrives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.functions.columns import aggregate_sql
from wearline.models.moments import MOMENTS_DDL, Moments, group_moments
from wearline.models.ridge import refine_models, solve_groups
from wearline.operators.lookups import compute_once, join_summary
from wearline.operators.rolling import FeatureScan
from wearline.schema import CHANNELS, ENGINE_KEYS, ENGINE_DDL, SUBSET_KEYS, build_ddl

_VARIABLES = (*CHANNELS, "cycle")
SUBSET_SUMMARY_DDL = f"subset string, {MOMENTS_DDL}"
ENGINE_SUMMARY_DDL = (
    f"{ENGINE_DDL}, n_rows bigint, last_cycle bigint, {build_ddl(_VARIABLES)}"
)


def summarize_subsets(readings: DataFrame) -> DataFrame:
    return group_moments(FeatureScan(readings), SUBSET_KEYS, _VARIABLES)


def as_engine_summaries(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial engine summary with a row count of 1."""
    filled_cols = (f"coalesce({name}, 0D) AS {name}" for name in _VARIABLES)
    return readings.selectExpr(
        *ENGINE_KEYS, "1L AS n_rows", "cycle AS last_cycle", *filled_cols
    )


def merge_engine_summaries(
    partials: DataFrame, subset_summaries: DataFrame
) -> DataFrame:
    """Merge partial summaries into one per engine.

    Values are centred on the subset means before summing, to avoid precision loss over long histories.
    """
    with_subset_means = join_summary(
        partials, subset_summaries.select(*SUBSET_KEYS, "means"), SUBSET_KEYS
    )
    mean_exprs = {
        name: f"any_value(means[{i}]) + sum(n_rows * ({name} - means[{i}])) / sum(n_rows)"
        for i, name in enumerate(_VARIABLES)
    }
    return aggregate_sql(
        with_subset_means,
        ENGINE_KEYS,
        {"n_rows": "sum(n_rows)", "last_cycle": "max(last_cycle)", **mean_exprs},
    )


def _add_label_moments(row_moments: Moments, engine_moments: Moments) -> Moments:
    """Derive the moments of (channels, label) from the row moments and the moments of engine means and last cycles."""
    products = engine_moments.products.copy()
    products[:-1, :-1] = row_moments.products
    means = np.append(row_moments.means, engine_moments.means[-1])
    label_transform = np.identity(len(means))[:-1]
    label_transform[-1, -2:] = (-1.0, 1.0)
    return Moments(
        row_moments.n_rows,
        label_transform @ means,
        label_transform @ products @ label_transform.T,
    )


def summarize_between_engines(engine_summaries: DataFrame) -> DataFrame:
    """Compute the moments of each subset's engine summaries, weighted by row count."""
    return group_moments(
        FeatureScan(engine_summaries),
        SUBSET_KEYS,
        [*_VARIABLES, "last_cycle"],
        counts="n_rows",
    )


def fit_from_summaries(
    subset_summaries: DataFrame, between_engine_moments: DataFrame, l2: float
) -> DataFrame:
    """Fit one model per subset from summaries, equivalent to labelling and fitting on the underlying readings."""
    schema = StructType.fromDDL(SUBSET_SUMMARY_DDL)
    arrow_schema = to_arrow_schema(schema)

    def compute_labelled_moments(
        row_moments: pa.Table, engine_moments: pa.Table
    ) -> pa.Table:
        labelled = _add_label_moments(
            Moments.from_row(row_moments, 0), Moments.from_row(engine_moments, 0)
        )
        return pa.Table.from_pylist(
            [{"subset": row_moments["subset"][0].as_py(), **labelled.record()}],
            arrow_schema,
        )

    labelled = (
        subset_summaries.groupBy(*SUBSET_KEYS)
        .cogroup(between_engine_moments.groupBy(*SUBSET_KEYS))
        .applyInArrow(compute_labelled_moments, schema)
    )
    return solve_groups(labelled, CHANNELS, l2)


def fit_channel_ridge(readings: DataFrame, l2: float = 1.0) -> DataFrame:
    """Fit one ridge model per subset on the 24 channels, filling missing values with 0."""
    subset_summaries = compute_once(summarize_subsets(readings))
    engine_summaries = compute_once(
        merge_engine_summaries(as_engine_summaries(readings), subset_summaries)
    )
    with_last_cycle = join_summary(
        readings, engine_summaries.select(*ENGINE_KEYS, "last_cycle"), ENGINE_KEYS
    )
    labelled = with_last_cycle.withColumn("rul", col("last_cycle") - col("cycle"))
    return refine_models(
        fit_from_summaries(
            subset_summaries, summarize_between_engines(engine_summaries), l2
        ),
        labelled,
        CHANNELS,
        l2,
    )
