"""Clustering of engines into failure patterns by the direction of their lifetime sensor drift."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    expr,
    lit,
    when,
    xxhash64,
)

from wearline.functions.columns import aggregate_sql, array_sql, unpivot_channels
from wearline.models.mllib import training_set
from wearline.operators.lookups import create_local_table
from wearline.operators.regimes import add_regime, fit_regime_scaler
from wearline.operators.skew import GroupSpec, SkewSplit
from wearline.schema import ENGINE_KEYS, SENSORS
from wearline.scratch import materialize

_PATTERN_DDL = (
    "prediction int, pattern int, leading_sensors string, centre array<double>"
)
_NUM_LEADING_SENSORS = 3
# Early stopping: end the search for k after this many consecutive values with no silhouette improvement.
_PATIENCE = 2


def lifetime_drift(readings: DataFrame, n_cycles: int = 20) -> DataFrame:
    """Compute each engine's sensor drift between the first and last `n_cycles` cycles of its history.

    `drift` is in standard deviations within the operating regime, and `drift_size` is its Euclidean norm. The two
    windows are compared by their medians, which capture a sustained shift of any size but are robust to spikes.
    """

    def add_cycle_bounds(df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        return skew_split.attach(
            df, first_cycle=F.min("cycle"), last_cycle=F.max("cycle")
        )

    is_early = f"cycle < first_cycle + {n_cycles}"
    is_late = f"cycle > last_cycle - {n_cycles}"
    boundary_readings = (
        GroupSpec.of(readings, ENGINE_KEYS)
        .apply(readings, add_cycle_bounds)
        .where(f"{is_early} OR {is_late}")
    )
    z_scores = fit_regime_scaler(readings).transform(add_regime(boundary_readings))
    unpivoted = unpivot_channels(
        z_scores, (*ENGINE_KEYS, "cycle", "first_cycle", "last_cycle"), SENSORS
    )
    early_median, late_median = (
        f"percentile_approx(value, 0.5) FILTER (WHERE {condition})"
        for condition in (is_early, is_late)
    )
    sensor_drifts = aggregate_sql(
        unpivoted,
        (*ENGINE_KEYS, "last_cycle", "place"),
        {"move": f"coalesce({late_median} - {early_median}, 0D)"},
    )
    drift_array_sql = "sort_array(collect_list(struct(place, move))).move"
    drifts = aggregate_sql(
        sensor_drifts, (*ENGINE_KEYS, "last_cycle"), {"drift": drift_array_sql}
    )
    return drifts.selectExpr(
        "*", "sqrt(aggregate(drift, 0D, (sum, x) -> sum + x * x)) AS drift_size"
    )


def _assign_clusters(
    directions: DataFrame, min_silhouette: float, seed: int
) -> DataFrame:
    """Add `prediction` from the k-means model with the best silhouette; all 0 if none reaches `min_silhouette`."""
    n_engines, n_distinct = directions.agg(
        count("*"), approx_count_distinct(xxhash64("direction"))
    ).first()
    vectors = directions.withColumn("features", array_to_vector("direction"))
    best_model = None
    best_k = 1
    best_silhouette = -1.0
    with training_set(vectors, ENGINE_KEYS, n_engines) as train_df:
        for k in range(2, n_distinct):
            if k > best_k + _PATIENCE:
                break
            model = KMeans(k=k, seed=seed, tol=1e-2).fit(train_df)
            silhouette = ClusteringEvaluator().evaluate(model.transform(train_df))
            if silhouette > best_silhouette:
                best_model, best_k, best_silhouette = model, k, silhouette
    return (
        best_model.transform(vectors)
        if best_silhouette >= min_silhouette
        else vectors.withColumn("prediction", lit(0))
    )


def _label_patterns(clustered: DataFrame) -> DataFrame:
    """Number the clusters by descending size and list the sensors that best distinguish each one.

    There are few clusters, so their centroids are collected to the driver.
    """
    mean_direction = array_sql(f"avg(direction[{i}])" for i in range(len(SENSORS)))
    clusters = aggregate_sql(
        clustered, ["prediction"], {"size": "count(*)", "centre": mean_direction}
    ).collect()
    clusters.sort(key=lambda cluster: (-cluster.size, cluster.prediction))
    mean_centroid = (
        np.mean([cluster.centre for cluster in clusters], axis=0)
        if len(clusters) > 1
        else 0.0
    )
    patterns = []
    for pattern_id, cluster in enumerate(clusters, 1):
        centroid = np.array(cluster.centre)
        leading_indices = np.argsort(-np.abs(centroid - mean_centroid))[
            :_NUM_LEADING_SENSORS
        ]
        leading_sensors = ", ".join(
            f"{SENSORS[i]} {'rises' if centroid[i] > 0 else 'falls'}"
            for i in leading_indices
        )
        patterns.append(
            (
                cluster.prediction,
                pattern_id,
                leading_sensors,
                centroid / (np.linalg.norm(centroid) or 1.0),
            )
        )
    return create_local_table(clustered.sparkSession, patterns, _PATTERN_DDL)


def group_failure_patterns(
    readings: DataFrame,
    min_silhouette: float = 0.3,
    min_drift: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Assign a `pattern` to each failed engine, selecting the number of patterns by silhouette score.

    If the best score is below `min_silhouette`, differences are treated as noise and the engines share one pattern.
    `similarity` is the cosine similarity between the engine's drift and its pattern's centroid. An engine whose
    drift is at most `min_drift` has no meaningful direction, so it gets a null pattern and a `no_pattern_reason`.
    """
    engines = materialize(lifetime_drift(readings), "drifts")
    has_drifted = col("drift_size") > min_drift
    directions = engines.where(has_drifted).withColumn(
        "direction", expr("transform(drift, x -> x / drift_size)")
    )
    clustered = _assign_clusters(directions, min_silhouette, seed)
    labelled = clustered.join(broadcast(_label_patterns(clustered)), "prediction")
    cosine_sql = "aggregate(zip_with(direction, centre, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    engine_cols = [*ENGINE_KEYS, "last_cycle", "drift_size"]
    reason = when(col("drift_size") == 0, "history too short or unchanging").otherwise(
        "drift within noise"
    )
    return labelled.selectExpr(
        *engine_cols, "pattern", "leading_sensors", f"{cosine_sql} AS similarity"
    ).unionByName(
        engines.where(~has_drifted).select(
            *engine_cols, reason.alias("no_pattern_reason")
        ),
        allowMissingColumns=True,
    )
