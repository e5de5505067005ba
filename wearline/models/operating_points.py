"""Identify engine operating points with k-means on the three operational settings.

Readings are first aggregated to distinct settings with row counts. Lloyd's algorithm then runs one aggregation
per iteration until cluster assignments stop changing. If convergence is slow, the centres are refined on a weighted
grid of bounded size, which saves many passes. The algorithm is deterministic, so the same readings give the same
regimes regardless of partitioning, which MLlib's k-means does not guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    col,
    count,
    create_map,
    desc,
    expr,
    lit,
    max_by,
    rint,
    xxhash64,
)

from wearline.functions.columns import array_sql
from wearline.functions.scores import nominal_regime
from wearline.operators.lookups import create_local_table
from wearline.schema import SETTINGS, build_ddl
from wearline.scratch import materialize, scratch_scope

Point = tuple[float, ...]

_STEPS_BETWEEN_GRIDS = 3
_CELLS_PER_RADIUS = (128, 32, 8)
_MAX_CELLS = 100_000
_MAX_GRID_ITERATIONS = 200


def _squared_distances(centres: Sequence[Point]) -> Column:
    distances = (
        " + ".join(f"pow({name} - ({x!r}D), 2)" for name, x in zip(SETTINGS, centre))
        for centre in centres
    )
    return expr(f"CAST({array_sql(distances)} AS array<double>)")


def _nearest_centre_index(distances: Column) -> Column:
    """Return the 1-based index of the nearest centre, or null if a setting is missing."""
    return array_position(distances, array_min(distances)).cast("int")


def _summarize_clusters(
    points: DataFrame, cluster: Column, distance: Column, n_clusters: int
) -> list[Row]:
    """Collect the size, mean, farthest point and membership hash of the `n_clusters` largest clusters."""
    clusters = points.groupBy(cluster.alias("cluster")).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_points"),
        expr(
            array_sql(f"sum({name} * n_rows) / sum(n_rows)" for name in SETTINGS)
        ).alias("mean"),
        F.max(distance).alias("reach"),
        array(*(max_by(name, distance) for name in SETTINGS)).alias("farthest"),
        bit_xor(xxhash64(*SETTINGS)).alias("signature"),
    )
    return clusters.orderBy(desc("n_rows"), "signature").limit(n_clusters).collect()


def _next_centres(clusters: Sequence[Row], n_clusters: int) -> list[list[float]]:
    """Return the cluster means, adding the farthest points of the widest clusters if more centres are needed."""
    splittable = sorted(
        (c for c in clusters if c.n_points > 1 and c.reach > 0), key=lambda c: -c.reach
    )
    return sorted(
        ([c.mean for c in clusters] + [c.farthest for c in splittable])[:n_clusters]
    )


def _aggregate_grid_cells(
    distances_df: DataFrame, clusters: Sequence[Row], cells_per_radius: int
) -> DataFrame:
    """Compute the mean and row count of each non-empty cell. Grids are per cluster, so no cell spans two clusters."""
    cluster = _nearest_centre_index(col("distances"))
    radii = create_map(
        *(lit(value) for c in clusters for value in (c.cluster, c.reach**0.5 or 1.0))
    )
    cell = [rint(col(name) / radii[cluster] * cells_per_radius) for name in SETTINGS]
    means = (expr(f"sum({name} * n_rows) / sum(n_rows) AS {name}") for name in SETTINGS)
    return (
        distances_df.groupBy(cluster, *cell)
        .agg(*means, F.sum("n_rows").alias("n_rows"))
        .select(*SETTINGS, "n_rows")
    )


def _refine_centres(
    distances_df: DataFrame, clusters: Sequence[Row]
) -> list[list[float]]:
    """Refine the centres on the finest grid small enough to collect. The result fits no worse than the cluster means."""
    for cells_per_radius in _CELLS_PER_RADIUS:
        cells = (
            _aggregate_grid_cells(distances_df, clusters, cells_per_radius)
            .limit(_MAX_CELLS + 1)
            .toArrow()
        )
        if len(cells) <= _MAX_CELLS:
            return _run_kmeans_on_grid(
                cells.sort_by([(name, "ascending") for name in SETTINGS]), clusters
            )
    return sorted(c.mean for c in clusters)


def _run_kmeans_on_grid(cells: pa.Table, clusters: Sequence[Row]) -> list[list[float]]:
    points = np.column_stack([cells[name] for name in SETTINGS])
    weights = cells["n_rows"].to_numpy()
    centres = np.array(sorted(c.mean for c in clusters))
    labels = None
    for _ in range(_MAX_GRID_ITERATIONS):
        previous_labels = labels
        labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        for label in np.unique(labels):
            centres[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
    return sorted(centres.tolist())


@dataclass(frozen=True)
class OperatingPoints:
    """Cluster centres in ascending order, and the number of readings in each cluster."""

    centres: tuple[Point, ...]
    sizes: tuple[int, ...]

    @classmethod
    def fit(
        cls, readings: DataFrame, n_clusters: int = 6, max_steps: int = 2000
    ) -> OperatingPoints:
        """Cluster readings with no missing settings. Fewer clusters result only from too few distinct points."""
        with scratch_scope(readings.sparkSession):
            complete = readings.select(*SETTINGS).dropna()
            points = materialize(
                complete.groupBy(*SETTINGS).agg(count("*").alias("n_rows")), "settings"
            )
            # Initialize from the nominal regimes; no iteration can produce a worse fit.
            clusters = _summarize_clusters(
                points, nominal_regime(), lit(0.0), n_clusters
            )
            centres = _next_centres(clusters, n_clusters)
            for step in range(1, max_steps + 1):
                distances_df = points.withColumn(
                    "distances", _squared_distances(centres)
                )
                previous_signatures = {cluster.signature for cluster in clusters}
                clusters = _summarize_clusters(
                    distances_df,
                    _nearest_centre_index(col("distances")),
                    array_min("distances"),
                    n_clusters,
                )
                has_all_clusters = len(clusters) == n_clusters or all(
                    c.n_points == 1 or c.reach == 0 for c in clusters
                )
                if (
                    has_all_clusters
                    and {cluster.signature for cluster in clusters}
                    == previous_signatures
                ):
                    clusters.sort(key=lambda cluster: cluster.mean)
                    return cls(
                        tuple(tuple(c.mean) for c in clusters),
                        tuple(c.n_rows for c in clusters),
                    )
                should_refine = has_all_clusters and step % _STEPS_BETWEEN_GRIDS == 0
                centres = (
                    _refine_centres(distances_df, clusters)
                    if should_refine
                    else _next_centres(clusters, n_clusters)
                )
        raise ArithmeticError(
            f"The operating points did not settle within {max_steps} steps"
        )

    def assign(self, readings: DataFrame) -> DataFrame:
        """Add `regime`, the 1-based index of the nearest centre."""
        return readings.withColumn(
            "regime", _nearest_centre_index(_squared_distances(self.centres))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (regime, size, *centre)
            for regime, (size, centre) in enumerate(zip(self.sizes, self.centres), 1)
        )
        return create_local_table(
            spark, rows, f"regime int, n_rows bigint, {build_ddl(SETTINGS)}"
        )
