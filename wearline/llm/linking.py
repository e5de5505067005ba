"""Build connected components from buckets of similar items without listing all pairs or collecting a whole group."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from wearline.llm.frames import prepare_for_skew_join, materialize

_EDGES_PER_FILE = 250_000


def split_into_tiles(
    members: DataFrame, bucket_key: list[str], block_rows: int
) -> DataFrame:
    """Split buckets into tiles of bounded size, so that any two members of a bucket share a tile.

    Each bucket is hash-partitioned by `node` into blocks of about `block_rows` rows, and a tile is a pair of blocks.
    Each row is replicated to every tile it belongs to, with its own `block` and the tile's `low_block` and
    `high_block`. Most buckets fit in one block and therefore one tile.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    block_counts = members.groupBy(*bucket_key).agg(
        ceil(count("*") / block_rows).cast("int").alias("blocks")
    )
    oversized_buckets = materialize(
        block_counts.where(col("blocks") > 1), "crowded-buckets"
    )
    n_blocks = coalesce("blocks", lit(1))
    return (
        members.join(oversized_buckets, bucket_key, "left")
        .withColumn("block", pmod(F.hash("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )


class UnionFind:
    """Union-find over the rows of one batch. Reduces any number of edges to a forest with fewer edges than rows."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to `nodes` (node, first_id): the lowest `first_id` reachable via `edges` (node, other)."""
    stars = _contract_to_stars(edges).select("node", col("other").alias("root"))
    members = stars.union(stars.select("root", "root").distinct())
    labels = (
        members.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = nodes.join(
        members.join(prepare_for_skew_join(labels), "root").drop("root"), "node", "left"
    )
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))


def _contract_to_stars(raw_edges: DataFrame) -> DataFrame:
    """Rewire edges until each points from a node to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Both use partial aggregates and joins, so no node's adjacency list is ever collected.
    """
    oriented = raw_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(oriented.where(col("node") != col("other")).distinct(), "links")
    n_files = max(
        math.ceil(edges.count() / _EDGES_PER_FILE),
        raw_edges.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)).coalesce(n_files), "links")
        if edges.where("moved").isEmpty():
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = prepare_for_skew_join(_min_neighbours(edges)).withColumnRenamed(
        "node", "other"
    )
    return edges.join(min_neighbours, "other", "left").select(
        "node",
        coalesce("least", "other").alias("other"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    is_min = col("other") == col("least")
    rewired = edges.join(_min_neighbours(edges), "node").select(
        when(is_min, col("node")).otherwise(col("other")).alias("node"),
        col("least").alias("other"),
        (col("moved") | ~is_min).alias("moved"),
    )
    return rewired.groupBy("node", "other").agg(F.max("moved").alias("moved"))
