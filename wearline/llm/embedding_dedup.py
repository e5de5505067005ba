"""Deduplicate embeddings by cosine similarity within spherical k-means cells, keeping one vector per component.

Each vector is assigned to several of its nearest cells, so a similar pair split by one cell boundary can still share
another cell. There are no false positive edges, but some edges may be missed; `probes` trades compute for recall.
The number of cells grows with the square root of the vector count, which balances assignment and comparison costs.

Tile size grows with cell size, up to a limit on task memory, so only oversized cells replicate their vectors. Large
tables are compared in several passes, so that the shuffle holds about one copy of the vectors at a time.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
)

from wearline.llm.batches import list_array, map_chunks, concat_ranges
from wearline.llm.frames import attach, materialize, hash128
from wearline.llm.linking import UnionFind, label_components, split_into_tiles

_KMEANS_ITERATIONS = 8
_SAMPLE_ROWS_PER_CELL = 32
_DOT_PRODUCTS_PER_BATCH = 1 << 20
_MIN_BLOCK_ROWS = 1024
_MAX_BLOCK_VALUES = 1 << 22
_BUCKET_KEY = ["label", "size", "cell"]
_EDGE_SCHEMA = "node long, other long, n_links long"


class _CoarseQuantizer(NamedTuple):
    """Fitted centroids, the total element count of the vectors they cover, and the mean rows per label and cell."""

    centres: np.ndarray
    n_values: float
    mean_rows: float

    @property
    def block_rows(self) -> int:
        return max(
            _MIN_BLOCK_ROWS,
            min(
                math.ceil(2 * self.mean_rows),
                _MAX_BLOCK_VALUES // self.centres.shape[1],
            ),
        )


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    probes: int = 5,
    max_sample_values: int = 1 << 24,
    block_rows: int | None = None,
    values_per_pass: int = 1 << 28,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row: its id, `n_links`, `component_id` (the lowest id in its component) and `kept`.

    Two vectors match if they have the same label and dimension and their cosine similarity, in double precision, is
    at least `min_cosine`. Without a `label_column`, all vectors share one label. Centroids are fitted on a sample of
    at most `max_sample_values` vector elements, which also bounds their size. Every vector is assigned and compared:
    exact duplicates are collapsed into one node, and cells larger than `block_rows` (by default, twice the mean cell
    size) are split into tiles across tasks. One pass runs per `values_per_pass` elements to shuffle, up to `probes`
    passes. Neither `block_rows` nor `values_per_pass` affects the result.

    A row has no matches if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Duplicate rows match each other. A row with a null id can match but never supplies the component id, and
    is kept only if every id in its component is null. Other columns are ignored. Empty input yields no rows.
    """
    if not -1 <= min_cosine <= 1 or min(probes, values_per_pass) < 1:
        raise ValueError(
            "min_cosine must be from -1 to 1, and probes and values_per_pass positive"
        )
    vector = col(vector_column)
    label = col(label_column) if label_column else lit(0)
    hashed = vectors.select(
        col(id_column).alias("id"),
        label.alias("label"),
        vector.alias("vector"),
        when(
            label.isNotNull() & _is_valid_vector(vector),
            hash128(label, size(vector), vector),
        ).alias("digest"),
    )
    by_vector = hashed.where(col("digest").isNotNull()).groupBy(
        "digest", "label", "vector"
    )
    nodes = by_vector.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    nodes = materialize(
        nodes.withColumns(
            {"size": size("vector"), "node": monotonically_increasing_id()}
        ),
        "distinct-vectors",
    )

    quantizer = _fit_quantizer(nodes, min_cosine, probes, max_sample_values)
    nearest_cells = _nearest_cells(quantizer.centres, probes).alias("cells")
    assigned = materialize(
        nodes.select("node", "label", "size", "copies", "vector", nearest_cells),
        "assigned-vectors",
    )
    members = assigned.withColumn("cell", explode("cells"))
    n_passes = int(
        np.clip(math.ceil(probes * quantizer.n_values / values_per_pass), 1, probes)
    )
    block_rows = quantizer.block_rows if block_rows is None else block_rows
    shards = (
        members.where(col("cell") % n_passes == pass_index)
        for pass_index in range(n_passes)
    )
    edges = reduce(
        DataFrame.union,
        (_find_edges_within_cells(shard, min_cosine, block_rows) for shard in shards),
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = label_components(
        nodes.select("node", "first_id", "digest", "copies"), edges
    ).join(degrees, "node", "left")

    def build_output_columns(node: Column) -> dict[str, Column]:
        n_links = coalesce(node["n_links"], lit(0)) + coalesce(
            node["copies"] - 1, lit(0)
        )
        return {
            "n_links": n_links,
            "component_id": coalesce(node["component_id"], "id"),
        }

    annotated = attach(
        hashed.select("id", "digest"),
        components,
        build_output_columns,
        digest=col("digest"),
    )
    is_kept = col("id").eqNullSafe(col("component_id"))
    return annotated.select(
        col("id").alias(id_column), "n_links", "component_id", is_kept.alias("kept")
    )


def spherical_kmeans(
    points: np.ndarray, n_cells: int, merge_cosine: float
) -> np.ndarray:
    """Fit at most `n_cells` unit-length centroids. `points` must be unit vectors in random order.

    Centroids with a cosine similarity of at least `merge_cosine` are merged. Otherwise, a large cluster of near
    duplicates would attract many centroids and be split across their cells.
    """
    centroids = points[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
        keep_mask = np.ones(len(centroids), bool)
        for _, duplicate_indices, _ in _iter_similar_pairs(
            centroids, None, merge_cosine
        ):
            keep_mask[duplicate_indices] = False
        centroids = centroids[keep_mask]
    return centroids


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is finite and non-zero. A null element makes the NaN check null, so it never passes."""
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double")
    )
    return (
        ~array_contains(vector, lit(math.nan).cast("float"))
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _fit_quantizer(
    nodes: DataFrame, min_cosine: float, probes: int, max_sample_values: int
) -> _CoarseQuantizer:
    """Fit centroids on vectors of the most common dimension.

    Other vectors are truncated or padded to that dimension for cell assignment only.
    """
    label_counts = nodes.groupBy("size", "label").agg(
        count("*").cast("double").alias("rows")
    )
    dim_stats = label_counts.groupBy("size").agg(
        F.sum("rows").alias("rows"), F.sum(F.pow("rows", 2)).alias("pairs")
    )
    most_common = dim_stats.orderBy(desc("rows"), "size").first()
    if most_common is None:
        return _CoarseQuantizer(np.ones((1, 1), np.float32), 0, 0)
    dim, n_rows, n_pairs = most_common
    n_cells = math.ceil(probes * math.sqrt(n_pairs / n_rows))
    sample_rows = max(1, min(n_cells * _SAMPLE_ROWS_PER_CELL, max_sample_values // dim))
    hash_fraction = pmod(col("digest.low"), lit(1 << 52)) / (1 << 52)
    sampled_nodes = nodes.where(
        (col("size") == dim) & (hash_fraction < (sample_rows + 64) / n_rows)
    )
    sample = (
        sampled_nodes.orderBy("digest")
        .select("vector")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = spherical_kmeans(
        _normalize_rows(_as_matrix(sample, dim)).astype(np.float32), n_cells, min_cosine
    )
    return _CoarseQuantizer(
        centroids, n_rows * dim, probes * n_pairs / n_rows / min(n_cells, sample_rows)
    )


def _nearest_cells(centroids: np.ndarray, probes: int) -> Column:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = _normalize_rows(_as_matrix(vectors, centroids.shape[1])).astype(
            np.float32
        )
        cells = _nearest_centroids(points, centroids, probes)
        return list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))

    return map_chunks(
        col("vector"), lambda chunks: map(assign_cells, chunks), "array<int>"
    )


def _batch_row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Split the rows of a similarity matrix into batches small enough to compute at once."""
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(n_columns, 1))
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Find each point's `k` nearest centroids. For small `k`, repeated argmax is much faster than argpartition."""
    top_k = np.empty((len(points), min(k, len(centroids))), np.int32)
    for batch in _batch_row_slices(len(points), len(centroids)):
        cosines = points[batch] @ centroids.T
        for rank in range(top_k.shape[1]):
            top_k[batch, rank] = cosines.argmax(axis=1)
            cosines[np.arange(len(cosines)), top_k[batch, rank]] = -np.inf
    return top_k


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    offsets = vectors.offsets.to_numpy()
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = vectors.values.to_numpy()[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _find_edges_within_cells(
    members: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    tiles = split_into_tiles(members, _BUCKET_KEY, block_rows).groupBy(
        *_BUCKET_KEY, "low_block", "high_block"
    )
    return materialize(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, min_cosine), _EDGE_SCHEMA),
        "vector-links",
    )


def _iter_similar_pairs(
    points: np.ndarray, others: np.ndarray | None, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch, yield the matching row indices of `points` and `others`, and a boolean mask of their pairs.

    If `others` is None, each point is compared with the points after it.
    """
    for batch in _batch_row_slices(
        len(points), len(points if others is None else others)
    ):
        candidates, column_offset = (
            (points[batch.start :], batch.start) if others is None else (others, 0)
        )
        is_similar = points[batch] @ candidates.T >= min_cosine
        if others is None:
            is_similar[:, : len(is_similar)] &= ~np.tri(len(is_similar), dtype=bool)
        rows = np.flatnonzero(is_similar.any(axis=1))
        if len(rows):
            columns = np.flatnonzero(is_similar[rows].any(axis=0))
            yield batch.start + rows, column_offset + columns, is_similar[rows].take(
                columns, axis=1
            )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched vector's degree within the tile and one edge to its root, which preserves connectivity.

    A pair that shares several cells is counted only in the lowest-numbered one.
    """
    cell, dim, low, high = (
        tile[name][0].as_py() for name in ("cell", "size", "low_block", "high_block")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    points = _normalize_rows(_as_matrix(tile["vector"].combine_chunks(), dim))
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    lower_cells = np.where(cells < cell, cells, -1)

    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    union_find = UnionFind(len(tile))
    n_links = np.zeros(len(tile))
    for rows, columns, is_edge in _iter_similar_pairs(
        points[low_rows], None if low == high else points[high_rows], min_cosine
    ):
        rows, columns = low_rows[rows], high_rows[columns]
        for other_cell in np.ascontiguousarray(cells[columns].T):
            for lower_cell in lower_cells[rows].T:
                is_edge &= lower_cell[:, None] != other_cell
        left, right = np.nonzero(is_edge)
        left, right = rows[left], columns[right]
        union_find.unite(left, right)
        n_links += np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
    edges = pa.table(
        {
            "node": nodes,
            "other": nodes[union_find.roots],
            "n_links": n_links.astype(np.int64),
        }
    )
    return edges.filter(n_links > 0)
