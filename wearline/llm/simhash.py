"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into `b` blocks, two fingerprints that differ in at most `d` bits match on at least `b - d`
blocks (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore bucketed once per combination of `b - d`
blocks, and the Hamming distance is verified within each bucket. The result is exact for any `b > d`.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, xxhash64

from wearline.llm.batches import map_chunks, map_groups, find_runs
from wearline.llm.frames import (
    hint_shuffle_hash,
    prepare_for_skew_join,
    materialize,
    text_or_empty,
    unused_column_name,
)
from wearline.llm.linking import UnionFind, label_components, split_into_tiles

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 50_000
# Shuffling one row costs about as much as this many comparisons.
_ROW_COST = 200


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. A text that is null or has no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_chunks(
        text.cast("binary"), lambda chunks: map(fingerprint_chunk, chunks), "long"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 2048,
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. They are deduplicated before comparison,
    and a bucket with more than `block_rows` distinct fingerprints is split across several tasks.

    Null and empty texts have fingerprint zero and are linked like any other. Rows with a duplicate id are each grouped
    by their own text. Rows with a null id are linked but never supply the component id, so a component containing only
    such rows has a null id. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    node = fingerprint(text_or_empty(text_column), shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(col(id_column).alias("id"), node), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id")),
        "distinct-fingerprints",
    )
    components = label_components(nodes, _find_edges(nodes, max_distance, block_rows))
    return fingerprints.join(prepare_for_skew_join(components), "node").select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each of the `simhash_groups`, preserving all columns.

    Rows that share an id are kept or dropped together, then deduplicated by text. All rows with a null id are kept.
    """
    groups = simhash_groups(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    canonical_ids = groups.where(col(id_column) == col("component_id")).select(
        id_column
    )
    rank_column = unused_column_name(docs)
    dedup_window = Window.partitionBy(
        id_column, xxhash64(text_or_empty(text_column))
    ).orderBy(text_column)
    ranked = docs.join(
        hint_shuffle_hash(canonical_ids), id_column, "left_semi"
    ).withColumn(rank_column, row_number().over(dedup_window))
    return docs.where(col(id_column).isNull()).unionByName(
        ranked.where(col(rank_column) == 1).drop(rank_column)
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return a bit mask per block combination. Larger inputs use more blocks to keep chance collisions rare."""

    def estimate_cost(n_blocks: int) -> float:
        key_bits = _FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
        return math.comb(n_blocks, max_distance) * (
            _ROW_COST + n_fingerprints / 2 ** (key_bits + 1)
        )

    block_count = min(range(max_distance + 1, _FINGERPRINT_BITS + 1), key=estimate_cost)
    blocks = [
        (1 << _FINGERPRINT_BITS * (i + 1) // block_count)
        - (1 << _FINGERPRINT_BITS * i // block_count)
        for i in range(block_count)
    ]
    return [
        sum(combination)
        for combination in combinations(blocks, block_count - max_distance)
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        len(words) - width + 1,
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_edges(nodes: DataFrame, max_distance: int, block_rows: int) -> DataFrame:
    masks = (
        np.array(block_masks(nodes.count(), max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    node_masks = nodes.select(
        "node", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    bucketed = node_masks.select(
        "node", xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket")
    )
    tiles = split_into_tiles(bucketed, ["bucket"], block_rows)
    keyed = tiles.select(
        xxhash64("bucket", "low_block", "high_block").alias("tile"), "node"
    )
    return map_groups(
        keyed,
        "tile",
        lambda batch: _find_spanning_edges(batch, max_distance),
        "node long, other long",
    )


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each tile and return a spanning forest of the pairs within `max_distance`."""
    fingerprints = tiles["node"].to_numpy()
    starts, sizes = find_runs(tiles["tile"].to_numpy())
    tile_end = np.repeat(starts + sizes, sizes)
    union_find = UnionFind(len(fingerprints))
    rows = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        rows = rows[rows + offset < tile_end[rows]]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        union_find.unite(matches, matches + offset)
    root_fingerprints = fingerprints[union_find.roots]
    return pa.record_batch({"node": fingerprints, "other": root_fingerprints}).filter(
        pa.array(fingerprints != root_fingerprints)
    )
