import math

import numpy as np
import pytest

from tests.llm.corpora import to_multiset, component_ids, with_conflicting_columns
from wearline.llm.embedding_dedup import embedding_groups, spherical_kmeans
from wearline.llm.queries import embedding_near_duplicates, read_corpus_table
from wearline.operators.lookups import create_local_table


def make_vectors_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
        )
    )


def reference_groups(rows, min_cosine=0.93) -> list[tuple]:
    def normalize(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not all(map(math.isfinite, vector))
            or not any(vector)
        ):
            return None
        return np.array(vector) / math.hypot(*vector)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]
    valid = [i for i, unit_vector in enumerate(unit_vectors) if unit_vector is not None]
    candidate_pairs = (
        (a, b)
        for a in valid
        for b in valid
        if a < b
        and rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows))
    return [
        (id_, int(n), group, id_ == group)
        for id_, n, group in zip(ids, degrees, component_ids(ids, edges))
    ]


@pytest.mark.parametrize(
    "plan", [{"block_rows": 16}, {"values_per_pass": 4000}], ids=["tiles", "passes"]
)
def test_edge_cases_and_split_cells_match_brute_force(spark, at_scale, plan):
    rng = np.random.default_rng(9)
    cluster = rng.normal(size=8) + 0.12 * rng.normal(size=(120, 8))
    rows = [
        (i, vector.tolist(), i % 2)
        for i, vector in enumerate([*cluster, *rng.normal(size=(150, 8))])
    ]
    base = cluster[0].tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [None, *base[1:]],
        [math.nan, *base[1:]],
        [-math.inf, *base[1:]],
        base[:5],
        [*base, 0.0],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, base, None),
        (2001, base, None),
        (None, base, 0),
        (None, base, 7),
        (5, rows[200][1], 0),
        *rows[:3],
    ]
    rows += [
        (2002, [x * 1e300 for x in base], 0),
        (2003, [x * 1e-300 for x in base], 0),
    ]
    assert to_multiset(
        embedding_groups(make_vectors_df(spark, rows), **plan)
    ) == to_multiset(reference_groups(rows))


def test_pair_recall_at_threshold_and_in_large_cluster(spark):
    rng = np.random.default_rng(10)
    left, orthogonal = np.linalg.qr(rng.normal(size=(4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    right = 0.931 * left + math.sqrt(1 - 0.931**2) * orthogonal
    cluster = rng.normal(size=64) + 0.1 * rng.normal(size=(4000, 64))
    rows = [
        (i, vector.tolist(), None) for i, vector in enumerate([*left, *right, *cluster])
    ]
    actual = sorted(
        embedding_groups(
            make_vectors_df(spark, rows, "float"), label_column=None
        ).collect()
    )
    assert all(
        row.n_links <= 1 and row.component_id % 4000 == row.vec_id % 4000
        for row in actual[:8000]
    )
    assert sum(row.n_links for row in actual[:8000]) >= 0.98 * 8000
    assert {(row.n_links, row.component_id) for row in actual[8000:]} == {(3999, 8000)}


@pytest.mark.parametrize("block_rows", [1500, 3000])
def test_chunked_tiles_count_each_pair_once(spark, block_rows):
    angles = np.linspace(0, 0.6, 3000)
    rows = [
        (i, [math.cos(angle), math.sin(angle)], 0) for i, angle in enumerate(angles)
    ]
    degrees = (np.cos(angles[:, None] - angles) >= 0.93).sum(axis=1) - 1
    actual = sorted(
        embedding_groups(make_vectors_df(spark, rows), block_rows=block_rows).collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [
        (degree, 0) for degree in degrees
    ]


def test_near_duplicate_cluster_gets_one_centroid():
    rng = np.random.default_rng(11)
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(1000, 64))
    points = rng.permutation(np.vstack([cluster, rng.normal(size=(2000, 64))]))
    centroids = spherical_kmeans(
        points / np.linalg.norm(points, axis=1, keepdims=True), 2000, 0.93
    )
    assert len(centroids) > 1200
    assert (
        np.count_nonzero(centroids @ cluster[0] / np.linalg.norm(cluster[0]) >= 0.93)
        == 1
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "embeddings").collect()
    assert to_multiset(embedding_near_duplicates(spark, sample_dir)) == to_multiset(
        reference_groups(rows)
    )


def test_empty_table(spark):
    assert embedding_groups(make_vectors_df(spark, [])).count() == 0
