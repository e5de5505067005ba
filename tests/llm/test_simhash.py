import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    to_multiset,
    component_ids,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wearline.llm.linking import label_components
from wearline.llm.queries import simhash_near_duplicates
from wearline.llm.simhash import block_masks, drop_near_duplicates, simhash_groups
from wearline.operators.lookups import create_local_table


def reference_fingerprint(text: str | None, shingle_words: int) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[i : i + shingle_words]
            for i in range(max(1, len(words) - shingle_words + 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, shingle_words=4, max_distance=4) -> list[tuple]:
    fingerprints = [reference_fingerprint(text, shingle_words) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, fingerprints, component_ids(ids, edges)))


def make_near_duplicate_chain(count: int) -> list[tuple[int, str]]:
    """Generate a chain of near-duplicate documents, each differing from the previous one by one word."""
    rng = random.Random(1)
    words = generate_text(300, 1).split()
    texts = []
    for step in range(count):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(1000), count), texts))


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_groups(sample_docs)
    ]
    assert to_multiset(simhash_near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_cases_and_split_buckets_match_brute_force(spark, at_scale):
    rows = (
        make_edge_case_rows(70_000)
        + make_near_duplicate_chain(120)
        + [(2000 + i, "One TWO three") for i in range(60)]
    )
    actual = simhash_groups(
        documents(spark, rows), shingle_words=3, max_distance=3, block_rows=4
    ).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == to_multiset(reference_groups(rows, 3, 3))


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(400, 2)
    other_text = generate_text(400, 3)
    docs = documents(
        spark,
        [
            (5, text),
            (3, text + " "),
            (3, text + " "),
            (4, other_text),
            (None, text),
            (8, None),
            (7, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "node")) == to_multiset(
        [(3, "mine"), (4, "mine"), (None, "mine"), (7, "mine")]
    )


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_a_block_at_any_corpus_size(fingerprints):
    masks = block_masks(fingerprints, 4)
    rng = random.Random(0)
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 1000
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_labels_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(10, 99)), (5, 5)]
    nodes = create_local_table(
        spark, [(node, -node) for node in range(400)], "node long, first_id long"
    )
    actual = label_components(
        nodes, create_local_table(spark, edges, "node long, other long")
    ).select("node", "component_id")
    assert to_multiset(actual) == to_multiset(
        enumerate(component_ids([-node for node in range(400)], edges))
    )


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
