import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex
from pyspark.sql.functions import avg

from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from wearline.llm.block_max import BlockMaxIndex
from wearline.llm.queries import read_corpus_table, toxicity_scores
from wearline.llm.toxicity import calibrate, fit_toxicity
from wearline.operators.lookups import create_local_table

# Synthetic insults used as toxic terms in the tests.
INSULTS = ["blorf", "Snaggleface", "snagglehead", "grümp", "twerpington"]


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, toxic int")


def reference_term_counts(text: str | None) -> Counter:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return Counter(
        words
        + [
            word[:size] + "*"
            for word in words
            for size in (0, 4, 6)
            if len(word) >= size
        ]
    )


def test_block_max_search_is_exact_and_skips_blocks():
    rng = np.random.default_rng(11)
    matrix = rng.integers(1, 4, (900, 40)) * (rng.random((900, 40)) < 0.06) / 4
    matrix = matrix[np.argsort(matrix.argmax(axis=1))]
    blocks_read = []

    class CountingIndex(BlockMaxIndex):
        def _score_blocks(self, terms, weights, blocks):
            blocks_read.extend(blocks)
            return super()._score_blocks(terms, weights, blocks)

    index = CountingIndex(
        *np.nonzero(matrix), matrix[matrix > 0], 900, 40, block_rows=8
    )
    for query in matrix[::3]:
        dot_products = matrix @ query
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (
            rows.tolist() == expected_rows
            and scores.tolist() == dot_products[expected_rows].tolist()
        )
    assert len(blocks_read) < 0.25 * 300 * 900 / 8


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(12)
    votes = rng.random(20_000)
    assert calibrate(
        votes, rng.random(20_000) < 1 / (1 + np.exp(2 - 3 * votes))
    ) == pytest.approx((3, -2), abs=0.15)


def test_evidence_matches_nearest_neighbours_including_edge_cases(spark):
    rng = random.Random(13)
    rows = [
        (
            i,
            " ".join(
                [generate_text(40, i), *rng.choices(INSULTS, k=3 if i % 4 == 0 else 0)]
            ),
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (5000, 1), (9001, 0), (9002, 1)]
    rows += make_edge_case_rows() + [(500, generate_text(30_000, 1) + " you Blorf!")]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, make_labels_df(spark, labels), neighbours=5)
    actual = model.score(docs).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    assert {row.doc_id for row in actual if row.score >= 0.5} == {
        *range(0, 400, 4),
        500,
    }

    term_counts = {text: reference_term_counts(text) for _, text in rows}
    idf = {
        term: 1
        + math.log((1 + len(rows)) / (1 + sum(term in term_counts[t] for _, t in rows)))
        for term in model.terms.to_pylist()
    }

    def compute_normalized_tfidf(text):
        weights = np.array(
            [
                (
                    (1 + math.log(term_counts[text][term])) * idf[term]
                    if term in term_counts[text]
                    else 0
                )
                for term in idf
            ]
        )
        has_informative_term = np.count_nonzero(weights) > 1
        return (
            weights / np.linalg.norm(weights)
            if has_informative_term
            else np.zeros(len(idf))
        )

    example_vectors = {
        doc_id: compute_normalized_tfidf(text) for doc_id, text in rows[:300]
    }
    for row in actual:
        query = compute_normalized_tfidf(row.text)
        top_similarities = sorted(
            (
                cosine
                for vector in example_vectors.values()
                if (cosine := vector @ query) > 0
            ),
            reverse=True,
        )[:5]
        assert [item.cosine for item in row.evidence] == pytest.approx(top_similarities)
        assert [
            example_vectors[item.example_id] @ query for item in row.evidence
        ] == pytest.approx(top_similarities)


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_scores_are_low_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs, make_labels_df(spark, []))
    assert [
        (row.score < 0.05, row.evidence) for row in model.score(docs).collect()
    ] == [(True, [])] * 2


def test_empty_table(spark):
    docs = documents(spark, [])
    assert fit_toxicity(docs, make_labels_df(spark, [(1, 1)])).score(docs).count() == 0
