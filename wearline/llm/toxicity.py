"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity to labelled examples.

An insult is only a few words in a long text, so with the full vocabulary the nearest examples would match on topic
rather than tone. The vectors therefore contain only terms significantly associated with the toxic label, plus a
wildcard term counting all words, which distinguishes an isolated toxic word in a long text from a short text made
of such words.

The examples are stored in a block-max index that every task searches. The neighbours' similarity-weighted votes
are calibrated to a probability on held-out examples. Only the example texts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    desc,
    get,
    greatest,
    lit,
    log,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wearline.llm.batches import list_array, map_chunks, find_runs
from wearline.llm.block_max import BlockMaxIndex
from wearline.llm.frames import (
    eval_once,
    materialize,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from wearline.llm.terms import WILDCARD_TERM, TermCounter, document_frequencies

# Votes are weighted by squared cosine. This prior weight always votes "clean", so distant neighbours have little effect.
_CLEAN_PRIOR_WEIGHT = 0.25
# Initial slope and intercept for calibration, and the fallback when there is no calibration data.
_DEFAULT_CALIBRATION = (8.0, -4.0)
_CALIBRATION_FOLDS = 5
_SHINGLE_WORDS = 5
_PREDICTION_SCHEMA = "score double, vote double, evidence array<struct<example_id: long, cosine: double, toxic: boolean>>"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Labelled examples stored as L2-normalized TF-IDF vectors over `terms`, weighted by `(1 + ln count) * idf`."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = _DEFAULT_CALIBRATION

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score` (0 to 1), the raw `vote`, and `evidence` (the nearest examples with their cosines and labels).

        Each result depends only on the row's full text. A text that is null, empty or has no significant term gets
        no evidence and the lowest score. Ties between examples are broken deterministically. Other columns pass
        through, unless an added column has the same name. Empty input returns no rows.
        """

        def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = TermCounter(self.terms)
            return (
                self._judge(len(texts), *_count_significant_terms(counter, texts))
                for texts in chunks
            )

        return with_struct_fields(
            docs, map_chunks(_valid_text(text_column), score_chunks, _PREDICTION_SCHEMA)
        )

    def _judge(
        self, n_texts: int, rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        weights = _normalized_tfidf(rows, term_ids, counts, self.idf)
        starts, sizes = find_runs(rows)
        matches = [
            self.index.nearest(term_ids[start:end], weights[start:end], self.neighbours)
            for start, end in zip(starts, starts + sizes)
        ]
        example_indices = np.concatenate(
            [np.empty(0, np.int64), *(indices for indices, _ in matches)]
        )
        cosines = np.concatenate([np.empty(0), *(cosines for _, cosines in matches)])
        text_indices = np.repeat(rows[starts], [len(indices) for indices, _ in matches])
        is_toxic = self.is_toxic[example_indices]
        total_weight = (
            np.bincount(text_indices, cosines**2, n_texts) + _CLEAN_PRIOR_WEIGHT
        )
        votes = np.bincount(text_indices, cosines**2 * is_toxic, n_texts) / total_weight
        evidence = pa.StructArray.from_arrays(
            [self.example_ids[example_indices], cosines, is_toxic],
            ["example_id", "cosine", "toxic"],
        )
        return pa.StructArray.from_arrays(
            [
                _logistic(votes, *self.calibration),
                votes,
                list_array(evidence, np.bincount(text_indices, minlength=n_texts)),
            ],
            ["score", "vote", "evidence"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 2048,
    false_discovery_rate: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on `labels` (integer id, 0 or 1) and the matching texts. IDF is computed over all of `docs`.

    At most `max_examples` labelled rows are sampled by id hash, and near-duplicates among them count once. At most
    `max_terms` of their terms are used. These two limits bound the size of the model, which is sent to every task.

    Labels that are null, or whose id is null or matches no document, are ignored. An id with several labels is toxic
    if any of them is, and its label applies to all of its texts. Without toxic examples, every text scores low.
    """
    if min(neighbours, max_examples, max_terms) < 1:
        raise ValueError("neighbours, max_examples and max_terms must be positive")
    texts = docs.select(
        col(id_column).cast("long").alias("id"), _valid_text(text_column).alias("text")
    )
    typed_labels = labels.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("boolean").alias("toxic"),
    )
    examples = materialize(
        _sample_examples(texts, typed_labels, max_examples), "toxicity-examples"
    )

    group = 2 * col("held_back").cast("int") + col("toxic").cast("int")
    frequencies = document_frequencies(examples.withColumn("group", group), groups=4)
    frequencies = materialize(
        frequencies.where(sum(col("documents")[group] for group in range(4)) > 1),
        "term-frequencies",
    )
    group_sizes = dict(examples.groupBy(group).count().collect())
    final_terms, train_terms = (
        sorted(
            {
                WILDCARD_TERM,
                *_select_significant_terms(
                    frequencies, group_sizes, groups, max_terms, false_discovery_rate
                ),
            }
        )
        for groups in (range(4), range(2))
    )
    idf = _inverse_document_frequencies(texts, sorted({*final_terms, *train_terms}))

    train_model = _index_examples(
        examples.where(~col("held_back")), train_terms, idf, neighbours
    )
    holdout_predictions = (
        train_model.score(examples.where("held_back")).select("vote", "toxic").toArrow()
    )
    calibration = calibrate(
        holdout_predictions["vote"].to_numpy(), holdout_predictions["toxic"].to_numpy()
    )
    return replace(
        _index_examples(examples, final_terms, idf, neighbours), calibration=calibration
    )


def calibrate(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept (Platt scaling), regularized towards the default to handle small samples."""
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array(_DEFAULT_CALIBRATION)
    l2_penalty = 0.25
    # A fixed upper bound on the Hessian makes every step reduce the loss, even if the labels are perfectly separable.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(2)
    )
    params = prior
    for _ in range(500):
        params = params - inv_hessian_bound @ (
            features.T @ (_logistic(votes, *params) - is_toxic)
            + l2_penalty * (params - prior)
        )
    return float(params[0]), float(params[1])


def _logistic(votes: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-(slope * votes + intercept)))


def _valid_text(text_column: str) -> Column:
    return make_valid_utf8(text_or_empty(text_column))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled examples and deduplicate them by minimum shingle hash (MinHash).

    Near-duplicates usually share this hash. If they were counted separately, all their words would look significant.
    """
    labels_by_id = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = labels_by_id.orderBy(xxhash64("id"), "id").limit(max_examples)

    def compute_minhash(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - _SHINGLE_WORDS, lit(0)))
        offsets = range(_SHINGLE_WORDS)
        return array_min(
            transform(
                starts,
                lambda start: xxhash64(*(get(words, start + i) for i in offsets)),
            )
        )

    hashed = texts.join(broadcast(sampled_labels), "id").withColumn(
        "signature", eval_once(split_words(col("text")), compute_minhash)
    )
    deduplicated = hashed.groupBy("signature", "toxic").agg(
        F.min(struct("id", "text")).alias("example")
    )
    return deduplicated.select(
        "example.*",
        "toxic",
        (F.hash("signature") % _CALIBRATION_FOLDS == 0).alias("held_back"),
    )


def _select_significant_terms(
    frequencies: DataFrame,
    group_sizes: dict[int, int],
    groups: range,
    max_terms: int,
    false_discovery_rate: float,
) -> list[str]:
    """Select terms that occur mostly in the toxic (odd) `groups` and pass a G-test with Benjamini-Hochberg correction."""
    n_clean, n_toxic = (
        sum(group_sizes.get(group, 0) for group in groups[label::2]) for label in (0, 1)
    )
    if not n_clean or not n_toxic:
        return []
    clean_hits, toxic_hits = (
        sum(col("documents")[group] for group in groups[label::2]) for label in (0, 1)
    )

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (hits, trials - hits)
        )

    pooled = log_likelihood(toxic_hits + clean_hits, n_toxic + n_clean)
    g_statistic = 2 * (
        log_likelihood(toxic_hits, n_toxic)
        + log_likelihood(clean_hits, n_clean)
        - pooled
    )
    tested_terms = frequencies.where(toxic_hits + clean_hits > 1)
    candidates = tested_terms.where(
        (toxic_hits / n_toxic > clean_hits / n_clean) & (toxic_hits >= clean_hits)
    )
    top_terms = (
        candidates.select("term", g_statistic.alias("g"))
        .orderBy(desc("g"), "term")
        .limit(max_terms)
        .collect()
    )
    alpha_per_rank = false_discovery_rate / max(tested_terms.count(), 1)
    p_values = [math.erfc(math.sqrt(max(row.g, 0) / 2)) / 2 for row in top_terms]
    n_significant = max(
        (rank for rank, p in enumerate(p_values, 1) if p <= rank * alpha_per_rank),
        default=0,
    )
    return [row.term for row in top_terms[:n_significant]]


def _inverse_document_frequencies(
    texts: DataFrame, terms: list[str]
) -> dict[str, float]:
    frequencies = document_frequencies(
        texts.withColumn("group", lit(0)), vocabulary=pa.array(terms, pa.string())
    )
    n_docs = texts.count()
    doc_counts = {term: count for term, (count,) in frequencies.collect()}
    return {
        term: 1 + math.log((1 + n_docs) / (1 + doc_counts.get(term, 0)))
        for term in terms
    }


def _index_examples(
    examples: DataFrame,
    terms: list[str],
    idf_by_term: dict[str, float],
    neighbours: int,
) -> ToxicityModel:
    vocabulary = pa.array(terms, pa.string())
    idf = np.array([idf_by_term[term] for term in terms])

    def count_terms(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TermCounter(vocabulary)
        for texts in chunks:
            rows, term_ids, counts = _count_significant_terms(counter, texts)
            entries = pa.StructArray.from_arrays(
                [term_ids.astype(np.int32), counts.astype(np.int32)], ["term", "count"]
            )
            yield list_array(entries, np.bincount(rows, minlength=len(texts)))

    entries = map_chunks(
        col("text"), count_terms, "array<struct<term: int, count: int>>"
    )
    vectorized = examples.select("id", "toxic", entries.alias("entries"))
    table = vectorized.where(size("entries") > 0).toArrow().sort_by("id")
    entry_lists = table["entries"].combine_chunks()
    rows = entry_lists.value_parent_indices().to_numpy()
    term_ids, counts = (field.to_numpy() for field in entry_lists.flatten().flatten())
    weights = _normalized_tfidf(rows, term_ids, counts, idf)

    # Cluster examples in the index by their highest-weighted significant term, which tightens the block maxima.
    top_entries = np.lexsort((-weights, term_ids == terms.index(WILDCARD_TERM), rows))[
        find_runs(rows)[0]
    ]
    order = np.lexsort((-weights[top_entries], term_ids[top_entries]))
    index = BlockMaxIndex(
        np.argsort(order)[rows], term_ids, weights, len(table), len(terms)
    )
    return ToxicityModel(
        vocabulary,
        idf,
        index,
        table["id"].to_numpy()[order],
        table["toxic"].to_numpy()[order],
        neighbours,
    )


def _count_significant_terms(
    counter: TermCounter, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, term ids, counts) for the texts that contain a term other than `WILDCARD_TERM`."""
    _, rows, term_ids, counts = counter.count(texts)
    has_significant_term = np.bincount(rows)[rows] > 1
    return (
        rows[has_significant_term],
        term_ids[has_significant_term],
        counts[has_significant_term],
    )


def _normalized_tfidf(
    rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[term_ids]
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]
