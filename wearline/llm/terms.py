"""Term extraction and document frequencies.

A word is a lowercased run of letters and digits. Each word is a term, and so are its stems: its prefixes of each
length in `STEM_LENGTHS`, followed by an asterisk. Stems match inflected and compound forms in any language. The
empty stem, `WILDCARD_TERM`, gives a text's word count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from wearline.llm.batches import binary_array, iter_chunks, flatten_binary, find_runs
from wearline.llm.pretokenizer import DIGIT, CharacterClasses

STEM_LENGTHS = (0, 4, 6)
WILDCARD_TERM = "*"


class TermCounter:
    """Counts terms in chunks of valid UTF-8 texts, restricted to `vocabulary` if one is given."""

    def __init__(self, vocabulary: pa.Array | None = None):
        self._vocabulary = vocabulary
        self._classes = CharacterClasses()

    def count(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary and the sparse term counts as (rows, term ids, counts), sorted by row and term id."""
        words, rows = self._words(texts)
        lowercased = pc.utf8_lower(words.dictionary.cast(pa.string()))
        terms = pa.concat_arrays(
            [lowercased, *(_stems(lowercased, length) for length in STEM_LENGTHS)]
        )
        vocabulary = (
            pc.unique(terms.drop_null())
            if self._vocabulary is None
            else self._vocabulary
        )
        term_ids = (
            pc.index_in(terms, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS), -1)
        )
        word_ids = words.indices.to_numpy()
        in_vocabulary = (term_ids >= 0).any(axis=0)[word_ids]
        term_ids = term_ids[:, word_ids[in_vocabulary]]
        packed_keys = np.sort((rows[in_vocabulary] << 32 | term_ids)[term_ids >= 0])
        starts, counts = find_runs(packed_keys)
        return (
            vocabulary,
            packed_keys[starts] >> 32,
            packed_keys[starts] & 0xFFFFFFFF,
            counts,
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten_binary(texts)
        in_word = self._classes.of_bytes(data.tobytes()) <= DIGIT
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = in_word[boundaries[:-1]]
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(boundaries[:-1][is_word], offsets)),
        )
        return binary_array(data, boundaries).filter(is_word).dictionary_encode(), rows


def document_frequencies(
    texts: DataFrame, groups: int = 1, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return each `term` in `texts` (text, zero-based group) with its per-group document frequencies in `documents`."""
    group_columns = [f"group_{group}" for group in range(groups)]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(vocabulary)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, batch["text"])
        ):
            terms, rows, term_ids, _ = counter.count(chunk["text"])
            flat_indices = chunk["group"].to_numpy()[rows] * len(terms) + term_ids
            doc_counts = np.bincount(
                flat_indices, minlength=groups * len(terms)
            ).reshape(groups, len(terms))
            yield pa.record_batch(
                [terms, *doc_counts], ["term", *group_columns]
            ).filter(pa.array(doc_counts.any(axis=0)))

    partial_counts = texts.select("text", "group").mapInArrow(
        count_documents,
        ", ".join(["term string", *(f"{name} long" for name in group_columns)]),
    )
    return partial_counts.groupBy("term").agg(
        array(*map(F.sum, group_columns)).alias("documents")
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    eligible_words = pc.if_else(
        pc.greater_equal(pc.utf8_length(words), length), words, None
    )
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(eligible_words, 0, length), "*", ""
    )
