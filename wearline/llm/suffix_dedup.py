"""Exact substring deduplication against earlier documents, using suffix arrays from a prefix-free parse.

1. The corpus is parsed into phrases (see `prefix_free`), and only a hash of each closing trigger is shuffled. Text
   whose triggers are unique cannot be a duplicate and is filtered out. The remaining passages are deduplicated
   by a 128-bit hash, keeping the earliest. What remains is highly repetitive.
2. The remaining phrases are partitioned by trigger. Each task builds the suffix arrays of its dictionary and
   its parse, combines them into corpus order, and finds repeats as runs of equal suffixes. This compares
   bytes; the trigger hash only determines a phrase's partition.
3. The repeated spans are merged per document and removed.

Two measures prevent skew from a passage shared by, say, a third of the corpus. Duplicates within one input chunk
are resolved locally, before the shuffle. Hot triggers, detected by sampling, skip the first step, and their suffixes
are partitioned individually in the second.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wearline.llm.batches import (
    iter_chunks,
    flatten_binary,
    list_array,
    map_groups,
    find_runs,
)
from wearline.llm.frames import (
    attach,
    eval_once,
    hint_shuffle_hash,
    prepare_for_skew_join,
    materialize,
    text_or_empty,
    hash128,
)
from wearline.llm.prefix_free import PrefixFreeParser, Phrases, window_hashes
from wearline.operators.skew import shuffle_partitions

_PASSAGE_BYTES = 1 << 19
_TRIGGER_ROW_BYTES = 64
_PHRASE_ROW_BYTES = 112
# A trigger is hot once it reaches this fraction of a shuffle partition's triggers, clamped to these occurrence counts.
_HOT_SHARE = 1 / 16
_HOT_AT_LEAST = 256
_HOT_AT_MOST = 50_000
_HOT_TRIGGER_SAMPLE_HITS = 24
_MAX_HOT_TRIGGERS = 1 << 20

_SPAN_SCHEMA = "doc long, tie long, start int, end int"
_TRIGGER_SCHEMA = "key long, doc long, last int"
_PHRASE_SCHEMA = "key long, doc long, tie long, context binary, places array<int>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also occurs in a document with a smaller integer id.

    Adds `removed_spans`, the maximal removed ranges as (start, end) offsets into the UTF-8 text, end exclusive, and
    `kept_bytes`, which is binary because a removal may split a character. Substrings are matched against the original
    input and never cross document boundaries.

    Every row is returned. Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns pass through, unless an added column has the same
    name. Empty input returns no rows.
    """
    parser = PrefixFreeParser(min_bytes)
    content = text_or_empty(text_column).cast("binary")
    join_keys = {"doc": col(id_column).cast("long"), "tie": xxhash64(content)}
    texts = docs.select(
        *(column.alias(name) for name, column in join_keys.items()),
        content.alias("bytes"),
    )
    removals = materialize(
        _find_repeated_spans(texts.dropna(subset="doc"), parser), "repeated-spans"
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        spans = coalesce(removal["spans"], array())
        return {"removed_spans": spans, "kept_bytes": _remove_spans(content, spans)}

    return attach(docs, removals, build_output_columns, **join_keys)


def _find_repeated_spans(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    full_span = array(struct(lit(0).alias("start"), length("bytes").alias("end")))
    corpus = _extract_passages(texts.withColumn("spans", full_span), parser)
    n_triggers = _total_bytes(texts) / parser.mean_phrase_step
    hot = _find_hot_triggers(corpus, parser, n_triggers)

    triggers = _map_passages(
        corpus, partial(_emit_triggers, parser, hot), _TRIGGER_SCHEMA
    )
    recurring = map_groups(
        triggers,
        "key",
        partial(_recurring_trigger_spans, parser),
        _SPAN_SCHEMA,
        n_triggers * _TRIGGER_ROW_BYTES,
    )
    candidate_spans = materialize(
        _group_spans_by_document(recurring).drop("tie"), "suspect-spans"
    )
    candidate_passages = _extract_passages(
        texts.join(hint_shuffle_hash(candidate_spans), "doc"), parser
    )
    deduplicated, duplicate_spans = _split_exact_duplicates(
        materialize(candidate_passages, "suspect-passages")
    )

    phrases = _map_passages(
        deduplicated, partial(_emit_phrases, parser, hot), _PHRASE_SCHEMA
    )
    phrase_bytes = (
        _total_bytes(deduplicated)
        / parser.mean_phrase_step
        * (_PHRASE_ROW_BYTES + parser.reach + parser.depth)
    )
    repeated_spans = map_groups(
        phrases, "key", partial(_find_repeats, parser), _SPAN_SCHEMA, phrase_bytes
    )
    return _group_spans_by_document(repeated_spans.union(duplicate_spans))


def _split_exact_duplicates(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the passages with no exact duplicate in an earlier document, and the spans of those that have one."""
    hashed = passages.withColumn("digest", hash128("bytes"))
    earliest_docs = hashed.groupBy("digest").agg(F.min("doc").alias("earliest"))
    end = col("start") + length("bytes")
    bytes_if_earliest = when(col("doc") == col("earliest"), col("bytes"))
    classified = hashed.join(prepare_for_skew_join(earliest_docs), "digest").select(
        "doc", "tie", "start", end.alias("end"), bytes_if_earliest.alias("bytes")
    )
    classified = materialize(classified, "distinct-passages")
    return classified.where(col("bytes").isNotNull()).drop("end"), classified.where(
        col("bytes").isNull()
    ).drop("bytes")


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(length("bytes"))).first()[0] or 0


def _extract_passages(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Explode each text's `spans` into (doc, tie, start, bytes) rows. Long spans are split into overlapping passages."""

    def split_span(span: Column) -> Column:
        def build_passage(start: Column) -> Column:
            size = least(span["end"] - start, lit(_PASSAGE_BYTES + parser.depth - 1))
            return struct(
                start.alias("start"),
                substr(col("bytes"), start + 1, size).alias("bytes"),
            )

        return transform(
            sequence(span["start"], span["end"], lit(_PASSAGE_BYTES)), build_passage
        )

    passages = texts.select(
        "doc", "tie", inline(flatten(transform("spans", split_span)))
    )
    return passages.where(length("bytes") >= parser.depth)


def _map_passages(
    passages: DataFrame,
    process_chunk: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["bytes"], _PASSAGE_BYTES):
                yield from process_chunk(chunk)

    return passages.mapInArrow(process_batches, schema)


def _find_hot_triggers(
    corpus: DataFrame, parser: PrefixFreeParser, n_triggers: float
) -> np.ndarray:
    """Return the sorted hashes of very frequent triggers. They affect only partitioning, not the result."""
    threshold = np.clip(
        _HOT_SHARE * n_triggers / shuffle_partitions(corpus.sparkSession),
        _HOT_AT_LEAST,
        _HOT_AT_MOST,
    )

    def emit_distinct_keys(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"key": np.unique(_ParsedChunk(passages, parser).keys)})

    sampled_keys = _map_passages(
        corpus.sample(_HOT_TRIGGER_SAMPLE_HITS / float(threshold), seed=0),
        emit_distinct_keys,
        "key long",
    )
    hot_keys = (
        sampled_keys.groupBy("key")
        .count()
        .where(col("count") >= _HOT_TRIGGER_SAMPLE_HITS)
    )
    return np.sort(
        hot_keys.orderBy(desc("count"))
        .limit(_MAX_HOT_TRIGGERS)
        .toArrow()["key"]
        .to_numpy()
    )


class _ParsedChunk:
    """A chunk of concatenated passages, with their phrases and closing trigger hashes."""

    def __init__(self, passages: pa.RecordBatch, parser: PrefixFreeParser):
        self.data, offsets = flatten_binary(passages["bytes"])
        self.phrases = parser.parse(self.data, offsets)
        self.keys = window_hashes(self.data, self.phrases.trigger, parser.window)
        self.docs = passages["doc"].to_numpy()
        self.ties = passages["tie"].to_numpy()
        self._shifts = passages["start"].to_numpy() - offsets[:-1]

    def in_document(
        self, passage_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return (offsets + self._shifts[passage_indices]).astype(np.int32)

    def is_hot(self, hot: np.ndarray) -> np.ndarray:
        return np.searchsorted(hot, self.keys, "right") > np.searchsorted(
            hot, self.keys, "left"
        )


def _passthrough_keys(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build negative keys that mark already resolved rows. These are distributed by document and only pass through."""
    return -1 - ((doc_ids + (offsets >> 12)) & 0xFFFFFFFF)


def _emit_triggers(
    parser: PrefixFreeParser, hot: np.ndarray, passages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one row per phrase. Two occurrences prove a trigger recurs, so further ones in a chunk are marked resolved."""
    chunk = _ParsedChunk(passages, parser)
    doc_ids = chunk.docs[chunk.phrases.text]
    last = chunk.in_document(chunk.phrases.text, chunk.phrases.last)
    order = np.argsort(chunk.keys)
    is_resolved = chunk.is_hot(hot)
    is_resolved[order[2:]] |= chunk.keys[order[2:]] == chunk.keys[order[:-2]]
    yield pa.record_batch(
        {
            "key": np.where(is_resolved, _passthrough_keys(doc_ids, last), chunk.keys),
            "doc": doc_ids,
            "last": last,
        }
    )


def _recurring_trigger_spans(
    parser: PrefixFreeParser, triggers: pa.RecordBatch
) -> pa.RecordBatch:
    keys = triggers["key"].to_numpy()
    _, sizes = find_runs(keys)
    recurring = triggers.filter(pa.array(np.repeat(sizes > 1, sizes) | (keys < 0)))
    doc_ids = recurring["doc"].to_numpy()
    last = recurring["last"].to_numpy()
    return _merge_spans(
        doc_ids,
        np.zeros_like(doc_ids),
        np.maximum(last - parser.reach, 0),
        last + parser.depth,
    )


def _emit_phrases(
    parser: PrefixFreeParser, hot: np.ndarray, passages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    chunk = _ParsedChunk(passages, parser)
    is_hot = chunk.is_hot(hot)
    hot_suffixes = chunk.phrases.where(is_hot).one_per_suffix()
    yield from _deduplicate_contexts(
        parser, chunk, chunk.phrases.where(~is_hot), chunk.keys[~is_hot]
    )
    yield from _deduplicate_contexts(
        parser,
        chunk,
        hot_suffixes,
        window_hashes(chunk.data, hot_suffixes.first, parser.depth),
    )


def _deduplicate_contexts(
    parser: PrefixFreeParser, chunk: _ParsedChunk, phrases: Phrases, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each context once, for the chunk's earliest document containing it, with its trigger offsets in `places`.

    In later documents the entire context is a duplicate. Those spans are then emitted as resolved rows, with their
    start and end in `places`.
    """
    contexts = parser.contexts(chunk.data, phrases)
    context_ids = contexts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(context_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, context_ids, chunk.docs[phrases.text])
    is_duplicate = chunk.docs[phrases.text] > min_doc_ids[context_ids]

    rows = np.flatnonzero(~is_duplicate)
    rows = np.sort(context_ids[rows].astype(np.int64) << 32 | rows) & 0xFFFFFFFF
    starts, sizes = find_runs(context_ids[rows], phrases.text[rows])
    offsets = list_array(
        chunk.in_document(phrases.text[rows], phrases.trigger[rows]), sizes
    )
    rows, passage_indices = rows[starts], phrases.text[rows[starts]]
    yield pa.record_batch(
        {
            "key": keys[rows],
            "doc": chunk.docs[passage_indices],
            "tie": chunk.ties[passage_indices],
            "context": contexts.take(rows),
            "places": offsets,
        }
    )

    passage_indices, _, first, last = phrases.where(is_duplicate)
    start, end = chunk.in_document(passage_indices, first), chunk.in_document(
        passage_indices, last + parser.depth
    )
    doc_ids, tiebreakers, start, end = (
        column.to_numpy()
        for column in _merge_spans(
            chunk.docs[passage_indices], chunk.ties[passage_indices], start, end
        )
    )
    offsets = list_array(
        np.column_stack([start, end]).ravel(), np.full(len(doc_ids), 2)
    )
    yield pa.record_batch(
        {
            "key": _passthrough_keys(doc_ids, start),
            "doc": doc_ids,
            "tie": tiebreakers,
            "context": pa.nulls(len(doc_ids), pa.binary()),
            "places": offsets,
        }
    )


def _find_repeats(parser: PrefixFreeParser, phrases: pa.RecordBatch) -> pa.RecordBatch:
    n_resolved = int(np.searchsorted(phrases["key"].to_numpy(), 0))
    doc_ids = phrases["doc"].to_numpy()
    tiebreakers = phrases["tie"].to_numpy()
    resolved_spans = phrases["places"][:n_resolved].flatten().to_numpy().reshape(-1, 2)

    rows, starts, ends = parser.repeated_stretches(
        phrases["context"][n_resolved:], doc_ids[n_resolved:]
    )
    offset_lists = phrases["places"].take(n_resolved + rows)
    parent_indices = offset_lists.value_parent_indices().to_numpy()
    trigger_offsets = offset_lists.flatten().to_numpy()
    rows = np.append(np.arange(n_resolved), n_resolved + rows[parent_indices])
    starts = np.append(resolved_spans[:, 0], trigger_offsets + starts[parent_indices])
    ends = np.append(resolved_spans[:, 1], trigger_offsets + ends[parent_indices])
    return _merge_spans(doc_ids[rows], tiebreakers[rows], starts, ends)


def _merge_spans(
    doc_ids: np.ndarray, tiebreakers: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each text."""
    order = np.lexsort((starts, tiebreakers, doc_ids))
    doc_ids = doc_ids[order]
    tiebreakers = tiebreakers[order]
    _, spans_per_text = find_runs(doc_ids, tiebreakers)
    # Offset each text into a disjoint range so that a single running maximum covers all texts.
    base = np.repeat(np.arange(len(spans_per_text)) << 32, spans_per_text)
    starts = base + starts[order]
    max_ends = np.maximum.accumulate(base + ends[order])
    first_rows, sizes = find_runs(np.cumsum(starts > np.append(-1, max_ends)[:-1]))
    start = starts[first_rows] - base[first_rows]
    end = max_ends[first_rows + sizes - 1] - base[first_rows]
    return pa.record_batch(
        {
            "doc": doc_ids[first_rows],
            "tie": tiebreakers[first_rows],
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _merge_spans(*(column.to_numpy() for column in batch))

    merged = map_groups(spans, "doc", merge_batch, _SPAN_SCHEMA)
    return merged.groupBy("doc", "tie").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove `spans` from `content`. `concat_ws` needs strings, but Spark casts any bytes to string and back losslessly."""

    def concat_retained_segments(data: Column) -> Column:
        def slice_before_span(span_index: Column) -> Column:
            start = coalesce(get(spans, span_index - 1)["end"], lit(0))
            end = coalesce(get(spans, span_index)["start"], length(data))
            return substr(data, start + 1, end - start).cast("string")

        return concat_ws(
            "", transform(sequence(lit(0), F.size(spans)), slice_before_span)
        )

    return eval_once(content, concat_retained_segments).cast("binary")
