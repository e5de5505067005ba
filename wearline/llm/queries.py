"""Corpus operators with production settings, exposed as `(spark, data_dir)` queries over full tables.

These queries are reports: they summarize the texts, ids or spans an operator returns as counts and digests that are
cheap to store and compare across runs. The vocabulary is loaded from the directory in the `TOKENIZER_DIR`
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from wearline.llm import bpe, packing, pii, quality
from wearline.llm.chat import format_conversations
from wearline.llm.embedding_dedup import embedding_groups
from wearline.llm.frames import WORD_PATTERN, text_or_empty
from wearline.llm.line_dedup import dedup_lines
from wearline.llm.simhash import simhash_groups
from wearline.llm.suffix_dedup import remove_repeated_passages
from wearline.llm.toxicity import fit_toxicity
from wearline.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary.load(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over four-word shingles and its group, linked by Hamming distance <= 4."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, load_production_vocabulary())
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), documents=docs.count()
    )


QUALITY_VERDICTS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '{WORD_PATTERN}') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM documents
), phrases AS (
    SELECT row_no, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    WINDOW onward AS (PARTITION BY row_no ORDER BY start)
), windows AS (
    SELECT row_no, start, count(phrase) OVER (PARTITION BY row_no, phrase) AS occurrences FROM phrases
), repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS n
    FROM windows, range(3) AS steps(step) WHERE occurrences > 1 GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '{quality.SYMBOL_PATTERN}')) AS n_symbols,
           len(regexp_extract_all(body, '{quality.UPPERCASE_RUN_PATTERN}')) AS n_capital_runs,
           len(list_filter(words, lambda word: lower(word[1]) || word[2:] IN {quality.STOP_WORDS})) AS n_stop_words,
           coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '{quality.BULLET_LINE_PATTERN}'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2.5 * n_words AND 12 * n_words AND n_symbols <= 0.1 * n_words
           AND n_capital_runs <= 0.4 * n_words AND n_stop_words >= 0.02 * n_words AND n_dup_lines <= 0.5 * n_lines
           AND n_bullet_lines <= 0.9 * n_lines AND n_ellipsis_lines <= 0.5 * n_lines AS kept
FROM counts
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule, and whether it passes all default rules."""
    evaluated = quality.apply_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine >= 0.93), its group, and whether it is the representative."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trips = docs.select(
        "doc_id",
        bpe.round_trip(text_or_empty("text"), load_production_vocabulary()).alias(
            "trip"
        ),
    )
    return round_trips.select(
        "doc_id",
        bpe.token_count(col("trip.ids")).alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and return each document with its removal counts."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents"), max_edits=1
    )
    return deduplicated.select("doc_id", "text", "n_exact_lines", "n_near_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the four base kinds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", pii.find_pii(text_or_empty("text")).alias("spans")
    )
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is an earlier snapshot of another."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and nearest labelled examples. 20% of labels are `held_out` for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier ones, with a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
