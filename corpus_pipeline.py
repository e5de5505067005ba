"""From raw documents to packed training sequences: filter, drop repeated lines and near copies, redact, pack.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`. Each stage takes `(spark, docs, sf_dir)`, and its
output is written as Parquet to the shared checkpoint directory and read back as the next stage's `docs`. With
`--work-dir`, the outputs are stored there instead, and an interrupted run resumes after its last completed stage.

A stage reads `DOCUMENT_COLUMNS` and ignores all other columns, regardless of name. All stages but the last return
those columns, with `n_chars` recomputed if the stage modifies the text. Nulls in `lang`, `source` and `n_chars` have
no effect, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from wearline.llm.frames import WORD_PATTERN
from wearline.llm.line_dedup import dedup_lines
from wearline.llm.packing import tokenize_and_split, pack_pieces
from wearline.llm.pii import redact_pii
from wearline.llm.quality import apply_rules
from wearline.llm.queries import load_production_vocabulary, read_corpus_table
from wearline.llm.simhash import drop_near_duplicates
from wearline.llm.stages import fingerprint_input_files, run_stages
from wearline.scratch import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return (
        apply_rules(docs.select(DOCUMENT_COLUMNS))
        .where("kept")
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with no words as a result.

    Null and empty texts pass through unchanged. Null ids sort last, and rows with the same id and text get the same
    result.
    """
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS), max_edits=1)
    is_unchanged = col("n_exact_lines") + col("n_near_lines") == 0
    return _recompute_n_chars(
        deduped_df.where(is_unchanged | col("text").rlike(WORD_PATTERN))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster connected by a SimHash Hamming distance of at most 4.

    Null and empty texts form one cluster. Duplicate rows are kept once, and all rows with a null id are kept.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a type placeholder such as `[EMAIL]`. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(
        docs.select(DOCUMENT_COLUMNS).withColumn("text", redact_pii(col("text")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece: its token `ids`, their checksum, and its position in a 2,048-token sequence.

    Every row is packed regardless of its id; a null or empty text produces one token.
    """
    pieces = tokenize_and_split(docs, load_production_vocabulary())
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), documents=docs.count()
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in the directory `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return run_stages(
        PIPELINE_STAGES, docs, sf_dir, new_scratch_path(spark, "corpus-pipeline")
    )


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `work_dir` and reuse checkpoints built from identical input files.

    Use a new `work_dir` after changing a stage or the vocabulary.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    return run_stages(
        PIPELINE_STAGES,
        docs,
        sf_dir,
        f"{work_dir}/input-{fingerprint_input_files(docs)}",
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result, to resume from",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    data_dir, work_dir = args.data_dir, args.work_dir
    pieces = (
        run_resumable(spark, data_dir, work_dir) if work_dir else run(spark, data_dir)
    )
    pieces.write.parquet(args.out_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
