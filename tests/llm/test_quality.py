import re
from collections import Counter

import duckdb
from pyspark.sql.functions import col, lit, repeat

from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
)
from wearline.llm.quality import QualityRule, apply_rules
from wearline.llm.queries import (
    QUALITY_VERDICTS_SQL,
    quality_verdicts,
    read_corpus_table,
)

GOOD_TEXT = generate_text(120, 1, words_per_line=10)
# Synthetic low-quality text, keyed by the rule it violates.
BAD_TEXT_BY_RULE = {
    "too_short": generate_text(49, 2),
    "repeated_phrases": "buy the thing " * 40,
    "odd_word_length": GOOD_TEXT + " " + "z" * 2000,
    "many_symbols": GOOD_TEXT.replace("\n", " ##\n"),
    "many_capitals": re.sub(r"\w{4,}", lambda match: match[0].upper(), GOOD_TEXT),
    "few_stop_words": re.sub(r"\b(the|and|of)\b", "", GOOD_TEXT),
    "repeated_lines": GOOD_TEXT + "\nmenu\nhome" * 9,
    "mostly_bullets": "\n".join(f"- {line}" for line in GOOD_TEXT.split("\n")),
    "cut_off_lines": GOOD_TEXT.replace("\n", "... \r\n"),
}


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_sql(parquet_path) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(parquet_path).create_view("documents")
        return connection.execute(QUALITY_VERDICTS_SQL).fetchall()


def test_each_rule_rejects_violating_text(spark):
    result_df = apply_rules(
        documents(
            spark,
            list(
                enumerate([*BAD_TEXT_BY_RULE.values(), GOOD_TEXT, generate_text(50, 2)])
            ),
        )
    ).orderBy("doc_id")
    expected = [([name], False) for name in BAD_TEXT_BY_RULE] + [([], True)] * 2
    assert [(row.broken_rules, row.kept) for row in result_df.collect()] == expected


def test_edge_cases_match_reference_counts_and_sql(spark, tmp_path):
    rows = make_edge_case_rows() + list(
        enumerate(
            [
                *BAD_TEXT_BY_RULE.values(),
                "a a a",
                "a a a a",
                "a b c x a b c d",
                "l\nl\n \n \nl\r\nl",
            ]
        )
    )
    documents(spark, rows).withColumns(
        {"kept": lit(1), "N_WORDS": lit(1)}
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = quality_verdicts(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert to_multiset(actual) == to_multiset(
        run_quality_sql(f"{tmp_path}/documents.parquet/*.parquet")
    )


def test_query_matches_sql_and_labels(spark, sample_dir):
    actual = quality_verdicts(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        run_quality_sql(f"{sample_dir}/documents.parquet")
    )
    labels = dict(
        read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_custom_rules_compile_without_shuffle_or_python_udfs(spark):
    docs = spark.range(3).select(
        repeat(lit("si no "), col("id").cast("int")).alias("body")
    )
    filtered_df = apply_rules(
        docs,
        [QualityRule("plain", "n_stop_words", at_most=1)],
        stop_words=["si"],
        text_column="body",
    ).where("kept")
    plan = physical_plan(filtered_df)
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("sort_array(arrays_zip") == 1
    )
    assert to_multiset(filtered_df.select("n_words")) == to_multiset([(0,), (2,)])


def test_empty_table(spark):
    assert apply_rules(documents(spark, [])).count() == 0
