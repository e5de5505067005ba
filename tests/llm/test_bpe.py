import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, physical_plan
from wearline.llm.bpe import Vocabulary, decode, encode, round_trip
from wearline.llm.merging import QueueMerger, RoundMerger, pack_ids
from wearline.llm.pretokenizer import END_OF_TEXT, Pretokenizer
from wearline.llm.queries import bpe_round_trip
from wearline.operators.lookups import create_local_table

FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0 　''stmdrevlS7²٣!.é語😀́\x00",
    "<|endoftext|>",
    "'ll",
    "'re",
    "aaa",
]
PRETOKENIZER = Pretokenizer([])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join))
def test_word_boundaries_match_huggingface(text):
    words = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    expected = [len(text[:start].encode()) for _, (start, _) in words] + [
        len(text.encode())
    ]
    assert PRETOKENIZER.word_starts(text.encode() + END_OF_TEXT).tolist() == expected


@pytest.mark.parametrize("merger", [QueueMerger, RoundMerger])
def test_edge_cases_match_huggingface_ids_and_round_trip(
    spark, vocabulary, tokenizer, merger
):
    rng = random.Random(6)
    rows = (
        make_edge_case_rows()
        + [(i, "".join(rng.choices(FRAGMENTS, k=i % 40))) for i in range(2000)]
        + [(1, "ab" * 100_000)]
    )
    encoded_df = documents(spark, rows).withColumn(
        "ids", encode(col("text"), vocabulary, merger=merger)
    )
    actual = encoded_df.select(
        "doc_id", "text", "ids", decode(col("ids"), vocabulary).alias("decoded")
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    for row in actual:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_round_trip_matches_encode_then_decode_on_edge_cases(spark, vocabulary):
    docs = documents(spark, make_edge_case_rows())
    text = col("text")
    encoded_df = docs.select(
        "doc_id", encode(text, vocabulary, packed=True).alias("ids")
    )
    round_trip_df = docs.select(
        "doc_id", round_trip(text, vocabulary).alias("trip")
    ).select("doc_id", "trip.*")
    assert (
        round_trip_df.collect()
        == encoded_df.withColumn("decoded", decode(col("ids"), vocabulary)).collect()
    )


def test_decoding_arbitrary_ids_matches_huggingface(spark, vocabulary, tokenizer):
    rng = random.Random(7)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300)])
            for _ in range(size % 12)
        ]
        for size in range(1000)
    ]
    df = create_local_table(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 0]]], "ids array<int>"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "!"]
    assert [
        text for (text,) in df.select(decode(col("ids"), vocabulary)).collect()
    ] == expected


def test_query_matches_huggingface_without_shuffle(
    spark, sample_dir, sample_docs, tokenizer
):
    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    report = bpe_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(report)
        and physical_plan(report).count("ArrowEvalPython") == 1
    )
    assert to_multiset(report) == to_multiset(
        build_expected_row(*row) for row in sample_docs
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_table(spark, vocabulary):
    assert documents(spark, []).select(encode(col("text"), vocabulary)).collect() == []
