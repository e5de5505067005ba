import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import validate_sequences, reference_pieces


def make_full_documents_df(spark, rows):
    null_col = lit(None).cast("string")
    columns = {
        "lang": null_col,
        "source": null_col,
        "n_chars": length("text").cast("long"),
        "kept": lit(False),
    }
    return documents(spark, rows).withColumns(columns)


@pytest.mark.parametrize("resumed", [False, True], ids=["run", "resumed"])
def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer, resumed):
    text_a, text_b, text_c = (
        generate_text(400, seed, words_per_line=400) for seed in (1, 2, 3)
    )
    rows = [
        (1, f"{text_a}\nPage 1 of the site"),
        (2, "too short"),
        # The email address is synthetic.
        (3, f"{text_b} or jo@example.com\nPage 2 of the site"),
        (4, text_a),
        (5, text_c),
        (6, text_c.replace(" the ", "  The ")),
    ]
    make_full_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    if resumed:
        corpus_pipeline.run_resumable(spark, str(tmp_path), f"{tmp_path}/work")
        pieces = corpus_pipeline.run_resumable(
            spark, str(tmp_path), f"{tmp_path}/work"
        ).collect()
        assert len(list(tmp_path.glob("work/*/*/attempt-*"))) == len(
            corpus_pipeline.PIPELINE_STAGES
        )
    else:
        pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [rows[0], (3, f"{text_b} or [EMAIL]"), rows[4]]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        reference_pieces(expected, tokenizer, 2048)
    )
    validate_sequences(pieces, 2048)


ALL_IDS = [doc_id for doc_id, _ in make_edge_case_rows(1)]
IDS_AFTER_STAGE = {
    "quality_rules": [9006, 9007, 9007, 9007, None, None, -(2**62), 2**62],
    "line_dedup": [
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9007,
        9007,
        9007,
        None,
        None,
        -(2**62),
    ],
    "simhash_near_dedup": [
        9001,
        9004,
        9005,
        9006,
        9007,
        9007,
        None,
        None,
        None,
        -(2**62),
    ],
    "pii_redaction": ALL_IDS,
    "best_fit_packing": ALL_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_cases_and_empty_table(spark, name, stage):
    result = stage(spark, make_full_documents_df(spark, make_edge_case_rows()), "")
    if name == "best_fit_packing":
        result = result.where("piece = 0")
    else:
        assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS
        result = result.where(col("n_chars").eqNullSafe(length("text")))
    assert to_multiset(result.select("doc_id")) == to_multiset(
        zip(IDS_AFTER_STAGE[name])
    )
    assert stage(spark, make_full_documents_df(spark, []), "").count() == 0
