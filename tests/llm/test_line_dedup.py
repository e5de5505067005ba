import os
import random

import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from wearline.llm.line_dedup import dedup_lines
from wearline.llm.queries import deduplicated_lines, read_corpus_table


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_dedup(docs, max_edits: int, min_chars: int = 1) -> list[tuple]:
    rows = (
        docs.select("doc_id", "text")
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .collect()
    )
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        output_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            if not line.strip(" \t\x0b\x0c\r") or len(line) < min_chars:
                output_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
            ):
                n_near += 1
            else:
                output_lines.append(line)
            seen.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(output_lines),
            n_exact,
            n_near,
        )
    return [results[tuple(row)] for row in rows]


def make_near_duplicate_docs(
    lengths: list[int], n_copies: int
) -> list[tuple[int, str]]:
    """Generate documents from copies of a few lines with up to three random edits, often at the ends or middle."""
    rng, lines = random.Random(4), []
    for length in lengths:
        original = generate_text(length, length, words_per_line=length)[:length]
        for _ in range(n_copies):
            line = original
            for _ in range(rng.randrange(4)):
                pos = rng.choice(
                    [
                        0,
                        len(line) // 2,
                        len(line),
                        *(rng.randint(0, len(line)) for _ in range(3)),
                    ]
                )
                line = (
                    line[:pos]
                    + rng.choice(["", "a", "é", "😀"])
                    + line[pos + rng.randrange(2) :]
                )
            lines.append(line)
    rng.shuffle(lines)
    return [
        (rng.randrange(1000), "\n".join(lines[i : i + 5]))
        for i in range(0, len(lines), 5)
    ]


def collect_results(deduped_df):
    return to_multiset(
        deduped_df.select("doc_id", "text", "n_exact_lines", "n_near_lines")
    )


def test_removes_exact_and_near_duplicate_lines(spark):
    rows = [
        (2, "page 2 of 9\n\nabc\n\nnew\nnew\nlast"),
        (1, "page 1 of 9\nacb\n"),
        (3, "page 2 of 19\nlast"),
    ]
    deduped_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_exact_lines", "n_near_lines", "line", "_work"
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*row, "mine", "mine")
        for row in [
            (1, "page 1 of 9\nacb\n", 0, 0),
            (2, "\nabc\n\nnew\nlast", 1, 1),
            (3, "", 1, 1),
        ]
    )


def test_edit_distance_one_on_edge_cases_and_varied_line_lengths(spark, at_scale):
    docs = documents(
        spark,
        make_edge_case_rows()
        + make_near_duplicate_docs(
            [1, 2, 3, 4, 9, 63, 64, 65, 127, 128, 130, 700, 2049, 40_001], 30
        ),
    )
    assert collect_results(dedup_lines(docs)) == to_multiset(reference_dedup(docs, 1))


@pytest.mark.parametrize("max_edits", [0, 2])
def test_non_default_max_edits_matches_brute_force(spark, max_edits):
    docs = documents(spark, make_near_duplicate_docs([2, 5, 12, 20], 25))
    assert collect_results(dedup_lines(docs, max_edits, min_chars=4)) == to_multiset(
        reference_dedup(docs, max_edits, min_chars=4)
    )


def test_query_matches_brute_force(spark, tiny_dir):
    assert collect_results(deduplicated_lines(spark, tiny_dir)) == to_multiset(
        reference_dedup(read_corpus_table(spark, tiny_dir, "documents"), 1)
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
