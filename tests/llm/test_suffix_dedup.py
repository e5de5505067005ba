import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from wearline.llm.prefix_free import PrefixFreeParser
from wearline.llm.queries import repeated_passages
from wearline.llm.suffix_dedup import remove_repeated_passages


def reference_dedup(rows, min_bytes: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in encoded_docs if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (data[offset : offset + min_bytes], doc_id)
            for offset in range(len(data) - min_bytes + 1)
        )
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[offset : offset + min_bytes]] < doc_id
            ):
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_results(df):
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in df.collect()
    )


def make_overlapping_docs(
    count: int, source: str, max_length: int, seed: int
) -> list[tuple[int, str]]:
    """Generate documents by concatenating random substrings of `source`."""
    rng = random.Random(seed)

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(max_length)]

    return [
        (rng.randrange(5000), "".join(sample_substring() for _ in range(4)))
        for _ in range(count)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=150), min_size=1, max_size=5),
    st.integers(10, 60),
)
def test_each_suffix_meeting_min_length_is_in_one_phrase_with_its_trigger(texts, depth):
    parser = PrefixFreeParser(depth)
    offsets = np.cumsum([0, *map(len, texts)])
    suffixes = parser.parse(
        np.frombuffer("".join(texts).encode(), np.uint8), offsets
    ).one_per_suffix()
    assert suffixes.first.tolist() == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - depth + 1)
    ]
    assert (
        (suffixes.first <= suffixes.trigger)
        & (suffixes.trigger + parser.window <= suffixes.first + depth)
    ).all()


def test_removes_passages_repeated_from_earlier_documents(spark):
    rows = [
        (1, "0123456789abcdefghij"),
        (2, "..0123456789..012345678..abcdefghij0123456789"),
        (3, "ij01234567"),
        (4, "zz" * 20),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), min_bytes=10
    ).where("doc = 'mine' AND spans = 'mine'")
    assert collect_results(deduplicated_df) == to_multiset(
        [
            (1, (), b"0123456789abcdefghij"),
            (2, ((2, 12), (25, 45)), b"....012345678.."),
            (3, ((0, 10),), b""),
            (4, (), b"z" * 40),
        ]
    )


@pytest.mark.parametrize("width", [11, 50])
def test_edge_cases_and_repetitive_text_match_brute_force(spark, width):
    rows = make_edge_case_rows(3000) + make_overlapping_docs(
        150, generate_text(2000, 14), 130, 15
    )
    rows += make_overlapping_docs(
        100, "".join(random.Random(16).choices("aaab\x00", k=3000)), 90, 17
    )
    rows += [
        (7000, "a" * 49),
        (7001, "a" * 50),
        (7002, "a" * 3000),
        (7003, "ab" * 500),
        (7004, "ba" * 26),
    ]
    assert collect_results(
        remove_repeated_passages(documents(spark, rows, 8), width)
    ) == to_multiset(reference_dedup(rows, width))


def test_frequent_passages_and_multi_chunk_texts_match_brute_force(spark):
    passage = generate_text(14, 18)
    long_text = generate_text(100_000, 19)
    rows = [
        (
            doc_id,
            generate_text(doc_id % 9, doc_id)
            + passage[doc_id % 7 :]
            + generate_text(3, -doc_id),
        )
        for doc_id in range(10, 2500)
    ]
    rows += [
        (3, long_text),
        (4, long_text[:400_000] + "!" + long_text[400_000:]),
        (2, long_text[440_000:470_000]),
    ]
    assert collect_results(
        remove_repeated_passages(documents(spark, rows, 8))
    ) == to_multiset(reference_dedup(rows, 50))


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            sample_docs, reference_dedup(sample_docs, 50)
        )
    ]
    assert to_multiset(repeated_passages(spark, sample_dir)) == to_multiset(expected)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
