import math
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import to_multiset, documents, make_edge_case_rows
from wearline.llm.merging import pack_ids
from wearline.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from wearline.llm.queries import packed_sequences


def reference_pieces(rows, tokenizer, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        offsets = [0, *reversed(range(len(ids), 0, -capacity))]
        pieces += [
            (doc_id, i, a, b - a, pack_ids(ids[a:b]))
            for i, (a, b) in enumerate(zip(offsets, offsets[1:]))
        ]
    return pieces


def validate_sequences(pieces, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sum(previous.length for previous in sequences[piece.sequence_id])
            <= capacity - piece.length
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packer_matches_list_based_best_fit(lengths, open_bins):
    packer, free_space = BestFitPacker(20, open_bins), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space if space >= length), default=20
        )
        if best_fit_space < 20:
            free_space.remove(best_fit_space)
        if best_fit_space > length:
            free_space = [
                *sorted(free_space)[len(free_space) == open_bins :],
                best_fit_space - length,
            ]
        assert packer.place(length)[1] == 20 - best_fit_space


def test_fullest_bin_closes_first():
    packer = BestFitPacker(10, open_bins=2)
    assert [packer.place(length) for length in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(11)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, sample_docs, tokenizer
):
    pieces = packed_sequences(spark, sample_dir).collect()
    expected = reference_pieces(sample_docs, tokenizer, 2048)
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert len(validate_sequences(pieces, 2048)) <= 1.005 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_edge_cases_across_shards_assemble_into_sequences(
    spark, at_scale, vocabulary, tokenizer
):
    rows = make_edge_case_rows(3000) + [
        (size, " a" * size) for size in (62, 63, 64, 127, 128)
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), vocabulary, 64), 64, open_bins=8
    )
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        reference_pieces(rows, tokenizer, 64)
    )
    expected = {
        id_: b"".join(piece.ids for piece in parts)
        for id_, parts in validate_sequences(pieces, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_table(spark, vocabulary):
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), vocabulary)).count() == 0
    )
