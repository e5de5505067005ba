import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wearline.llm import merging
from wearline.llm.merging import Merges, QueueMerger, RoundMerger, pack_ids

WORDS = st.lists(
    st.lists(st.integers(0, 2), max_size=24).map(bytes)
    | st.just(bytes([0, 1, 1] * 50)),
    max_size=12,
)


@st.composite
def merge_tables(draw) -> Merges:
    """Generate randomly ranked merge rules over three bytes, so a merge may create a higher-priority pair."""
    rules = [
        (draw(st.integers(0, id_ - 1)), draw(st.integers(0, id_ - 1)), id_)
        for id_ in range(3, 12)
    ]
    return Merges(
        [byte % 3 for byte in range(256)],
        draw(st.permutations(rules))[: draw(st.integers(0, 9))],
    )


def reference_merge(word: bytes, merges: Merges) -> bytes:
    ranks = {
        (left, right): rank for rank, (left, right, _) in enumerate(merges.by_rank)
    }
    symbols = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols[pos : pos + 2] = [merges.by_rank[rank][2]]
    return pack_ids(symbols)


@pytest.mark.parametrize("merger", [QueueMerger, RoundMerger])
@settings(max_examples=150, deadline=None)
@given(merge_tables(), WORDS)
def test_ids_match_reference_greedy_merge(merger, merges, words):
    assert merger(merges)(pa.array(words, pa.binary())).to_pylist() == [
        reference_merge(word, merges) for word in words
    ]


def test_full_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(merging, "_CACHE_BYTES", 300)
    merges = Merges(list(range(256)), [(0, 0, 256), (256, 256, 257)])
    words = [bytes(size % 7) for size in range(30)]
    assert QueueMerger(merges)(pa.array(words)).to_pylist() == [
        reference_merge(word, merges) for word in words
    ]
