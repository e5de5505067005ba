"""Apply BPE merges to words. The lowest-ranked pair is merged first, with ties going to the leftmost pair.

Both mergers take an array of words and return each word's token ids, packed as little-endian unsigned 32-bit integers.
"""

import struct
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from wearline.llm.batches import binary_array, flatten_binary

ID_BYTES = 4

_NO_SYMBOL = -1
_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_BYTES = 140
# Round-based merging is quadratic in word length. Above roughly this length, the priority queue is faster.
_LONGEST_IN_ROUNDS = 128


class Merges(NamedTuple):
    """BPE merge table: the token id of each byte, and the (left, right, merged) ids of each merge in rank order."""

    id_of_byte: list[int]
    by_rank: list[tuple[int, int, int]]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class QueueMerger:
    """Merges each word in O(n log n) using a priority queue of merge ranks over a doubly linked list of symbols.

    Results are cached. The cache is cleared when it exceeds its memory limit; frequent words quickly repopulate it.
    """

    def __init__(self, merges: Merges):
        self._id_of_byte = merges.id_of_byte
        self._merged_ids = [merged for _, _, merged in merges.by_rank]
        self._ranks_after = {
            symbol: {} for symbol in (*self._id_of_byte, *self._merged_ids, _NO_SYMBOL)
        }
        for rank, (left, right, _) in enumerate(merges.by_rank):
            self._ranks_after.setdefault(left, {})[right] = rank
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def __call__(self, words: pa.Array) -> pa.Array:
        get_cached = self._cache.get
        return pa.array(
            [get_cached(word) or self._learn(word) for word in words.to_numpy(False)],
            pa.binary(),
        )

    def merge(self, word: bytes) -> list[int]:
        pair_ranks, size = self._ranks_after, len(word)
        # One trailing sentinel serves as the neighbour of both ends, at index `size` and at index -1.
        symbols = [*map(self._id_of_byte.__getitem__, word), _NO_SYMBOL]
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 2))
        # Encode (rank, position) as a single integer, which sorts the same way but compares much faster than a tuple.
        queue = [
            rank * size + left
            for left in range(size - 1)
            if (rank := pair_ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, left = divmod(heappop(queue), size)
            right = next_index[left]
            is_stale = pair_ranks[symbols[left]].get(symbols[right]) != rank
            if is_stale:
                continue
            merged = symbols[left] = self._merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            successor = next_index[left] = next_index[right]
            prev_index[successor] = left
            if (rank := pair_ranks[symbols[prev_index[left]]].get(merged)) is not None:
                heappush(queue, rank * size + prev_index[left])
            if (rank := pair_ranks[merged].get(symbols[successor])) is not None:
                heappush(queue, rank * size + left)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _learn(self, word: bytes) -> bytes:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache.clear()
            self._cached_bytes = 0
        ids = self._cache[word] = pack_ids(self.merge(word))
        self._cached_bytes += _CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids


class RoundMerger:
    """Merges a batch of words with vectorized operations, producing the same ids as `QueueMerger`.

    Words with the same symbol count form the rows of a matrix. In each round, a row either applies its lowest-ranked
    merge and moves to the matrix one column narrower, or has no merge left and is finished. Very long words fall
    back to `QueueMerger`.
    """

    def __init__(self, merges: Merges):
        left, right, merged = np.array(merges.by_rank, np.int64).reshape(-1, 3).T
        pair_ranks = (
            pd.Series(np.arange(len(merged)), left << 32 | right).groupby(level=0).max()
        )
        self._no_rank = len(merged)
        self._pairs, self._ranks = pair_ranks.index, np.append(
            pair_ranks, self._no_rank
        ).astype(np.int32)
        self._merged_ids = merged.astype(np.int32)
        self._id_of_byte = np.array(merges.id_of_byte, np.int32)
        self._byte_ranks = self._rank_of(self._id_of_byte[:, None], self._id_of_byte)
        self._queue = QueueMerger(merges)

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(words)
        sizes = np.diff(offsets)
        use_rounds = (sizes > 0) & (sizes <= _LONGEST_IN_ROUNDS)
        finished = [
            (np.flatnonzero(~use_rounds), self._queue(words.filter(~use_rounds)))
        ]

        max_len = sizes[use_rounds].max(initial=0)
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len), np.int32)
        for width in range(max_len, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            word_bytes = data[offsets[new_rows, None] + np.arange(width)]
            rows = np.append(rows, new_rows)
            symbols = np.vstack([symbols, self._id_of_byte[word_bytes]])
            ranks = np.vstack([ranks, self._first_ranks(word_bytes)])

            best_pos = ranks.argmin(axis=1)
            active = ranks[np.arange(len(rows)), best_pos] < self._no_rank
            finished.append((rows[~active], _pack_rows(symbols[~active])))
            rows = rows[active]
            symbols, ranks = self._merge_at(
                best_pos[active], symbols.compress(active, 0), ranks.compress(active, 0)
            )

        row_indices, ids = zip(*finished)
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(row_indices)))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _first_ranks(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return the merge rank of each byte paired with the next byte."""
        ranks = np.full(word_bytes.shape, self._no_rank, np.int32)
        ranks[:, :-1] = self._byte_ranks[word_bytes[:, :-1], word_bytes[:, 1:]]
        return ranks

    def _merge_at(
        self, places: np.ndarray, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair starting at each row's index in `places`, and update the ranks of the two adjacent pairs."""
        num_rows = len(places)
        width = symbols.shape[1] - 1
        rows = np.arange(num_rows)
        merged = self._merged_ids[ranks[rows, places]]
        keep_mask = np.ones(symbols.shape, bool)
        keep_mask[rows, places] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        flat_indices = rows * width + places
        symbols[flat_indices] = merged
        changed = np.append(
            flat_indices[places > 0] - 1, flat_indices[places < width - 1]
        )
        ranks[changed] = self._rank_of(symbols[changed], symbols[changed + 1])
        return symbols.reshape(num_rows, width), ranks.reshape(num_rows, width)


def _pack_rows(symbols: np.ndarray) -> pa.Array:
    num_rows, width = symbols.shape
    return binary_array(
        symbols.astype("<i4").ravel().view(np.uint8),
        np.arange(num_rows + 1) * width * ID_BYTES,
    )
