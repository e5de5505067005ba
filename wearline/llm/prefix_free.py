"""Prefix-free parsing (Boucher et al., 2019) for sorting the suffixes of a corpus by their first `depth` bytes.

A *trigger* is a byte window selected solely by a rolling hash of its content. A *phrase* runs from just after the
start of one trigger to the end of the next. Every text suffix starts with a phrase suffix, and no such phrase suffix
is a prefix of another. Text suffixes can therefore be ordered with two much smaller sorts: one over the suffixes of
the *dictionary* of distinct phrases and, to break ties, one over what follows each phrase in the *parse*.

A window is a trigger if its minimum hash is at either end (a closed syncmer; Edgar, 2021). This guarantees a complete
trigger in any `depth` consecutive bytes, so suffixes that share their first `depth` bytes belong to phrases ending
in the same trigger, and each partition of triggers can be sorted in a separate task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wearline.llm.batches import binary_array, flatten_binary, concat_ranges, find_runs

MIN_DEPTH, MAX_DEPTH = 10, 1000

_GRAM_BYTES = 5
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, closing trigger offset, and first and last suffix offsets."""

    text: np.ndarray
    trigger: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, mask: np.ndarray) -> "Phrases":
        return Phrases(*(field[mask] for field in self))

    def one_per_suffix(self) -> "Phrases":
        counts = self.last - self.first + 1
        starts = concat_ranges(self.first, counts)
        return Phrases(
            np.repeat(self.text, counts),
            np.repeat(self.trigger, counts),
            starts,
            starts,
        )


class PrefixFreeParser:
    """Parses texts into phrases and finds the suffixes whose first `depth` bytes are duplicated.

    Each phrase is serialized as a *context*: `lead` bytes before the trigger, the trigger itself, and `follow` bytes
    after it. Together these cover the first `depth` bytes of each of its suffixes. Unused bytes are zeroed.
    """

    def __init__(self, depth: int):
        if not MIN_DEPTH <= depth <= MAX_DEPTH:
            raise ValueError(
                f"Repeats must be from {MIN_DEPTH} to {MAX_DEPTH} bytes long"
            )
        self.depth = depth
        self.window = (depth + 1 + _GRAM_BYTES) // 2
        self.reach = depth - self.window
        self.mean_phrase_step = (self.window - _GRAM_BYTES + 1) / 2
        self._context = np.dtype(
            [
                ("lead", "<u2"),
                ("follow", "<u2"),
                ("bytes", "u1", self.reach + self.window + self.reach),
            ]
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse concatenated texts into phrases, excluding suffixes shorter than `depth` within their own text."""
        triggers = self._triggers(data)
        text_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(triggers, offsets))
        )
        first = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_indices])
        last = np.minimum(triggers, offsets[text_indices + 1] - self.depth)
        return Phrases(text_indices, triggers, first, last).where(first <= last)

    def contexts(self, data: np.ndarray, phrases: Phrases) -> pa.Array:
        contexts = np.zeros(len(phrases.trigger), self._context)
        contexts["lead"] = phrases.trigger - phrases.first
        contexts["follow"] = self.reach - (phrases.trigger - phrases.last)
        windows = sliding_window_view(
            np.pad(data, (self.reach, self.depth)), self.reach + self.depth
        )[phrases.trigger]
        positions = np.arange(self.reach, dtype=np.uint16)
        windows[:, : self.reach] *= positions[::-1] < contexts["lead"][:, None]
        windows[:, self.depth :] *= positions < contexts["follow"][:, None]
        contexts["bytes"] = windows
        return _rows_as_binary(
            contexts.view(np.uint8).reshape(-1, self._context.itemsize)
        )

    def repeated_stretches(
        self, packed: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find contexts with suffixes whose first `depth` bytes also occur in a document with a lower id.

        Returns their row indices, and the start and end of each duplicate span relative to the trigger.
        """
        contexts = flatten_binary(packed)[0].view(self._context)
        parse_order, lcp_lengths = self._sort_parse_suffixes(contexts)
        contexts = contexts[parse_order]
        doc_ids = doc_ids[parse_order]
        leads = contexts["lead"].copy()
        follows = contexts["follow"].copy()
        min_leads = np.full(len(doc_ids), self.reach)
        max_leads = np.full(len(doc_ids), -1)
        for lead, phrase_suffix_ranks in enumerate(
            self._rank_dictionary_suffixes(contexts, lcp_lengths)
        ):
            # A context's row index is now its parse rank, so sorting by (suffix rank, row) gives corpus suffix order.
            rows = np.flatnonzero((leads >= lead) & (follows >= self.reach - lead))
            sorted_keys = np.sort(phrase_suffix_ranks[rows] << 32 | rows)
            rows = sorted_keys & 0xFFFFFFFF
            starts, sizes = find_runs(
                sorted_keys >> 32, np.cumsum(lcp_lengths < self.depth - lead)[rows]
            )
            duplicate_rows = rows[
                doc_ids[rows]
                > np.repeat(np.minimum.reduceat(doc_ids[rows], starts), sizes)
            ]
            min_leads[duplicate_rows] = np.minimum(min_leads[duplicate_rows], lead)
            max_leads[duplicate_rows] = lead
        has_duplicate = max_leads >= 0
        return (
            parse_order[has_duplicate],
            -max_leads[has_duplicate],
            self.depth - min_leads[has_duplicate],
        )

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.depth:
            return np.empty(0, np.int64)
        # The multiplier shifts out all but the first `_GRAM_BYTES` of each uint64, and mixes those into the high bits.
        multiplier = np.uint64((_GOLDEN_RATIO << 64 - 8 * _GRAM_BYTES) % 2**64)
        hashes = (
            _sliding_uint64_view(data)[: 1 - _GRAM_BYTES] * multiplier >> 32
        ).astype(np.uint32)
        num_ngrams = self.window - _GRAM_BYTES + 1
        rolling_min, width = hashes, 1
        while width < num_ngrams:
            step = min(width, num_ngrams - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[num_ngrams - 1 :])
        )

    def _sort_parse_suffixes(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parse's suffix array and longest common prefix (LCP) array, to `depth` bytes from each trigger."""
        suffixes = np.ascontiguousarray(contexts["bytes"][:, self.reach :])
        order = np.argsort(suffixes.view(f"S{self.depth}").ravel())
        suffixes = suffixes[order]
        mismatches = np.pad(
            suffixes[1:] != suffixes[:-1], ((1, 0), (0, 1)), constant_values=True
        )
        return order, mismatches.argmax(axis=1)[: len(order)]

    def _rank_dictionary_suffixes(
        self, contexts: np.ndarray, lcp_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each lead from 0, yield each context's phrase suffix rank among dictionary suffixes of that length.

        The dictionary's suffix array is induced leftwards from the triggers, each length from the previous one. The
        suffixes are prefix-free, so those of different lengths never tie and the rankings need not be merged.
        """
        phrases = np.hstack(
            [
                contexts["lead"][:, None].view(np.uint8),
                contexts["bytes"][:, : self.depth],
            ]
        )
        phrase_ids = _rows_as_binary(phrases).dictionary_encode().indices.to_numpy()
        representative_rows = np.zeros(phrase_ids.max(initial=-1) + 1, np.int64)
        representative_rows[phrase_ids] = np.arange(len(phrase_ids))
        leads = contexts["lead"][representative_rows]
        prefixes = contexts["bytes"][representative_rows, : self.reach]
        ranks = np.cumsum(lcp_lengths < self.window)[representative_rows]
        yield ranks[phrase_ids]
        for lead in range(1, leads.max(initial=0) + 1):
            active_ids = np.flatnonzero(leads >= lead)
            sort_keys = (
                prefixes[active_ids, -lead].astype(np.int64) << 32 | ranks[active_ids]
            )
            ranks[active_ids] = np.unique(sort_keys, return_inverse=True)[1]
            yield ranks[phrase_ids]


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 48-bit hash of the `width` bytes at each start offset. `width` must be at least 8."""
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = (hashes ^ hashes >> 29 ^ words[starts + offset]) * np.uint64(
            _GOLDEN_RATIO
        )
    return ((hashes ^ hashes >> 29) * np.uint64(_GOLDEN_RATIO) >> 16).view(np.int64)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
