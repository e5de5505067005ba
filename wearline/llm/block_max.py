"""A block-max inverted index for exact nearest-neighbour search over sparse non-negative vectors.

Rows are stored in blocks, and the index records each term's maximum weight per block (Ding and Suel, 2011). This
gives an upper bound on the score of any row in a block, so a search scans blocks in descending order of upper
bound and stops at the first block that cannot improve the current top k.
"""

import numpy as np

from wearline.llm.batches import sizes_to_offsets, concat_ranges

# Round scores so that ties do not depend on floating-point summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """An index of `n_rows` vectors in coordinate (COO) format: the row, term and weight of each non-zero entry.

    Pruning is most effective when similar rows have adjacent IDs.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_rows: int,
        n_terms: int,
        block_rows: int = 128,
    ):
        self._block_rows = block_rows
        self._blocks = n_rows // block_rows + 1
        posting_list_ids = terms.astype(np.int64) * self._blocks + rows // block_rows
        order = np.argsort(posting_list_ids, kind="stable")
        self._rows = rows[order].astype(np.int32)
        self._weights = weights[order]
        self._list_starts = sizes_to_offsets(
            np.bincount(posting_list_ids, minlength=n_terms * self._blocks)
        ).astype(np.int32)
        self._block_max = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._block_max.ravel(), posting_list_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row IDs and scores for the top `k` positive dot products, highest first; lower row IDs win ties."""
        upper_bounds = weights @ self._block_max[terms]
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows, scores = np.empty(0, np.int64), np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch_rows, batch_scores = self._score_blocks(
                terms, weights, pending_blocks[:batch_size]
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
            batch_size *= 4
        return rows, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        posting_list_ids = terms[:, None] * self._blocks + blocks
        sizes = (
            self._list_starts[posting_list_ids + 1]
            - self._list_starts[posting_list_ids]
        )
        term_indices, block_indices = np.nonzero(sizes)
        sizes = sizes[term_indices, block_indices]
        postings = concat_ranges(
            self._list_starts[posting_list_ids[term_indices, block_indices]], sizes
        )
        slots = (
            np.repeat(block_indices, sizes) * self._block_rows
            + self._rows[postings] % self._block_rows
        )
        scores = np.bincount(
            slots, self._weights[postings] * np.repeat(weights[term_indices], sizes)
        )
        nonzero_slots = np.flatnonzero(scores)
        block, row_in_block = np.divmod(nonzero_slots, self._block_rows)
        return blocks[block] * self._block_rows + row_in_block, scores[
            nonzero_slots
        ].round(_DECIMALS)
