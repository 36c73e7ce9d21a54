"""An inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

All queries in a batch advance in lockstep, one pivot per iteration, so each iteration is a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from rowtally.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    reduce_segments,
    run_offsets,
)

BLOCK_POSTINGS = 8
_EXHAUSTED = (1 << 32) - 1


class InvertedIndex(NamedTuple):
    """Posting lists stored in one array. Each posting is packed as `term_id << 32 | doc_id` and has an integer impact.

    Each list ends with a zero-impact sentinel whose document ID exceeds all others. Lists are split into blocks,
    and each block's last posting and maximum impact are stored separately.
    """

    terms: np.ndarray
    term_max: np.ndarray
    term_first: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls, term_hashes: np.ndarray, doc_ids: np.ndarray, impacts: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from one (term hash, document ID, impact) per posting. Term IDs are assigned in hash order."""
        terms, term_ids = np.unique(term_hashes, return_inverse=True)
        postings = np.concatenate(
            [term_ids << 32 | doc_ids, np.arange(len(terms)) << 32 | _EXHAUSTED]
        )
        order = np.argsort(postings)
        postings = postings[order]
        impacts = np.concatenate([impacts, np.zeros(len(terms), np.int64)])[order]
        list_offsets = run_offsets(postings >> 32)
        positions = np.arange(len(postings)) - list_offsets[postings >> 32]
        block_offsets = np.append(
            np.flatnonzero(positions % BLOCK_POSTINGS == 0), len(postings)
        )
        return cls(
            terms=terms,
            term_max=reduce_segments(impacts, list_offsets, np.maximum),
            term_first=postings[list_offsets[:-1]] & _EXHAUSTED,
            postings=postings,
            impacts=impacts,
            block_last=postings[block_offsets[1:] - 1],
            block_max=reduce_segments(impacts, block_offsets, np.maximum),
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query ID, document ID, score) rows where the summed impacts of the query's terms reach `threshold`.

        `query_ids` and `term_ids` are parallel arrays of distinct (query, term) pairs, each with its own posting list
        cursor. `threshold` must be positive.
        """
        matches = [np.empty((0, 3), np.int64)]
        doc_ids = self.term_first[term_ids]
        while len(query_ids):
            order = np.argsort(query_ids << 32 | doc_ids)
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            doc_ids = doc_ids[order]
            query_offsets = run_offsets(query_ids)
            pivots = self._pivots(term_ids, doc_ids, query_offsets, threshold)
            has_pivot = pivots < _EXHAUSTED
            cursor_counts = np.diff(query_offsets)
            is_active = np.repeat(has_pivot, cursor_counts)
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            doc_ids = doc_ids[is_active]
            pivots = pivots[has_pivot]
            query_offsets = sizes_to_offsets(cursor_counts[has_pivot])

            scores, doc_ids = self._visit(
                pivots, term_ids, doc_ids, query_offsets, threshold
            )
            matches.append(
                np.column_stack([query_ids[query_offsets[:-1]], pivots, scores])[
                    scores >= threshold
                ]
            )
            is_active = doc_ids < _EXHAUSTED
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            doc_ids = doc_ids[is_active]
        return np.concatenate(matches)

    def _pivots(
        self,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        query_offsets: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return each query's pivot: the first document whose score upper bound reaches the threshold."""
        upper_bounds = sizes_to_offsets(self.term_max[term_ids])
        cursors = (
            np.searchsorted(upper_bounds, upper_bounds[query_offsets[:-1]] + threshold)
            - 1
        )
        return np.where(
            cursors < query_offsets[1:],
            doc_ids[np.minimum(cursors, len(doc_ids) - 1)],
            _EXHAUSTED,
        )

    def _visit(
        self,
        pivots: np.ndarray,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        query_offsets: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score pivots that pass the block-max check, then advance the cursors past the pivot or the pruned blocks."""
        query_idx = segment_ids(query_offsets)
        cursors_to_advance = np.flatnonzero(doc_ids <= pivots[query_idx])
        query_idx = query_idx[cursors_to_advance]
        term_prefixes = term_ids[cursors_to_advance] << 32
        pivot_keys = term_prefixes | pivots[query_idx]
        block_idx = np.searchsorted(self.block_last, pivot_keys)
        is_candidate = (
            np.bincount(query_idx, self.block_max[block_idx], len(pivots)) >= threshold
        )

        should_score = is_candidate[query_idx]
        posting_idx = np.searchsorted(self.postings, pivot_keys[should_score])
        scores = np.bincount(
            query_idx[should_score],
            self.impacts[posting_idx]
            * (self.postings[posting_idx] == pivot_keys[should_score]),
            len(pivots),
        )

        doc_ids = doc_ids.copy()
        doc_ids[cursors_to_advance] = np.minimum(
            (self.block_last[block_idx] & _EXHAUSTED) + 1, _EXHAUSTED
        )
        next_doc_ids = np.where(
            is_candidate,
            pivots + 1,
            reduce_segments(doc_ids, query_offsets, np.minimum),
        )
        doc_ids[cursors_to_advance] = (
            self.postings[
                np.searchsorted(self.postings, term_prefixes | next_doc_ids[query_idx])
            ]
            & _EXHAUSTED
        )
        return scores.astype(np.int64), doc_ids
