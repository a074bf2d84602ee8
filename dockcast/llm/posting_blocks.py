"""Blocked posting lists for one *segment*, a batch of a few thousand documents that a task holds at a time.

Terms have integer ids, and ``impacts[term, document]`` is the term's contribution to the document's score per
unit of term weight. Query terms are ordered rarest first. A document only needs to be retrieved through the first
query term it contains, so a block's upper bound and summary cover only its own term and the more common ones.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from dockcast.llm.hashing import run_starts, sorted_distinct

# Number of query terms a posting list's summaries cover, starting at the list's own term. Later terms use their
# maximum impact in the segment, which keeps the bound valid and summary size linear for very long queries.
_SUMMARISED_TERMS = 64


def summary_terms(queries: Sequence[np.ndarray], vocab_size: int) -> list[np.ndarray]:
    """Return, for each term, the sorted term ids that its block summaries must cover for the given queries."""
    windows_by_term = [[] for _ in range(vocab_size)]
    for terms in queries:
        for i, term in enumerate(terms):
            windows_by_term[term].append(terms[i : i + _SUMMARISED_TERMS])
    return [sorted_distinct(np.concatenate(windows)) for windows in windows_by_term]


def _assign_to_centroids(vectors: np.ndarray, n_blocks: int) -> np.ndarray:
    """Run one k-means assignment step, using evenly spaced documents as the centroids."""
    centroids = vectors[np.arange(n_blocks) * len(vectors) // n_blocks]
    return (vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


class Blocks(NamedTuple):
    """A segment's blocks in term order: the block count per term, and each block's size, members and summary."""

    per_term: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    summaries: np.ndarray

    @classmethod
    def cluster(
        cls,
        impacts: np.ndarray,
        weights: np.ndarray,
        coordinates: Sequence[np.ndarray],
        block_size: int,
    ) -> "Blocks":
        """Cluster each posting list into blocks of similar documents, summarised by their elementwise maximum."""
        block_counts = np.zeros(len(impacts), np.int32)
        term_blocks = [(np.empty(0, np.int32),) * 3]
        for term in np.flatnonzero(impacts.any(axis=1)):
            postings = np.flatnonzero(impacts[term])
            vectors = impacts[coordinates[term][:, None], postings]
            weighted = vectors.T.astype(np.float32) * weights[coordinates[term]].astype(
                np.float32
            )
            assignments = _assign_to_centroids(
                weighted, -(-len(postings) // block_size)
            )
            order = assignments.argsort(kind="stable")
            starts = run_starts(assignments[order])
            summaries = np.maximum.reduceat(vectors[:, order], starts, axis=1)
            block_counts[term] = len(starts)
            term_blocks.append(
                (np.diff(starts, append=len(order)), postings[order], summaries.ravel())
            )
        return cls(
            block_counts,
            *(np.concatenate(arrays, dtype=np.int32) for arrays in zip(*term_blocks)),
        )


class SegmentIndex:
    """Top-k search over a segment. A document is scored only if one of its blocks could reach the top k."""

    def __init__(
        self,
        impacts: np.ndarray,
        weights: np.ndarray,
        coordinates: Sequence[np.ndarray],
        blocks: Blocks,
    ) -> None:
        self._impacts = impacts
        self._weights = weights
        self._coordinates = coordinates
        self._blocks = blocks
        self._ceilings = weights * impacts.max(axis=1)
        self._first_block = np.cumsum([0, *blocks.per_term])
        self._first_summary = np.cumsum(
            [0, *(blocks.per_term * list(map(len, coordinates)))], dtype=np.int64
        )
        self._member_end = np.cumsum(blocks.sizes)

    def search(
        self, terms: np.ndarray, k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of the top ``k`` documents scoring at least ``floor``. The lower index wins ties."""
        scores = self.scores(terms, k, floor)
        hits = np.flatnonzero(scores >= floor)
        hits = hits[np.argsort(-scores[hits], kind="stable")[:k]]
        return hits, scores[hits]

    def scores(self, terms: np.ndarray, k: int, floor: int) -> np.ndarray:
        """Return each document's score, or 0 if pruned as unable to reach both ``floor`` and the segment's top ``k``.

        Blocks are evaluated in descending order of upper bound, in batches that double in size.
        """
        scores = np.zeros(self._impacts.shape[1], np.int64)
        term_bounds = [np.empty((2, 0), np.int64), *self._bounds(terms, floor)]
        bounds, block_ids = np.concatenate(term_bounds, axis=1)
        pending, batch_size = np.argsort(-bounds), 4
        while len(pending := pending[bounds[pending] >= floor]):
            documents = self._members(block_ids[pending[:batch_size]])
            documents = documents[scores[documents] == 0]
            scores[documents] = (
                self._weights[terms] @ self._impacts[terms[:, None], documents]
            )
            if len(top_scores := scores[scores >= floor]) >= k:
                floor = np.partition(top_scores, -k)[-k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
        return scores

    def _bounds(self, terms: np.ndarray, floor: int) -> Iterator[np.ndarray]:
        """Yield the block upper bounds and block ids of each query term whose posting list could reach ``floor``."""
        suffix_bounds = np.append(np.cumsum(self._ceilings[terms[::-1]])[::-1], 0)
        for i in np.flatnonzero(
            (suffix_bounds[:-1] >= floor) & (self._blocks.per_term[terms] > 0)
        ):
            term = terms[i]
            window = terms[i : i + _SUMMARISED_TERMS]
            coordinates = self._coordinates[term]
            summaries = self._blocks.summaries[
                self._first_summary[term] : self._first_summary[term + 1]
            ]
            maxima = summaries.reshape(len(coordinates), -1)[
                coordinates.searchsorted(window)
            ]
            bounds = self._weights[window] @ maxima + suffix_bounds[i + len(window)]
            yield np.array(
                [
                    bounds,
                    np.arange(self._first_block[term], self._first_block[term + 1]),
                ]
            )

    def _members(self, block_ids: np.ndarray) -> np.ndarray:
        sizes = self._blocks.sizes[block_ids]
        indices = np.repeat(
            self._member_end[block_ids] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        return sorted_distinct(self._blocks.members[indices])
