"""Topics of documents, so that related ones can be brought together.

A document is a vector of how often its tokens fall into each of ``FEATURES``
places, weighted by how rare these are. Topics are the centres of a k-means
clustering of a bounded sample; every document then belongs to the nearest one.
"""

from __future__ import annotations

import numpy as np

#: Places that tokens are dealt to, topics at most, and passes of the clustering.
FEATURES, MAX_TOPICS, PASSES = 2048, 128, 8


def features(ids: np.ndarray) -> np.ndarray:
    """How many tokens of a document fall into each place, counted up to 255."""
    return np.minimum(np.bincount(ids % FEATURES, minlength=FEATURES), 255).astype(np.uint8)


class Topics:
    """Topics of sampled documents, given as one row of ``features`` for each."""

    def __init__(self, sample: np.ndarray, count: int):
        listed = np.count_nonzero(sample, axis=0)
        self.rarity = np.log1p((len(sample) - listed + 0.5) / (listed + 0.5)).astype(np.float32)
        rows = self.vectors(sample)
        # Copies would start topics that stay empty, so topics start from different documents.
        different = np.sort(np.unique(sample, axis=0, return_index=True)[1])
        self.centres = rows[np.random.default_rng(0).permutation(different)[:count]]
        for _ in range(PASSES):
            nearest = (rows @ self.centres.T).argmax(axis=1)
            for topic in np.unique(nearest):
                centre = rows[nearest == topic].sum(axis=0)
                self.centres[topic] = centre / max(np.linalg.norm(centre), 1e-9)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Rows of ``features`` as weighted vectors of length 1."""
        rows = counts.astype(np.float32)
        rows *= self.rarity / (rows + 1)
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def __call__(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The topic of each document, and the place that tells most about it, which near copies mostly share."""
        rows = self.vectors(counts)
        return (rows @ self.centres.T).argmax(axis=1), rows.argmax(axis=1)
