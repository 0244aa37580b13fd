"""A KD-tree index over one shard of vectors, with batched k-nearest-neighbour search.

Nodes split at the median of their widest dimension and store the bounding box of their vectors.
They use binary heap indexing: the root is 1, and node n has the children 2n and 2n + 1.
"""

from dataclasses import dataclass

import numpy as np

METRICS = ("dot", "euclidean")


def sentinel_score(dtype: np.dtype):
    """Return a sentinel that is lower than any valid score of this dtype."""
    return -np.iinfo(dtype).max if np.issubdtype(dtype, np.integer) else -np.inf


def _leaf_bounds(n_vectors: int, n_leaves: int) -> np.ndarray:
    return np.arange(n_leaves + 1) * n_vectors // n_leaves


def _compute_scores(metric: str, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Score each query against the corresponding row of points; higher means closer."""
    if metric == "dot":
        return np.einsum("qpd,qd->qp", points, queries)
    diffs = points - queries[:, None]
    return -np.einsum("qpd,qpd->qp", diffs, diffs)


@dataclass(frozen=True)
class KdTree:
    """``ids`` and ``vectors`` are in leaf order; ``low`` and ``high`` are node bounding boxes."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "KdTree":
        order = np.argsort(ids, kind="stable")
        n_leaves = 1
        while n_leaves * max(leaf_size, 2) < len(ids):
            n_leaves *= 2
            offsets = _leaf_bounds(len(ids), n_leaves)
            for start, mid, end in zip(offsets[:-1:2], offsets[1::2], offsets[2::2]):
                node_vectors = vectors[order[start:end]]
                split_values = node_vectors[:, np.ptp(node_vectors, axis=0).argmax()]
                order[start:end] = order[start:end][
                    np.argpartition(split_values, mid - start)
                ]
        ids, vectors = ids[order], vectors[order]
        corners = []
        for ufunc in (np.minimum, np.maximum):
            levels = [ufunc.reduceat(vectors, _leaf_bounds(len(ids), n_leaves)[:-1])]
            while len(levels[0]) > 1:
                levels.insert(0, ufunc(levels[0][::2], levels[0][1::2]))
            corners.append(np.concatenate([levels[0], *levels]))
        return KdTree(ids, vectors, *corners)

    def _bounds(
        self, metric: str, queries: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the upper bound on each query's score within its node's bounding box."""
        low, high = self.low[nodes], self.high[nodes]
        points = (
            np.where(queries > 0, high, low)
            if metric == "dot"
            else queries.clip(low, high)
        )
        return _compute_scores(metric, queries, points[:, None])[:, 0]

    def search(
        self,
        metric: str,
        k: int,
        queries: np.ndarray,
        thresholds: np.ndarray,
        query_ids=None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids and scores for each query, and the number of leaves read.

        Runs a best-first search for all queries in lockstep. A query stops when no node's upper
        bound reaches its current k-th score or its threshold, the k-th score from other shards.
        Vectors with the query's own id are skipped. Unfilled slots hold ``sentinel_score``.
        """
        n_leaves = len(self.low) // 2
        sentinel = sentinel_score(self.vectors.dtype)
        offsets = _leaf_bounds(len(self.ids), n_leaves)
        indices = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        is_valid = indices < offsets[1:, None]
        leaf_ids, leaf_vectors = (
            x.take(indices, 0, mode="clip") for x in (self.ids, self.vectors)
        )

        top_scores = np.full((len(queries), k), sentinel, self.vectors.dtype)
        top_ids = np.zeros(top_scores.shape, np.int64)
        frontier = np.full((len(queries), 2 * n_leaves), sentinel, self.vectors.dtype)
        active = np.arange(len(queries))
        thresholds = thresholds.copy()
        leaves_read = 0
        frontier[:, 1] = self._bounds(metric, queries, np.ones_like(active))
        while len(active):
            nodes = frontier.argmax(axis=1)[active]
            upper_bounds = frontier[active, nodes]
            should_visit = (upper_bounds > sentinel) & (
                upper_bounds >= thresholds[active]
            )
            active = active[should_visit]
            nodes = nodes[should_visit]
            frontier[active, nodes] = sentinel

            rows = active[nodes < n_leaves]
            parents = nodes[nodes < n_leaves]
            for children in (2 * parents, 2 * parents + 1):
                frontier[rows, children] = self._bounds(metric, queries[rows], children)

            rows = active[nodes >= n_leaves]
            leaf = nodes[nodes >= n_leaves] - n_leaves
            leaves_read += len(rows)
            scores, ids = (
                _compute_scores(metric, queries[rows], leaf_vectors[leaf]),
                leaf_ids[leaf],
            )
            is_candidate = is_valid[leaf] & (scores >= thresholds[rows, None])
            if query_ids is not None:
                is_candidate &= ids != query_ids[rows, None]
            has_hits = is_candidate.any(axis=1)
            rows = rows[has_hits]
            scores = np.hstack(
                [top_scores[rows], np.where(is_candidate, scores, sentinel)[has_hits]]
            )
            ids = np.hstack([top_ids[rows], ids[has_hits]])
            top_k = np.lexsort((ids, -scores))[:, :k]
            top_scores[rows], top_ids[rows] = (
                np.take_along_axis(x, top_k, 1) for x in (scores, ids)
            )
            thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])
        return top_ids, top_scores, leaves_read
