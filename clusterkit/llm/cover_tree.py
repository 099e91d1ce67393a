"""Exact inner-product search within score windows, by a cover tree over one block of vectors.

Every vector gets one more component that brings all to the same length, so that they lie on a
sphere and inner products with a query depend on angles alone. A node of the tree covers its
vectors with a radius around its centre, and centre and radius bound the inner products of all
of them. A search turns to the leaves with the highest bounds first and leaves out those that cannot
hold a score within any window. Queries that turn to the same leaf are compared with it together.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
LEAF_VECTORS = 512
HELD_VALUES = 65_536
SLACK = 1e-6


class CoverTree:
    """A tree over ``vectors``, whose rows have ``ids`` and ``labels``.

    ``order`` lists the rows so that each node's lie together, from ``begin`` to ``end``. A node's
    children follow each other from ``child`` on; leaves have none. Inner products are exact as
    long as they stay below 2**53.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.length = float(np.sqrt(lengths.max(initial=0.0))) or 1.0
        rest = np.sqrt(np.maximum(self.length**2 - lengths, 0.0))
        points = np.column_stack([vectors, rest]) / self.length
        order, nodes, centres = np.arange(len(ids)), [], []

        def add(begin: int, end: int, centre: np.ndarray) -> None:
            distances = np.linalg.norm(points[order[begin:end]] - centre, axis=1)
            nodes.append([begin, end, 0, 0, float(distances.max(initial=0.0))])
            centres.append(centre)

        if len(ids):
            add(0, len(ids), points[0])
        at = 0
        while at < len(nodes):
            begin, end, _, _, radius = nodes[at]
            if end - begin > LEAF_VECTORS and radius > 0:
                own = order[begin:end]
                chosen, nearest = self._spread(points[own], centres[at], radius / 2)
                order[begin:end] = own[np.argsort(nearest, kind="stable")]
                cuts = begin + np.concatenate([[0], np.cumsum(np.bincount(nearest, minlength=len(chosen)))])
                nodes[at][2:4] = len(nodes), len(nodes) + len(chosen)
                for centre, low, high in zip(chosen, cuts[:-1], cuts[1:]):
                    add(int(low), int(high), centre)
            at += 1
        table = np.array(nodes, float).reshape(-1, 5)
        self.begin, self.end, self.child, self.last_child = table[:, :4].astype(np.int64).T
        # The angle that a radius spans, seen from the middle of the sphere.
        self.reach = 2 * np.arcsin(np.minimum(table[:, 4] / 2, 1.0))
        self.centres = np.array(centres).reshape(len(nodes), points.shape[1])[:, :-1]
        self.leaves = np.flatnonzero(self.child == 0)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    @staticmethod
    def _spread(points: np.ndarray, first: np.ndarray, radius: float) -> tuple[list[np.ndarray], np.ndarray]:
        """Centres for the next level, each the point farthest from those before it, until they
        cover all points within ``radius`` or are ``FAN_OUT``; and each point's nearest centre."""
        chosen, nearest = [first], np.zeros(len(points), np.int64)
        distances = np.linalg.norm(points - first, axis=1)
        while len(chosen) < FAN_OUT and distances.max() > radius or len(chosen) == 1:
            chosen.append(points[int(distances.argmax())])
            new = np.linalg.norm(points - chosen[-1], axis=1)
            nearest[new < distances] = len(chosen) - 1
            distances = np.minimum(distances, new)
        used = np.unique(nearest)
        return [chosen[i] for i in used], np.searchsorted(used, nearest)

    def search(self, queries: np.ndarray, own_ids: np.ndarray, labels: np.ndarray, same_label: bool,
               lows: np.ndarray, highs: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """For each query and each of its windows of scores from ``lows`` to ``highs``: the ``k`` best
        vectors within it, ties to the smaller id. Only vectors of the query's label count, or only
        those of others, and never one with its own id. However many queries there are, about
        ``HELD_VALUES`` bounds or scores are held at once.

        ``lows`` and ``highs`` have a row per query and a column per window. Returns the positions of
        query and window, ids and scores.
        """
        ids = np.zeros((*lows.shape, k), np.int64)
        scores = np.full(ids.shape, -np.inf)
        step = max(1, HELD_VALUES // max(1, len(self.centres)))
        for at in range(0, len(queries) if len(self.ids) else 0, step):
            part = slice(at, at + step)
            self._search(queries[part], own_ids[part], labels[part], same_label, lows[part], highs[part],
                         ids[part], scores[part])
        query, window, place = np.nonzero(scores > -np.inf)
        return query, window, ids[query, window, place], scores[query, window, place]

    def _search(self, queries: np.ndarray, own_ids: np.ndarray, labels: np.ndarray, same_label: bool,
                lows: np.ndarray, highs: np.ndarray, best_ids: np.ndarray, best_scores: np.ndarray) -> None:
        """Fills ``best_ids`` and ``best_scores``, the best vectors by query, window and place."""
        uppers, lowers = self._leaf_bounds(queries)
        turns = np.argsort(np.argsort(-uppers, axis=1), axis=1)
        first, last = 0, 1
        # Every query sees its most promising leaf first, then twice as many leaves each time.
        while first < len(self.leaves):
            for leaf, node in enumerate(self.leaves):
                least = np.maximum(lows, best_scores[:, :, -1])
                open_windows = (uppers[:, leaf, None] >= least) & (lowers[:, leaf, None] <= highs)
                asking = np.flatnonzero((turns[:, leaf] >= first) & (turns[:, leaf] < last) & open_windows.any(axis=1))
                rows = slice(self.begin[node], self.end[node])
                step = max(1, HELD_VALUES // (rows.stop - rows.start))
                for some in (asking[at:at + step] for at in range(0, len(asking), step)):
                    scores = queries[some] @ self.vectors[rows].T
                    counts = (((self.labels[rows] == labels[some, None]) == same_label)
                              & (self.ids[rows] != own_ids[some, None])
                              & (scores >= least[some].min(axis=1)[:, None]))
                    query, found = np.nonzero(counts)
                    query, ids, scores = some[query], self.ids[rows][found], scores[query, found]
                    for w in range(lows.shape[1]) if len(query) else ():
                        within = (scores >= least[query, w]) & (scores <= highs[query, w])
                        if within.any():
                            _keep_best(best_ids[:, w], best_scores[:, w], query[within], ids[within], scores[within])
            first, last = last, 2 * last

    def _leaf_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest and the lowest score that each leaf can hold for each query."""
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        most = lengths * self.length
        angles = np.arccos(np.clip(queries @ self.centres.T / np.where(lengths > 0, lengths, 1.0), -1.0, 1.0))
        uppers = most * np.cos(np.maximum(angles - self.reach, 0.0)) + SLACK * most
        lowers = most * np.cos(np.minimum(angles + self.reach, np.pi)) - SLACK * most
        for node in np.flatnonzero(self.child):  # What bounds a node bounds its children.
            children = slice(self.child[node], self.last_child[node])
            uppers[:, children] = np.minimum(uppers[:, children], uppers[:, node, None])
            lowers[:, children] = np.maximum(lowers[:, children], lowers[:, node, None])
        return uppers[:, self.leaves], lowers[:, self.leaves]


def _keep_best(best_ids: np.ndarray, best_scores: np.ndarray, query: np.ndarray, ids: np.ndarray,
               scores: np.ndarray) -> None:
    """Puts new ``ids`` and ``scores`` of the queries at ``query`` among their best, a row per query."""
    known, k = np.unique(query), best_ids.shape[1]
    query = np.concatenate([np.repeat(known, k), query])
    ids, scores = np.concatenate([best_ids[known].ravel(), ids]), np.concatenate([best_scores[known].ravel(), scores])
    order = np.lexsort((ids, -scores, query))
    starts = np.searchsorted(query[order], known)
    kept = order[starts[:, None] + np.arange(k)]
    best_ids[known], best_scores[known] = ids[kept], scores[kept]
