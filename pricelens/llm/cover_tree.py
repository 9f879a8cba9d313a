"""Largest inner products within a window of scores, by a cover tree.

Vectors get one more component that makes all of them equally long. They then
lie on a sphere, where the inner product with a query only depends on the angle
between them. A node covers its members within an angle, so it bounds their
inner products from both sides, and the search skips every node that can't
hold a score in the window that is better than those found.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Members of a leaf, and children of a node at most.
LEAF, CHILDREN = 256, 16
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53


class CoverTree:
    """An index over the rows of ``vectors``, which hold whole numbers, with their ``ids`` and ``labels``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        self.sphere = np.column_stack([vectors, np.sqrt(np.maximum(self.length**2 - squares, 0))]) / (self.length or 1)
        if not self.length:
            self.sphere[:, -1] = 1
        self.order, self.nodes = np.arange(len(vectors)), []
        self._cover(0, len(vectors), 0)
        self.vectors, self.ids, self.labels = vectors[self.order], ids[self.order], labels[self.order]
        self.centres = np.array([node[0] for node in self.nodes])
        self.angles = np.array([node[1] for node in self.nodes])
        del self.sphere

    def _cover(self, at: int, end: int, centre: int) -> int:
        """Add a node over the members ``order[at:end]`` around ``order[at + centre]``; returns its number."""
        members = self.order[at:end]
        middle, number = self.sphere[members[centre]], len(self.nodes)
        near = self.sphere[members] @ middle
        self.nodes.append([middle, np.arccos(np.clip(near.min(), -1, 1)), at, end, []])
        if len(members) <= LEAF or near.min() > 1 - 1e-12:
            return number
        # The node's own centre stays one; the next is always the member that is covered worst.
        chosen, child = [centre], np.zeros(len(members), np.int64)
        while len(chosen) < CHILDREN and near.min() < 1 - 1e-12:
            chosen.append(int(near.argmin()))
            closer = self.sphere[members] @ self.sphere[members[chosen[-1]]]
            child[closer > near] = len(chosen) - 1
            near = np.maximum(near, closer)
        sorted_by_child = np.argsort(child, kind="stable")
        self.order[at:end] = members[sorted_by_child]
        sizes = np.bincount(child, minlength=len(chosen))
        places = np.argsort(sorted_by_child)[chosen]
        for start, size, place in zip(at + np.cumsum(sizes) - sizes, sizes, places, strict=True):
            self.nodes[number][4].append(self._cover(int(start), int(start + size), int(at + place - start)))
        return number

    def search(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, same_label: bool, low: np.ndarray,
               high: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of each query's ``top`` rows with scores from ``low`` to ``high``, ties by id.

        ``low`` and ``high`` are 64-bit whole numbers, so that all comparisons are exact.
        Only rows of the query's own label count, or only those of others; the
        query's own id never does.
        """
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        directions = queries / np.where(length, length, 1)[:, None]
        reach = length * self.length
        exact = np.float64 if reach.max(initial=0) < EXACT else np.int64
        numbers, vectors = queries.astype(exact), self.vectors.astype(exact, copy=False)
        slack = 1e-9 * reach + 1e-3
        # The score that a query's next row must reach.
        least = low.copy()
        found = np.zeros((0, 3), np.int64)

        def bounds(nodes: list[int], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            angle = np.arccos(np.clip(directions[rows] @ self.centres[nodes][:, :-1].T, -1, 1))
            most = np.cos(np.maximum(angle - self.angles[nodes], 0)) * reach[rows, None] + slack[rows, None]
            fewest = np.cos(np.minimum(angle + self.angles[nodes], np.pi)) * reach[rows, None] - slack[rows, None]
            return most, fewest

        every = np.arange(len(queries))
        waiting = [(0.0, 0, every, np.full(len(queries), np.inf))]
        while waiting:
            _, node, rows, most = heapq.heappop(waiting)
            rows = rows[most >= least[rows]]
            if not len(rows):
                continue
            _, _, at, end, children = self.nodes[node]
            if children:
                most, fewest = bounds(children, rows)
                possible = (most >= least[rows, None]) & (fewest <= high[rows, None])
                for i, child in enumerate(children):
                    some = possible[:, i]
                    if some.any():
                        heapq.heappush(waiting, (-float(most[some, i].max()), child, rows[some], most[some, i]))
                continue
            score = numbers[rows] @ vectors[at:end].T
            fits = (score >= least[rows, None]) & (score <= high[rows, None])
            fits &= (self.labels[at:end] == labels[rows, None]) == same_label
            fits &= self.ids[at:end] != ids[rows, None]
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            new = np.column_stack([rows[row], self.ids[at + column], score[row, column].astype(np.int64)])
            found = np.concatenate([found, new])
            found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
            first = np.searchsorted(found[:, 0], found[:, 0])
            place = np.arange(len(found)) - first
            found, place = found[place < top], place[place < top]
            full = found[place == top - 1]
            least[full[:, 0]] = full[:, 2]
        return found[:, 0], found[:, 1], found[:, 2]
