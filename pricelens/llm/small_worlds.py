"""Near-duplicate vectors through navigable small-world graphs, one per shard.

Vectors are dealt to shards, and each shard gets a hierarchical graph in which
a search walks from neighbour to neighbour towards a query (Malkov and
Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs", 2018). Every vector is searched in
every shard. The width of the search is audited: it doubles until a sample of
vectors finds every link that a full comparison finds. What the search
returns is compared exactly, and links are joined to components.

A graph only has a node for vectors that are not within the linked distance of
an earlier node; the others hang on that node. Large groups of near copies
then neither crowd the graph nor hide behind each other.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm import vectors
from pricelens.llm.common import settled
from pricelens.llm.components import connected_components, merge_links

#: Neighbours of a node in the upper layers; the lowest has twice as many.
NEIGHBOURS = 16
#: Width of the search for a new node's neighbours, and the width that audits start with.
BREADTH, NARROW = 64, 32
#: Vectors that are searched or inserted at once, open nodes that each visits at a time.
WAVE, STEPS = 512, 4
SAMPLE = 1_000


def _best(scores: np.ndarray, many: int) -> np.ndarray:
    """The places of the ``many`` largest scores of each row, largest first."""
    if many < scores.shape[1]:
        part = np.argpartition(-scores, many - 1, axis=1)[:, :many]
        return np.take_along_axis(part, np.argsort(-np.take_along_axis(scores, part, 1), axis=1), 1)
    return np.argsort(-scores, axis=1)


class SmallWorld:
    """A search graph over the rows of ``units`` (vectors of length 1) for links of cosine ``linked`` or more."""

    def __init__(self, units: np.ndarray, linked: float, seed: int = 11):
        self.units, self.linked = units, linked
        # What is linked to a vector hangs on a node within twice the linked angle.
        self.reach = 2 * linked * linked - 1 - 1e-6 if linked > 0.5**0.5 else -1.0
        self.points = units.astype(np.float32)
        level = (np.random.default_rng(seed).exponential(size=len(units)) / np.log(NEIGHBOURS)).astype(int)
        self.layers = [np.full((len(units), (1 + (i == 0)) * NEIGHBOURS), -1, np.int32)
                       for i in range(level.max(initial=0) + 1)]
        self.node = np.full(len(units), -1)
        order = np.argsort(-level, kind="stable")
        self.entry = order[:1]
        done = 0
        while done < len(order):
            # Early waves are small, so that each finds a graph that is large beside it.
            wave = order[done:done + min(WAVE, max(done, 1))]
            self._insert(wave, level[wave])
            done += len(wave)
        rows = np.argsort(self.node, kind="stable")
        self.hanging = (rows, np.searchsorted(self.node[rows], np.arange(len(units) + 1)))
        self.breadth = self._audited_breadth()

    def _insert(self, wave: np.ndarray, level: np.ndarray) -> None:
        near, score = self.search(self.points[wave], BREADTH) if self.node[self.entry[0]] >= 0 else \
            (np.full((len(wave), 1), -1), np.full((len(wave), 1), -2.0, np.float32))
        within = self.points[wave] @ self.points[wave].T
        self.node[wave] = np.where(score[:, 0] >= self.linked, near[:, 0], -1)
        for i, row in enumerate(wave):
            if self.node[row] < 0:
                free = wave[(within[i] >= self.linked) & (self.node[wave] < 0)]
                self.node[free] = row
                self.node[row] = row
        new = self.node[wave] == wave
        wave, level, within, near, score = wave[new], level[new], within[np.ix_(new, new)], near[new], score[new]
        np.fill_diagonal(within, -2)
        for depth, table in enumerate(self.layers):
            member = np.flatnonzero(level >= depth)
            if not len(member):
                break
            rows = wave[member]
            near, score = self.search(self.points[rows], BREADTH, depth) if depth else (near, score)
            found = np.concatenate([near, np.tile(rows, (len(rows), 1))], 1)
            rank = np.concatenate([score, within[np.ix_(member, member)]], 1)
            best = _best(rank, BREADTH)
            found, rank = np.take_along_axis(found, best, 1), np.take_along_axis(rank, best, 1)
            self._link(table, rows, self._spread(np.where(rank > -2, found, -1), rank, NEIGHBOURS))

    def _spread(self, found: np.ndarray, rank: np.ndarray, many: int) -> np.ndarray:
        """Choose neighbours in different directions: none closer to a chosen one than to the node, if others are left."""
        points = self.points[found]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            apart = np.where(chosen, between[:, i], -2).max(1) < rank[:, i]
            chosen[:, i] = apart & (found[:, i] >= 0) & (chosen.sum(1) < many)
        best = _best(np.where(found >= 0, rank + 4 * chosen, -9), many)
        return np.take_along_axis(found, best, 1)

    def _link(self, table: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
        """Enter the neighbours of new nodes, and the new nodes with their neighbours, which keep the nearest."""
        table[nodes, :near.shape[1]] = near
        to, new = near.ravel(), np.repeat(nodes, near.shape[1])
        to, new = to[to >= 0], new[to >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.points[to], self.points[new]), to))
        to, new = to[order], new[order]
        rows, first, size = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, size)
        added = np.full((len(rows), NEIGHBOURS), -1)
        kept = place < NEIGHBOURS
        added[np.repeat(np.arange(len(rows)), size)[kept], place[kept]] = new[kept]
        for at in range(0, len(rows), 2 * WAVE):
            part = rows[at:at + 2 * WAVE]
            old = table[part]
            more = added[at:at + 2 * WAVE]
            found = np.concatenate([old, np.where((more[:, :, None] == old[:, None]).any(2), -1, more)], 1)
            rank = np.where(found >= 0, np.einsum("ijk,ik->ij", self.points[found], self.points[part]), -2)
            best = _best(rank, found.shape[1])
            table[part] = self._spread(np.take_along_axis(found, best, 1), np.take_along_axis(rank, best, 1),
                                       table.shape[1])

    def search(self, queries: np.ndarray, breadth: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes that a search of this width meets, and their cosines, nearest first (-1 fills up)."""
        near = np.tile(self.entry, (len(queries), 1))
        for depth in range(len(self.layers) - 1, lowest, -1):
            near = self._walk(queries, near, depth, STEPS)[0]
        return self._walk(queries, near, lowest, breadth)

    def _walk(self, queries: np.ndarray, start: np.ndarray, depth: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        table, size = self.layers[depth], len(queries)
        seen = np.zeros((size, len(self.units) + 1), bool)
        seen[:, -1] = True
        near = np.full((size, breadth), -1)
        near[:, :start.shape[1]] = start[:, :breadth]
        score = np.where(near >= 0, np.einsum("ijk,ik->ij", self.points[near], queries), np.float32(-2))
        seen[np.arange(size)[:, None], near] = True
        open_ = near >= 0
        rows = np.arange(size)
        while len(rows):
            waiting = np.where(open_[rows], score[rows], -2)
            visit = _best(waiting, min(STEPS, breadth))
            real = np.take_along_axis(waiting, visit, 1) > -2
            rows, visit, real = rows[real[:, 0]], visit[real[:, 0]], real[real[:, 0]]
            if not len(rows):
                break
            open_[rows[:, None], visit] = False
            found = np.where(real[:, :, None], table[near[rows[:, None], visit]], -1).reshape(len(rows), -1)
            found.sort(axis=1)
            fresh = ~seen[rows[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            line, column = np.nonzero(fresh)
            node = found[line, column]
            seen[rows[line], node] = True
            rank = np.full(found.shape, -2, np.float32)
            rank[line, column] = np.einsum("ij,ij->i", self.points[node], queries[rows[line]])
            all_ranks = np.concatenate([score[rows], rank], 1)
            best = _best(all_ranks, breadth)
            score[rows] = np.take_along_axis(all_ranks, best, 1)
            near[rows] = np.take_along_axis(np.concatenate([near[rows], np.where(fresh, found, -1)], 1), best, 1)
            open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], 1), best, 1)
        return near, score

    def links(self, queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, row)`` of the linked pairs that searches of at least this width find."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        rows, starts = self.hanging
        waiting = np.arange(len(queries))
        while len(waiting):
            again = []
            for at in range(0, len(waiting), WAVE):
                part = waiting[at:at + WAVE]
                near, score = self.search(queries[part].astype(np.float32), min(breadth, len(self.units)))
                # A search that found nothing but nodes within reach may have missed some.
                full = (score[:, -1] >= self.reach) & (near.shape[1] < len(self.units))
                again.append(part[full])
                line, column = np.nonzero((score >= self.reach) & ~full[:, None])
                node = near[line, column]
                size = starts[node + 1] - starts[node]
                for a, b in _cuts(size):
                    many = size[a:b]
                    place = np.arange(many.sum()) + np.repeat(starts[node[a:b]] - np.cumsum(many) + many, many)
                    query, row = np.repeat(part[line[a:b]], many), rows[place]
                    close = np.einsum("ij,ij->i", queries[query], self.units[row]) >= self.linked
                    found.append((query[close], row[close]))
            waiting, breadth = np.concatenate(again), 2 * breadth
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _audited_breadth(self) -> int:
        sample = np.linspace(0, len(self.units) - 1, min(SAMPLE, len(self.units))).astype(int)
        true = sum(np.count_nonzero(self.units[sample[i:i + WAVE]] @ self.units.T >= self.linked + 1e-12)
                   for i in range(0, len(sample), WAVE))
        breadth = NARROW
        while breadth < len(self.units) and len(self.links(self.units[sample], breadth)[0]) < true:
            breadth *= 2
        return breadth


def _cuts(size: np.ndarray, most: int = 200_000) -> list[tuple[int, int]]:
    """Cut a list of group sizes into stretches of about ``most`` members."""
    edges = np.flatnonzero(np.diff(np.cumsum(size) // most)) + 1 if len(size) else []
    edges = [0, *edges, len(size)]
    return [(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a]


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``rows(vec_id, embedding)``.

    Vectors of one length are linked if their cosine, in double precision, is at
    least ``min_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    vector with that id. Null and zero vectors and those with a null or non-finite
    component have no links. Rows that repeat an id count as one vector (the
    smallest) and get equal results; a row without an id has no links and no component.
    """
    ids = F.col("vec_id").cast("long")
    usable = rows.where(ids.isNotNull() & vectors.usable()).groupBy(ids.alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    base = settled(usable, "vectors")
    # Equal vectors are searched once.
    classes = settled(base.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                      "vector-classes")
    total = classes.count()
    shards = vectors.pieces(total, vectors.SHARD_ROWS, vectors.SHARDS)

    def build(table: pa.Table) -> tuple[SmallWorld, np.ndarray, np.ndarray]:
        units = vectors.matrix(table["embedding"])
        units /= np.linalg.norm(units, axis=1)[:, None]
        return SmallWorld(units, min_cosine), table["vec_id"].to_numpy(), table["copies"].to_numpy()

    def search(shard: tuple[SmallWorld, np.ndarray, np.ndarray], asked: pa.RecordBatch) -> pa.RecordBatch:
        graph, row_ids, copies = shard
        units, query_ids = vectors.matrix(pa.chunked_array([asked["embedding"]])), asked["vec_id"].to_numpy()
        units /= np.linalg.norm(units, axis=1)[:, None]
        # One link from each member to the smallest of its set stands for all pairs, which are never held together.
        members, place = np.unique(np.concatenate([query_ids, row_ids]), return_inverse=True)
        root, linked = np.arange(len(members)), np.zeros(len(query_ids), np.int64)
        for at in range(0, len(units), WAVE):
            query, row = graph.links(units[at:at + WAVE], graph.breadth)
            query += at
            other = query_ids[query] != row_ids[row]
            query, row = query[other], row[other]
            linked += np.bincount(query, copies[row], len(query_ids)).astype(np.int64)
            root = merge_links(root, place[query], place[len(query_ids) + row])
        joined, counted = root != np.arange(len(members)), linked > 0
        return pa.record_batch([np.concatenate([members[joined], query_ids[counted]]),
                                np.concatenate([members[root[joined]], query_ids[counted]]),
                                np.concatenate([np.zeros(joined.sum(), np.int64), linked[counted]])], ["a", "b", "n"])

    found = settled(vectors.searched_by_shard(classes, classes.drop("copies"), shards, build, search,
                                              "a long, b long, n long"), "vector-links")
    counts = found.where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("n = 0").select("a", "b"))
    named = classes.join(counts, classes["vec_id"] == counts["a"], "left").join(
        groups, classes["vec_id"] == groups["node"], "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    known = base.join(named, "embedding").select(F.col("vec_id").alias("id"), "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(ids.alias("vec_id")).join(known, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
