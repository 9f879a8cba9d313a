"""Nearest vectors by inner product with multiprobe hashing.

Each table hashes a vector to a bucket with random projections cut into
intervals (p-stable hashing; Datar et al., 2004). A query visits its own
bucket and then neighbouring ones in the order in which they are likely to
hold near vectors, judged by how close the query lies to each interval's
border (Lv et al., "Multi-Probe LSH", 2007). Candidates of all tables are
merged and ranked by their exact inner product. How many buckets are visited
is found per shard: it grows until a sample of queries misses almost none
of what a full comparison finds.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm import vectors
from pricelens.llm.common import settled

TABLES = 6
PROJECTIONS = 6
#: Interval length, as a multiple of the vectors' scale.
WIDTH = 1.5
#: Share of the nearest vectors that the sampled queries have to find, and the sample's size.
RECALL = 0.95
SAMPLE = 100
#: Queries compared at once.
BATCH = 128


class ProbeIndex:
    """Hash tables over the rows of ``base``.

    A further component makes all rows equally long, so the row with the largest
    inner product is the one at the smallest distance.
    """

    def __init__(self, base: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        squares = np.einsum("ij,ij->i", base, base)
        self.base, self.scale = base, np.sqrt(squares.max())
        level = np.column_stack([base, np.sqrt(np.maximum(squares.max() - squares, 0))]) / self.scale
        self.lines = random.normal(size=(TABLES, level.shape[1], PROJECTIONS))
        self.shift = random.uniform(0, WIDTH, size=(TABLES, PROJECTIONS))
        self.moves = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
        self.tables = []
        for lines, shift in zip(self.lines, self.shift, strict=True):
            codes = self._code(np.floor((level @ lines + shift) / WIDTH).astype(np.int64))
            rows = np.argsort(codes, kind="stable")
            self.tables.append((codes[rows], rows))

    @staticmethod
    def _code(cells: np.ndarray) -> np.ndarray:
        return (cells + 512) @ (1024 ** np.arange(PROJECTIONS))

    def candidates(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """Which rows (columns of the result) lie in the ``probes`` likeliest buckets of any table."""
        found = np.zeros((len(queries), len(self.base)), bool)
        size = np.maximum(np.sqrt(np.einsum("ij,ij->i", queries, queries)), 1e-300)
        level = np.column_stack([queries / size[:, None], np.zeros(len(queries))])
        for (codes, rows), lines, shift in zip(self.tables, self.lines, self.shift, strict=True):
            at = (level @ lines + shift) / WIDTH
            cell = np.floor(at).astype(np.int64)
            # The squared way from the query to each interval; none to its own.
            step = np.arange(-1, 2)
            way = np.maximum(np.maximum(step - (at - cell)[..., None], (at - cell)[..., None] - step - 1), 0) ** 2
            cost = sum(way[:, i, self.moves[:, i] + 1] for i in range(PROJECTIONS))
            best = np.argpartition(cost, probes - 1, axis=1)[:, :probes] if probes < len(self.moves) else \
                np.tile(np.arange(len(self.moves)), (len(queries), 1))
            wanted = self._code(cell)[:, None] + self.moves[best] @ (1024 ** np.arange(PROJECTIONS))
            low, high = np.searchsorted(codes, wanted), np.searchsorted(codes, wanted, "right")
            many = (high - low).ravel()
            places = np.arange(many.sum()) + np.repeat(low.ravel() - np.cumsum(many) + many, many)
            found[np.repeat(np.arange(len(queries)), (high - low).sum(1)), rows[places]] = True
        return found

    def nearest(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, top: int,
                probes: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``top`` candidates of each query but itself: query row, base row, inner product.

        Without ``probes`` every row is a candidate.
        """
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(queries), BATCH):
            part = queries[at:at + BATCH]
            found = np.ones((len(part), len(ids)), bool) if probes is None else self.candidates(part, probes)
            found &= query_ids[at:at + BATCH, None] != ids[None]
            for place, query in enumerate(part):
                rows = np.flatnonzero(found[place])
                score = self.base[rows] @ query
                if len(rows) > top:
                    # Scores that rounding may have put behind are looked at again.
                    least = np.partition(score, -top)[-top] - 1e-12 * self.scale * np.abs(query).sum()
                    rows = rows[score >= least]
                # Summed row by row, so that equal vectors get equal scores.
                score = np.einsum("ij,j->i", self.base[rows], query)
                order = np.lexsort((ids[rows], -score))[:top]
                out.append((np.full(len(order), at + place), rows[order], score[order]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def enough_probes(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, top: int) -> int | None:
        """The number of buckets with which a sample of queries reaches ``RECALL``; None if only all rows do."""
        rows = np.linspace(0, len(queries) - 1, min(SAMPLE, len(queries))).astype(int)
        sample, sample_ids = queries[rows], query_ids[rows]
        query, row, _ = self.nearest(sample, sample_ids, ids, top, None)
        true = set(zip(query.tolist(), row.tolist(), strict=True))
        probes = 16
        while probes <= len(self.moves):
            query, row, _ = self.nearest(sample, sample_ids, ids, top, probes)
            if len(true.intersection(zip(query.tolist(), row.tolist(), strict=True))) >= RECALL * len(true):
                return probes
            probes += probes // 2
        return None


def nearest_vectors(base: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` rows of ``base`` with the largest inner product.

    Both take ``(vec_id, embedding)`` with vectors of one length; a query is not
    compared with rows of its own id. The score is the inner product in double
    precision, and ties go to the smaller id. Null and zero vectors, those with a
    null or non-finite component, and rows without an id take no part. Repeated
    rows of an id count once, as the smallest. If there are fewer candidates, all are returned.
    """
    base, queries = (df.where(F.col("vec_id").isNotNull() & vectors.usable()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))
        for df in (base, queries))
    base, queries = settled(base, "vectors"), settled(queries, "vector-queries")
    shards = vectors.pieces(base.count(), vectors.SHARD_ROWS, vectors.SHARDS)

    def build(rows: pa.Table) -> tuple[ProbeIndex, np.ndarray, dict]:
        return ProbeIndex(vectors.matrix(rows["embedding"])), rows["vec_id"].to_numpy(), {}

    def search(shard: tuple[ProbeIndex, np.ndarray, dict], asked: pa.RecordBatch) -> pa.RecordBatch:
        index, ids, known = shard
        wanted, query_ids = vectors.matrix(pa.chunked_array([asked["embedding"]])), asked["vec_id"].to_numpy()
        if not known:
            # The first queries that meet a shard set the number of buckets for all.
            known["probes"] = index.enough_probes(wanted, query_ids, ids, top)
        query, row, score = index.nearest(wanted, query_ids, ids, top, known["probes"])
        return pa.record_batch([query_ids[query], ids[row], score], ["query_id", "vec_id", "score"])

    found = vectors.searched_by_shard(base, queries, shards, build, search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
