"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

The rows are dealt into shards, each with a cover tree. The anchors search all
trees for their positives first; each positive's score then sets the window in
which its negatives are searched. Both searches are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm import vectors
from pricelens.llm.common import settled
from pricelens.llm.cover_tree import CoverTree

#: Queries that are compared with a tree at a time.
BATCH = 2048
#: Beyond this squared length inner products may not fit 64 bits.
LONGEST = 2.0**62
LEAST = -(2**62)


def _whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, embedding)`` with components ``floor(scale * x)``, one row an id."""
    parts = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    squares = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), parts.alias("numbers"))
    return rows.where(squares < LONGEST).groupBy("vec_id").agg(F.min(F.struct("label", "numbers")).alias("row")).select(
        "vec_id", "row.label", F.col("row.numbers").alias("embedding"))


def _tree(rows: pa.Table) -> CoverTree:
    return CoverTree(vectors.matrix(rows["embedding"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy())


def _searched(rows: DataFrame, queries: DataFrame, shards: int, top: int, window: tuple[int, int] | None) -> DataFrame:
    """``(anchor_id, positive_id, positive_score, vec_id, score)``: each shard's best rows for each query.

    Without a window these are rows of the anchor's label; else rows of other
    labels with scores between these percentages of ``positive_score``.
    """
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def search(tree: CoverTree, asked: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for at in range(0, asked.num_rows, BATCH):
            part = pa.Table.from_batches([asked.slice(at, BATCH)])
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            positive, score = part["positive_id"].to_numpy(), part["positive_score"].to_numpy()
            low, high = np.full(len(ids), LEAST), np.full(len(ids), -LEAST)
            if window:
                # The whole numbers within the window: score * percent / 100 rounded inwards.
                whole, rest = np.divmod(score, 100)
                low, high = whole * window[0] - -rest * window[0] // 100, whole * window[1] + rest * window[1] // 100
            query, other, found_score = tree.search(vectors.matrix(part["embedding"]), ids, labels, window is None, low,
                                                    high, top)
            found.append(pa.record_batch([ids[query], positive[query], score[query], other, found_score], names))
        return pa.Table.from_batches(found).combine_chunks().to_batches()[0] if len(found) > 1 else found[0]

    found = vectors.searched_by_shard(rows, queries, shards, _tree, search, ", ".join(f"{n} long" for n in names))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for ``rows(vec_id, label, embedding)``.

    Vectors have one length. Their components become ``floor(scale * x)``, and
    scores are inner products of these whole numbers. An anchor's positives are the
    ``positives`` best other rows of its label. For each, the ``negatives`` best
    rows of other labels are returned whose score lies between the two percentages
    of the positive's. Ties go to the smaller id.

    Rows with a null id, label, vector or component, with a component that isn't
    finite, with an empty vector, or so long that scores may pass 64 bits take no
    part. Rows that repeat an id count once, as the smallest. Zero vectors take
    part. An anchor without positives, or a positive without negatives, gives no rows.
    """
    rows = settled(_whole_numbers(rows, scale), "whole-number-vectors")
    shards = vectors.pieces(rows.count(), vectors.SHARD_ROWS, vectors.SHARDS)
    nothing = F.lit(0).cast("long")
    anchors = rows.where(is_anchor)
    best = settled(_searched(rows, anchors.select("*", nothing.alias("positive_id"), nothing.alias("positive_score")),
                             shards, positives, None).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    found = _searched(rows, anchors.join(best, "vec_id"), shards, negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
