"""Hard negatives of small made-up vectors against a full comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import cover_tree
from pricelens.llm.cover_tree import CoverTree
from pricelens.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>, score string, asked string, shard string"


def plain_negatives(rows, step, positives, negatives):
    usable = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * x) for x in vector]
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % step:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v, strict=True)) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:positives]:
            fits = [i for i in order if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("large", [1, 1e6])
def test_hard_negatives_match_a_full_comparison(spark, monkeypatch, large):
    monkeypatch.setattr(cover_tree, "LEAF", 4)
    r = np.random.default_rng(4)
    rows = [(i, int(r.integers(4)), [float(x) for x in large * r.normal(size=4).round(1)]) for i in range(500)]
    # Made up: copies, a repeated id, a zero vector and rows that take no part.
    rows += [(600 + i, i % 3, rows[5][2]) for i in range(40)] + [(7, 1, [1.0] * 4), (700, 2, [0.0] * 4)]
    rows += [(701, None, [1.0] * 4), (702, 1, None), (703, 1, [None, 1.0, 1.0, 1.0]), (704, 1, [math.inf, 1.0, 1.0, 1.0]),
             (705, 1, [math.nan] * 4), (None, 1, [1.0] * 4), (706, 1, [])]
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], VECTORS)
    found = hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert set(map(tuple, found)) == plain_negatives(rows, 20, 5, 3)
    assert len(set(found)) == len(found) > 100


def test_tables_without_usable_rows_give_nothing(spark):
    for rows in ([], [(0, 1, [1.0], "", "", "")], [(0, None, None, "", "", "")]):
        assert hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") >= 0).count() == 0


def test_tree_skips_nodes_outside_the_window():
    r = np.random.default_rng(1)
    centres = r.normal(size=(20, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 1000, 0) + r.normal(size=(20_000, 8)))
    tree = CoverTree(vectors, np.arange(20_000), np.zeros(20_000, np.int64))
    looked_at = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                looked_at.append(key.stop - key.start)
            return super().__getitem__(key)

    tree.ids = tree.ids.view(Counted)
    query, other, score = tree.search(vectors[:1], np.array([0]), np.array([0]), True, np.array([-2**62]),
                                      np.array([2**62]), 5)
    products = vectors @ vectors[0]
    products[0] = -np.inf
    assert score.tolist() == np.sort(products)[::-1][:5].tolist()
    assert sum(looked_at) < 4000
