"""Vector operators on small made-up vectors, against full comparisons."""

import numpy as np

from pricelens.llm.neighbours import nearest_vectors
from pricelens.llm.small_worlds import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<double>"


def made_up_vectors(count=300, size=3):
    """Random vectors with repeats, scaled copies and vectors that have no direction."""
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.normal(size=size).round(1)]) for i in range(count)]
    rows += [(count + 10 + i, [2 * x for x in rows[7][1]]) for i in range(30)]
    odd = [(count, None), (count + 1, [0.0] * size), (count + 2, [float("nan"), 1.0, 1.0]),
           (count + 3, [None, 1.0, 1.0]), (None, [1.0] * size)]
    return rows, odd


def test_links_and_groups_match_all_pairs(spark):
    rows, odd = made_up_vectors()
    ids, units = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    group = ids
    while True:
        new = np.where(linked, group[None], 10**9).min(1)
        if (new == group).all():
            break
        group = new
    wanted = {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(1), group, strict=True)}
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, VECTORS)).collect()
    assert len(found) == len(rows) + len(odd)
    for r in found:
        assert (r.n_links, r.component_id) == wanted.get(r.vec_id, (0, r.vec_id))
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_nearest_vectors_reach_the_wanted_recall(spark):
    rows, odd = made_up_vectors(600)
    base = spark.createDataFrame(rows + odd, VECTORS)
    found = nearest_vectors(base, base.where("vec_id % 20 = 0"), 5).collect()
    ids, values = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = total = 0
    for query in ids[(ids % 20 == 0)]:
        score = values @ values[ids == query][0]
        best = [int(ids[i]) for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        hits, total = hits + len({r.vec_id for r in mine}.intersection(best)), total + 5
    assert hits >= 0.9 * total
