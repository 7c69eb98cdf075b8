"""Hard negatives against a comparison of every anchor with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives


def _brute(rows, anchors, k=5):
    one = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and None not in v and len(v) == 6:
            one[i] = min(one.get(i, (label, v)), (label, v))
    out = set()
    for a in anchors:
        if a not in one:
            continue
        score = {i: int(np.dot(one[a][1], v)) for i, (_, v) in one.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if one[i][0] == one[a][0]][:k]:
            hard = [n for n in ranked if one[n][0] != one[a][0]
                    and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            out |= {(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(hard[:k])}
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_mining_equals_brute_force(spark, clustered):
    """Small whole numbers give many ties; a third of the vectors are equal."""
    rnd = np.random.default_rng(8)
    centres = rnd.integers(-9, 10, (4, 6))
    rows = []
    for i in range(400):
        v = rnd.integers(-3, 4, 6) + (centres[i % 4] if clustered else 0)
        rows.append((i, int(rnd.integers(0, 3)), (centres[0] if i % 3 == 0 else v).tolist()))
    rows += [(5, 2, [1] * 6), (7, 0, rows[7][2]), (400, None, [1] * 6), (401, 1, None), (402, 1, [1, None, 1, 1, 1, 1]),
             (403, 1, [1, 2]), (None, 1, [1] * 6), (404, 2, [0] * 6), (405, 9, [9] * 6)]
    data = spark.createDataFrame(rows, "vec_id long, label int, vector array<int>").withColumn("id", F.lit(1))
    anchors = data.filter("vec_id % 10 = 0 OR vec_id >= 400 OR vec_id = 5")
    got = hard_negatives.mine(data, anchors, block_rows=150, anchor_rows=20)
    assert {tuple(r) for r in got.collect()} == _brute(rows, [r.vec_id for r in anchors.collect()])


def test_tree_covers_its_vectors():
    x = np.random.default_rng(2).normal(size=(500, 3)).round(1)
    order, tree = hard_negatives.cover_tree(x)
    assert sorted(order) == list(range(500)) and len(tree) > 20
    norms = (x ** 2).sum(1)
    placed = np.column_stack([x, np.sqrt(norms.max() - norms)])[order]
    for first, end, centre, radius, child, last in tree:
        members = placed[int(first):int(end)]
        assert np.linalg.norm(members - placed[int(centre)], axis=1).max() <= radius + 1e-12
        if child:
            assert tree[int(child):int(last), 3].max() <= radius / hard_negatives.SHRINK


def test_no_vectors(spark):
    data = spark.createDataFrame([], "vec_id long, label int, vector array<int>")
    assert hard_negatives.mine(data, data).count() == 0
