"""Hard negatives, against scores of all pairs. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinari.llm import hard_negatives as H


@pytest.mark.parametrize("most", [1, 300, 2 ** 40])
def test_scores_are_inner_products(most):
    r = np.random.default_rng(most)
    rows, anchors = r.integers(-most, most, (700, 13)), r.integers(-300, 300, (5, 11))
    planes = H.bit_planes(np.pad(rows, ((0, 0), (0, 3))))
    scores = H.inner_products(planes, H.subset_sums(anchors, planes.shape[1]))
    assert (scores == anchors @ rows[:, :11].T).all()


def brute_force(rows):
    vectors = [np.floor(256 * np.array(v, float)).astype(int) for _, v, _ in rows]
    out = []
    for i, (anchor, _, label) in enumerate(rows):
        if anchor % 5:
            continue
        scores = sorted((-int(vectors[i] @ v), r[0], r[2]) for v, r in zip(vectors, rows))
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:5]:
            near = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(anchor, positive, k, s[1], -p, -s[0]) for k, s in enumerate(near, 1)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "PART", 40)
    monkeypatch.setattr(H, "ANCHORS", 7)
    r = np.random.default_rng(3)
    # Coarse values give many ties.
    rows = [(i, (r.integers(0, 3, 6) / 4).tolist(), int(r.integers(0, 3))) for i in range(150)]
    odd = [(200, None, 1), (205, [0.5, None], 1), (210, [float("nan")] * 6, 1), (215, [1.0] * 6, None),
           (None, [1.0] * 6, 1), (220, [float("inf")] * 6, 2)]
    schema = "vec_id long, embedding array<float>, label int, rank string"
    table = spark.createDataFrame([(*x, "extra") for x in rows + odd], schema).repartition(3)
    found = H.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(x) for x in found.collect()) == brute_force(rows)
    assert H.mine_hard_negatives(table.where("false"), F.col("vec_id") % 5 == 0).collect() == []
    short = spark.createDataFrame([(0, [1.0, 1.0], 1, ""), (0, [1.0, 1.0], 1, ""), (1, [1.0], 1, ""),
                                   (2, [0.5], 2, ""), (3, [], 2, "")], schema)
    assert [tuple(x) for x in H.mine_hard_negatives(short, F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 2, 65536, 32768)]


def test_no_table_passes_through_the_driver(spark, capsys):
    rows = [(i, [i % 7 / 4, i % 3 / 4], i % 3) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = H.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(x) for x in found.collect()) == brute_force(rows)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
