from collections import Counter

import numpy as np

from opinari.llm import sharding
from tests.llm.rows import empty_documents, odd_documents


def test_matrix_keeps_both_margins_and_the_hypergeometric_mean():
    sizes, counts = [40, 40, 39, 39], [100, 0, 58]
    matrices = np.array([sharding.communication_matrix(counts, sizes, s) for s in range(2000)])
    assert (matrices.sum(axis=1) == sizes).all() and (matrices.sum(axis=2) == counts).all()
    assert abs(matrices[:, 0, 0].mean() - 100 * 40 / 158) < 0.3
    variance = 100 * 40 / 158 * 118 / 158 * 58 / 157
    assert abs(matrices[:, 0, 0].var() / variance - 1) < 0.15


def test_draws_take_counts_beyond_32_bits():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 10**10, 3 * 10**10, 10**6) for _ in range(50)]
    assert abs(np.mean(draws) - 250_000) < 500


def test_shuffle_is_complete_gapless_and_uniform(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(0, 24, 1, 3).write.parquet(path)
    first = Counter()
    for seed in range(60):
        rows = sharding.shuffle_into_shards(spark, path, 5, seed).collect()
        assert sorted(r.id for r in rows) == list(range(24))
        places = sorted((r.shard, r.slot) for r in rows)
        assert places == [(s, i) for s in range(5) for i in range(5 if s < 4 else 4)]
        first.update(r.id // 8 for r in rows if r.shard == 0)
    assert all(70 < first[f] < 130 for f in range(3))  # 100 expected from each file


def test_odd_rows_and_clashing_names(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    docs = odd_documents(spark)
    docs.write.parquet(path)
    out = sharding.shuffle_into_shards(spark, path, 4)
    assert out.columns == ["doc_id", "text", "lang", "score", "shard", "slot"]
    assert Counter(r.text for r in out.collect()) == Counter(r.text for r in docs.collect())
    empty_documents(spark).write.parquet(path + "0")
    assert sharding.shuffle_into_shards(spark, path + "0", 4).count() == 0
