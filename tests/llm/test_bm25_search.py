import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opinari.llm import bm25_search
from tests.llm.rows import empty_documents, odd_documents, prose
from tests.llm.test_decontaminate import split


def expected(docs, queries, k):
    docs = [(d.doc_id, Counter(split(d.text))) for d in docs if d.doc_id is not None]
    mean = sum(sum(c.values()) for _, c in docs) / len(docs)
    df = Counter(t for _, c in docs for t in c)
    out = {}
    for q, text in queries:
        scores = []
        for i, c in docs:
            shared = set(split(text)) & set(c)
            scores += [(-sum(math.log1p((len(docs) - df[t] + .5) / (df[t] + .5)) * c[t] * 2.2 / (
                c[t] + 1.2 * (.25 + .75 * sum(c.values()) / mean)) for t in shared), i)] if shared else []
        out[q] = sorted(scores)[:k]
    return out


@pytest.mark.parametrize("postings, terms", [(4_000_000, 1_000_000), (300, 20)])
def test_equals_scoring_every_document(spark, monkeypatch, postings, terms):
    monkeypatch.setattr(bm25_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(bm25_search, "QUERY_TERMS", terms)
    monkeypatch.setattr(bm25_search, "BLOCK", 8)
    docs = odd_documents(spark, [prose(i % 90, 5 + i % 50) for i in range(200)])
    queries = [(i, prose(i, 12)) for i in range(8)] + [(8, None), (9, "nowhere"), (10, "Wind")]
    found = bm25_search.search(docs, spark.createDataFrame(queries, "query_id long, text string"), 7)
    rows = {q: [] for q, _ in queries}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        rows[r.query_id].append((-r.score, r.doc_id))
    for q, want in expected(docs.collect(), queries, 7).items():
        assert [round(s, 7) for s, _ in rows[q]] == [round(s, 7) for s, _ in want]
        assert sum(a == b for (_, a), (_, b) in zip(rows[q], want)) >= len(want) - 2
    assert not rows[8] and not rows[9] and len(rows[10]) == 7


def test_scores_few_blocks_and_finds_copies_with_the_smallest_ids(monkeypatch):
    texts = [f"{prose(i, 60)} topic{i % 50} about{i % 50} name{i % 50}" for i in range(2000)]
    texts += [texts[7]] * 500
    batch = pa.RecordBatch.from_pydict({"text": texts})
    docs, terms, counts, lengths = bm25_search.term_counts(batch)
    ids = np.arange(len(texts))[::-1].copy()
    shard = bm25_search.Shard(ids, lengths, terms, docs, counts, lengths.mean(), 10)
    looked_at, sums = [], shard.sums
    monkeypatch.setattr(shard, "sums", lambda d, f: looked_at.append(len(d)) or sums(d, f))
    of = {t: np.log1p((len(texts) - n + .5) / (n + .5)) for t, n in zip(*np.unique(terms, return_counts=True))}
    queries = [(t, np.array([of[x] for x in t])) for t in (terms[docs == i] for i in range(40))]
    found = list(shard.search(queries, 10, np.zeros(len(queries))))
    assert sum(looked_at) < .2 * len(queries) * len(texts)
    assert found[7][0].tolist() == list(range(10))
    for i, (best, _) in enumerate(found):
        assert i == 7 or best[0] == len(texts) - 1 - i


def test_shards_are_searched_with_the_scores_of_earlier_ones(spark, monkeypatch):
    known = spark.sparkContext.accumulator(0)

    class Watched(bm25_search.Shard):
        def search(self, queries, k, least):
            known.add(int(least.min() > 0))
            return super().search(queries, k, least)

    monkeypatch.setattr(bm25_search, "Shard", Watched)
    docs = spark.createDataFrame([(i, f"common {prose(i, 20)}") for i in range(90)],
                                 "doc_id long, text string").repartition(30)
    found = bm25_search.search(docs, docs.where("doc_id < 5").withColumnRenamed("doc_id", "query_id"), 1)
    assert {(r.query_id, r.doc_id) for r in found.collect()} == {(i, i) for i in range(5)}
    assert known.value == 30 - spark.sparkContext.defaultParallelism


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "wind")], "query_id long, text string")
    assert bm25_search.search(empty_documents(spark), queries).count() == 0
    assert bm25_search.search(odd_documents(spark), queries.where("false")).count() == 0


def test_looks_up_a_term_once_for_all_queries(monkeypatch):
    docs, terms, counts, lengths = bm25_search.term_counts(
        pa.RecordBatch.from_pydict({"text": [prose(i, 60) for i in range(50)]}))
    shard = bm25_search.Shard(np.arange(50), lengths, terms, docs, counts, lengths.mean(), 10)
    looked_up, find = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *x: looked_up.append(np.size(v)) or find(a, v, *x))
    queries = [(terms[docs == i % 50], np.ones(np.sum(docs == i % 50))) for i in range(200)]
    assert all(len(ids) == 10 for ids, _ in shard.search(queries, 10, np.zeros(200)))
    assert sum(looked_up) == len(np.unique(terms))
