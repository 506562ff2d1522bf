"""Fingerprints of made-up texts."""

from collections import Counter

import numpy as np

from opinari.llm import fingerprints as P
from tests.llm.rows import empty_documents, odd_documents, prose


def test_equal_pairs_of_every_window():
    data = np.random.default_rng(1).integers(0, 5, 200).astype(np.uint8)
    expected = [sum(n * (n - 1) // 2 for n in Counter(data[i:i + P.WINDOW].tolist()).values())
                for i in range(len(data) - P.WINDOW + 1)]
    assert P.equal_pairs(data).tolist() == expected


def test_likeness_follows_the_shared_part(spark):
    text, other = prose(1, 900), prose(2, 900)
    texts = [text, text, text[:2 * len(text) // 3] + other[:len(text) // 3], other, text[7:]]
    docs = odd_documents(spark, texts)
    fingerprint, likeness = P.fingerprint_function(P.entropy_ranks(docs)), P.likeness_function()
    rows = docs.select("doc_id", fingerprint("text").alias("f")).collect()
    found = {r.doc_id: r.f for r in rows}
    assert found[1] == found[2] == "" and found[8]
    assert len({r.f for r in rows if r.doc_id == 4}) == 1 and found[100] == found[101]
    pairs = spark.createDataFrame([(k, found[100], found[k]) for k in (101, 102, 103, 104, 1)]
                                  + [(0, None, "")], "k long, a string, b string")
    near = {r.k: r.near for r in pairs.select("k", likeness("a", "b").alias("near")).collect()}
    assert near[101] == near[0] == 1 and near[1] == 0
    assert 0.5 < near[102] < 0.8 and near[103] < 0.25 and near[104] > 0.8


def test_no_texts(spark):
    docs = empty_documents(spark)
    assert docs.select(P.fingerprint_function(P.entropy_ranks(docs))("text")).collect() == []
