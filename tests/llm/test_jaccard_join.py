import random
import re

import pytest

from opinari.llm import jaccard_join
from opinari.llm.components import connected_components
from tests.llm.rows import empty_documents, odd_documents, prose


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def expected(docs, n, percent):
    """All pairs compared, then joined."""
    sets = [shingles(d.text, n) for d in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for d, g in zip(docs, group):
        ids.setdefault(g, []).extend([d.doc_id] if d.doc_id is not None else [])
    return sorted((str(d.doc_id), len(s), min(ids[g], default=None))
                  for d, s, g in zip(docs, sets, group))


def changed(text, r, times):
    w = text.split()
    for _ in range(times):
        w[r.randrange(len(w))] = f"new{r.randrange(9)}"
    return " ".join(w)


@pytest.mark.parametrize("n, percent, block", [(3, 90, 1000), (5, 80, 1000), (3, 90, 7)])
def test_equals_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    r = random.Random(n)
    texts = [changed(prose(i % 6, 20 + 25 * (i % 6)), r, r.randrange(1, 4)) for i in range(110)]
    texts += [prose(50 + i, 4) for i in range(12)] + ["Stone", "stone ", "stone house"]
    docs = odd_documents(spark, texts)
    out = jaccard_join.near_duplicates(docs, n, percent).collect()
    assert sorted((str(x.doc_id), x.n_shingles, x.component_id) for x in out) == expected(
        docs.collect(), n, percent)


def test_long_texts_that_share_little_are_not_compared_word_for_word(spark, monkeypatch):
    compared, verified = [], jaccard_join._verified

    def counted(pairs, *rest):
        compared.extend(pairs.collect())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    texts = [f"{prose(900 + i, 3000)} a line that all of them have" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    out = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert out == {**{i: i for i in range(6)}, 6: 0}
    assert len(compared) == 1


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(empty_documents(spark)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    random.Random(1).shuffle(links)
    out = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"))
    assert {r.node: r.component for r in out.collect()} == {
        **{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}
