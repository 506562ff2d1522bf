import random
import re

import numpy as np

from opinari.llm import decontaminate
from tests.llm.rows import empty_documents, odd_documents, prose


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    doc, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(doc)):
            if tuple(doc[i:i + size]) in runs and i + size <= len(doc):
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(doc), len(hit), sorted(found)


def test_suffix_array_sorts_suffixes():
    r = np.random.default_rng(3)
    for values in (r.integers(0, 3, 300), np.zeros(50, int), np.arange(9), np.tile([0, 1, 2], 40)):
        for depth in (1, 5, 1000):
            order = decontaminate.suffix_array(values, depth).tolist()
            runs = [values[i:i + depth].tolist() for i in order]
            assert sorted(order) == list(range(len(values))) and runs == sorted(runs)


def test_matches_equal_brute_force(spark):
    r = random.Random(4)
    items = [(i, prose(900 + i, r.randrange(0, 60))) for i in range(30)]
    items += [(30, "wind"), (31, None), (32, "!!"), (3, prose(77, 20)), (None, "green tall")]
    texts = []
    for i in range(60):
        passage = (items[r.randrange(30)][1] or "").split()
        a = r.randrange(0, 20)
        texts.append(f"{prose(i, r.randrange(40))}. {', '.join(passage[a:a + 30]).upper()} x")
    texts += [items[5][1], items[5][1] * 3]
    docs = odd_documents(spark, texts)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for window in (4, 13):
        rows = decontaminate.with_contamination(
            decontaminate.find_benchmark_text(docs, bench, window)).collect()
        texts_by_id = {d.doc_id: d.text for d in docs.collect()}
        known = [i for i in items if i[0] is not None]
        assert len(rows) == len(texts) + 9
        for row in rows:
            want = expected(texts_by_id[row.doc_id], known, window)
            assert (row.n_words, row.n_hit, row["items"]) == want
            if row.longest:
                doc, m = split(texts_by_id[row.doc_id]), row.longest
                part = " " + " ".join(doc[m.start:m.start + m.length]) + " "
                assert any(part in f" {' '.join(split(t))} " for n, t in known if str(n) == m.item)


def test_empty_tables(spark):
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.find_benchmark_text(empty_documents(spark), bench).count() == 0
    none = decontaminate.find_benchmark_text(odd_documents(spark), bench.where("false")).collect()
    assert len(none) == 9 and not any(r["items"] or r.hits for r in none)
