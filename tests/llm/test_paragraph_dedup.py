import numpy as np

from opinari.llm import jobs, paragraph_dedup
from tests.llm.rows import empty_documents, odd_documents, prose
from tests.llm.test_jaccard_join import expected, shingles


def test_band_keys_collide_with_the_planned_recall():
    r, found = np.random.default_rng(0), 0
    bands = paragraph_dedup.bands_for(80, 0.99)
    for _ in range(400):
        shared = r.integers(0, 1 << 60, 80).astype(np.uint64)
        own = r.integers(0, 1 << 60, 20).astype(np.uint64)
        sets = np.r_[shared, own[:10], shared, own[10:]]
        keys = paragraph_dedup.band_keys(sets, np.array([0, 90, 180]), bands)
        found += (keys[0] == keys[1]).any()
    assert found >= 388


def test_equals_brute_force(spark):
    passages = [prose(300 + i, 60) for i in range(6)]
    texts = []
    for i in range(60):
        near = passages[i % 6].split()
        near[i % 60] = "changed"
        texts.append("\n".join([prose(i, 30), " ".join(near), "short line", passages[i % 5]]))
    docs = odd_documents(spark, texts)
    out = paragraph_dedup.remove_repeated_paragraphs(docs, recall=0.999999)
    assert out.columns == [*docs.columns, "n_removed", "kept_in"]

    class Line:
        def __init__(self, doc_id, text):
            self.doc_id, self.text = doc_id, text

    rows = sorted({(d.doc_id is not None, d.doc_id or 0, d.text or "") for d in docs.collect()})
    lines = [(d, i, x) for d in rows for i, x in enumerate(d[2].split("\n")) if len(x.split()) >= 20]
    groups = expected([Line(i, x) for i, (_, _, x) in enumerate(lines)], 5, 80)
    first = {int(i): g for i, _, g in groups}
    gone, kept_in = {}, {}
    for i, (doc, at, _) in enumerate(lines):
        known, kept, _ = lines[first[i]][0]
        if lines[first[i]][0] != doc:
            gone.setdefault(doc, set()).add(at)
            kept_in.setdefault(doc, set()).update([kept] if known else [])
    assert gone
    for r in out.collect():
        doc = next(d for d in docs.collect() if d.doc_id == r.doc_id)
        key = (doc.doc_id is not None, doc.doc_id or 0, doc.text or "")
        text = doc.text and "\n".join(
            x for i, x in enumerate(doc.text.split("\n")) if i not in gone.get(key, ()))
        assert (r.text, r.n_removed) == (text, len(gone.get(key, ())))
        assert set(r.kept_in or ()) == kept_in.get(key, set())
    assert shingles("a b", 5) and paragraph_dedup.remove_repeated_paragraphs(
        empty_documents(spark)).count() == 0


def test_short_lines_count_together(spark):
    words = prose(7, 60).split()
    wrapped = "\n".join(" ".join(words[i:i + 6]) for i in range(0, 60, 6))
    texts = [f"{prose(8, 30)}\n{wrapped}\n{prose(9, 30)}", f"{wrapped}\n\nend\n{prose(10, 30)}", "end"]
    out = {r.doc_id: r.text for r in
           paragraph_dedup.remove_repeated_paragraphs(odd_documents(spark, texts)).collect()}
    assert out[100] == texts[0] and out[101] == prose(10, 30) and out[102] == "end"


def test_a_document_that_repeats_only_itself_stays(spark):
    texts = [f"{prose(11, 30)}\n{prose(12, 30)}\n{prose(11, 30)}", prose(12, 30), "\n".join([prose(13, 70)] * 3)]
    out = {r.doc_id: r.text for r in
           paragraph_dedup.remove_repeated_paragraphs(odd_documents(spark, texts)).collect()}
    assert out[100] == texts[0] and out[101] == "" and out[102] == texts[2]


def test_the_job_removes_passages_inside_other_paragraphs(spark, tmp_path):
    passage, twice = prose(14, 55), " ".join([prose(15, 60)] * 2)
    texts = [f"{prose(16, 90)} {passage} {prose(17, 90)}", f"{prose(18, 90)} {passage} {prose(19, 90)}", twice]
    docs = odd_documents(spark, texts).selectExpr("doc_id", "text", "lang", "length(text) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.deduplicated_paragraphs(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang", "n_chars", "n_removed", "kept_in"]
    out = {r.doc_id: r for r in found.collect()}
    assert out[100].text == texts[0] and out[102].text == twice
    assert (out[101].text, out[101].n_removed) == (f"{prose(18, 90)} {prose(19, 90)}", 1)
    assert out[101].n_chars == len(out[101].text)
