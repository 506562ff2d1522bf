import random
from collections import Counter

import pyarrow as pa

from opinari.llm import line_dedup
from tests.llm.rows import empty_documents, odd_documents, prose


def expected(docs):
    """Whole texts in id order: a run of three lines seen before is marked for removal, but for
    lines of the first such run."""
    seen, out = {}, []
    runs = []
    for doc in sorted({(d.doc_id is not None, d.doc_id or 0, d.text or "") for d in docs}):
        lines = [(i, x.strip()) for i, x in enumerate(doc[2].split("\n")) if x.strip()]
        for run in zip(lines, lines[1:], lines[2:]):
            runs.append((tuple(x for _, x in run), doc, [i for i, _ in run]))
            seen.setdefault(runs[-1][0], (doc, runs[-1][2]))
    gone = {}
    for key, doc, at in runs:
        first, lines = seen[key]
        gone.setdefault(doc, set()).update(set(at) - set(lines if first == doc else ()))
    for d in docs:
        marked = gone.get((d.doc_id is not None, d.doc_id or 0, d.text or ""), set())
        kept = None if d.text is None else "\n".join(
            x for i, x in enumerate(d.text.split("\n")) if i not in marked)
        out.append((d.doc_id, kept, len(marked)))
    return Counter(out)


def test_equals_brute_force(spark):
    r = random.Random(2)
    texts = ["\n".join(r.choice(["one", "two ", "three", "four", "", "five five"])
                       for _ in range(r.randrange(1, 12))) for _ in range(60)]
    texts += ["a\nb\nc\nown line\na\nb\nc\nd", "a\nb\nc"]
    docs = odd_documents(spark, texts)
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_removed"]
    assert Counter((x.doc_id, x.text, x.n_removed) for x in out.collect()) == expected(docs.collect())
    assert line_dedup.remove_repeated_lines(empty_documents(spark)).count() == 0


def test_a_first_occurrence_stays_whole(spark):
    texts = ["same\nsame\nsame\nsame", "x\ny\nz\nx\ny\nz\nown"]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(odd_documents(spark, texts)).collect()}
    assert out[100] == "same\nsame\nsame" and out[101] == "x\ny\nz\nown"


def test_removes_long_passages_whatever_their_lines_are(spark):
    passage, wrapped = prose(20, 50), prose(21, 70).split()
    folded = [" ".join(wrapped[:33]), " ".join(wrapped[33:])]
    texts = [f"{prose(30, 9)}\n{passage}\n{prose(31, 9)}", passage, f"start {passage} end",
             f"other {prose(20, 49)} end", " ".join(wrapped), "\n".join(["own", *folded]),
             "again " * 120, copied := f" {prose(22, 60)}\n\n{prose(23, 8)}\t", copied]
    out = {r.doc_id: (r.text, r.n_removed) for r in
           line_dedup.remove_repeated_lines(odd_documents(spark, texts)).collect()}
    assert out[100] == (texts[0], 0) and out[104] == (texts[4], 0)
    assert out[101] == ("", 1)
    assert out[102] == ("start end", 1)
    assert out[103] == (texts[3], 0)
    assert out[105] == ("own", 2)
    assert out[106] == (" ".join(["again"] * 50), 1)
    assert out[107] == (copied, 0) and out[108] == ("", 2)


def test_equals_all_runs_of_fifty_words(spark):
    r = random.Random(5)
    source = [prose(40 + i, 150).split() for i in range(4)]
    texts = []
    for i in range(50):
        words = []
        for _ in range(3):
            part, a = r.choice(source), r.randrange(100)
            words += [*part[a:a + r.randrange(40, 62)], f"own{i}"]
        texts.append(" ".join(words))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        gone = set()
        for a in range(len(words) - 49):
            run = tuple(words[a:a + 50])
            gone.update(range(a, a + 50) if run in seen else ())
            seen.add(run)
        expected[100 + i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    assert expected != {100 + i: t for i, t in enumerate(texts)}
    out = line_dedup.remove_repeated_lines(odd_documents(spark, texts)).collect()
    assert {x.doc_id: x.text for x in out if (x.doc_id or 0) >= 100} == expected


def test_long_runs_move_together():
    text = prose(24, 1000)
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text_hash": [3, 4], "text": [text, text]})
    h, ends, _ = line_dedup._words(batch)
    at, _ = line_dedup.anchors(h, ends)
    places = [at[at < 1000].tolist(), (at[at >= 1000] - 1000).tolist()]
    rows = line_dedup._passages(batch.append_column("places", pa.array(places, pa.list_(pa.int32()))))
    assert rows.num_rows < 2 * 1000 / 10
    starts = [(i, a + k) for i, a, runs in zip(*(rows.column(c).to_pylist() for c in ("id", "at", "runs")))
              for k in range(len(runs))]
    assert starts == [(i, a) for i in (1, 2) for a in range(951)]
