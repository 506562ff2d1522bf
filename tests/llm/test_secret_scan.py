import random
import re

from opinari.llm import secret_scan
from tests.llm.rows import empty_documents, odd_documents

# All credentials here are made up for the tests.
PARTS = ["password", "Passwd", "api_key", "TOKEN", "secret", "=", ": ", '"', "'", " ", "\n", "é",
         "AKIA", "AKIAABCDEFGHIJ0123", "0123456789abcdef", "abcd", "ghp_" + "a1B2" * 9, ",", "-",
         "deadbeefdead", "xYz/+_.=", "-----BEGIN RSA PRIVATE KEY-----", "日本"]


def expected(text):
    """The three base kinds, written out on whole texts."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", text or "", re.I | re.A):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, "assign", m.end()))
    for order, kind, rule, least in ((1, "access", "AKIA[A-Z0-9]+", 18), (2, "hex", "[0-9a-f]+", 16)):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(rule, text or "")
                  if len(m[0]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_the_regular_expressions_on_whole_texts(spark):
    r = random.Random(5)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randrange(1, 40))) for _ in range(1500)]
    texts += ["q" * 9000 + "=password=abcdefghijklmnop", "password: token: abcdefghijklmnop"]
    docs = odd_documents(spark, texts)
    rows = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    kinds = set()
    for d in docs.collect():
        spans = [tuple(s) for s in rows[d.doc_id].secrets]
        kinds.update(s[0] for s in spans)
        assert [s for s in spans if s[0] in ("assign", "access", "hex")] == expected(d.text)
    assert kinds == set(secret_scan.RULES)


def test_empty_table(spark):
    assert secret_scan.find_secrets(empty_documents(spark)).collect() == []
