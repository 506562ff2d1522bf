"""Updating, validating and calibrating the classifier, on made-up texts."""

import math
import random
import zlib
from collections import defaultdict

import pytest

from opinari.operators import features as X
from opinari.operators import model as M
from opinari.operators import validation as V
from opinari.operators.annotators import annotator_reliability
from opinari.operators.counts import count_rows

from .bruteforce import BruteForceModel, clean

WORDS = "bueno malo rápido lento caro barato roto nuevo tienda pedido envío caja".split()


def corpus(seed, n, labels=("pos", "neg", "neu")):
    r = random.Random(seed)
    return [(" ".join(r.choice(WORDS) for _ in range(r.randint(0, 5))), r.choice(labels)) for _ in range(n)]


def parameters(spark, model):
    idf = {r.bucket: r.idf for r in X.idf_table(spark, model).collect()}
    return {(r.label, r.label_index, r.bucket): (r.log_prior, r.log_likelihood, idf[r.bucket])
            for r in X.nb_parameters(spark, model).collect()}


def test_an_update_equals_training_on_all_rows(spark, tmp_path):
    schema = "text string, label string"
    old, first, second = corpus(1, 60), corpus(2, 30), corpus(3, 20, ("pos", "new", "also"))
    table = {k: spark.createDataFrame(rows, schema) for k, rows in (
        ("old", old), ("first", first + [(None, "x"), ("a", None)]), ("second", second), ("all", old + first + second))}
    expected = parameters(spark, M.fit(table["all"]))
    for order in (("first", "second"), ("second", "first")):
        path = str(tmp_path / order[0])
        M.save_with_counts(count_rows(M.training_rows(table["old"])), path)
        for part in order:
            M.update(path, table[part])
        M.update(path, table["old"].where("false"))
        found = parameters(spark, M.load(path))
        assert found.keys() == expected.keys()
        assert all(x == pytest.approx(y, rel=1e-9) for k in found for x, y in zip(found[k], expected[k]))


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="no training row"):
        M.fit(spark.createDataFrame([("a", None)], "text string, label string"))


def test_each_row_is_predicted_by_the_other_folds(spark):
    rows = corpus(4, 80)
    found = sorted((r.text, r.label, r.sentiment, round(r.confidence, 9)) for r in V.cross_validated(
        spark.createDataFrame(rows, "text string, label string")).collect())
    fold = {t: zlib.crc32(clean(t).encode()) % 5 for t, _ in rows}
    expected = []
    for i in set(fold.values()):
        model = BruteForceModel([r for r in rows if fold[r[0]] != i])
        for text, label in rows:
            if fold[text] == i:
                sentiment, confidence, _ = model.predict(text)
                expected.append((text, label, sentiment, round(confidence, 9)))
    assert found == sorted(expected)


def test_settings_are_compared_and_ordered(spark):
    table = spark.createDataFrame(corpus(5, 60), "text string, label string")
    found = V.compare_settings(table, (64, 2048), (1.0, 5.0))
    assert len(found) == 4 and found == sorted(found, key=lambda r: (-r[2], r[0], r[1]))
    right = V.cross_validated(table).where("label = sentiment").count()
    assert (2048, 1.0, right, 60) in found


def test_calibration_is_the_best_curve_that_never_falls(spark):
    r = random.Random(6)
    points = [(r.randrange(12) / 12, r.random() < 0.5) for _ in range(90)]
    scored = spark.createDataFrame([("a" if ok else "b", "a", c) for c, ok in points],
                                   "label string, sentiment string, confidence double")
    found = {x.confidence: x.calibrated for x in V.with_calibrated(V.calibration_curve(scored), scored).collect()}
    levels = sorted({c for c, _ in points})
    right = {c: [ok for x, ok in points if x == c] for c in levels}
    # The best such curve is the largest mean from below over the smallest one from above.
    for i, c in enumerate(levels):
        def mean(a, b):
            hits = [ok for x in levels[a:b + 1] for ok in right[x]]
            return sum(hits) / len(hits)
        best = max(min(mean(a, b) for b in range(i, len(levels))) for a in range(i + 1))
        assert found[c] == pytest.approx(best)


def test_texts_to_label(spark):
    model = M.fit(spark.createDataFrame([("bueno", "pos"), ("malo", "neg")], "text string, label string"))
    log = spark.createDataFrame([("a", "Bueno malo!", 2), ("b", "bueno, malo", 1), ("c", "bueno", 1),
                                 ("d", "123", 1), ("e", None, 1), ("f", "bueno caja", 1)],
                                "prediction_id string, text string, scored_at long")
    known = spark.createDataFrame([("BUENO", "pos"), ("bueno caja", None)], "text string, label string")
    found = V.least_sure(model, log, known, 5).collect()
    assert [(r.position, r.text, r.n, r.margin) for r in found][0] == (1, "bueno, malo", 2, 0.0)
    assert [r.text for r in found] == ["bueno, malo", "bueno caja"]


def plain_reliability(votes, rounds):
    """The same estimate in plain Python, over (text, annotator, label) votes."""
    by_text = defaultdict(list)
    for text, who, label in votes:
        by_text[text].append((who, label))
    both = {t: v for t, v in by_text.items() if len({who for who, _ in v}) > 1}
    labels = {label for _, _, label in votes}
    p = {t: {k: sum(label == k for _, label in v) / len(v) for k in labels} for t, v in both.items()}
    for _ in range(rounds):
        q = {k: sum(x[k] for x in p.values()) / len(p) for k in labels}
        e, every = defaultdict(float), defaultdict(float)
        for t, v in both.items():
            for who, label in v:
                for k in labels:
                    e[who, k, label] += p[t][k]
                    every[who, k] += p[t][k]
        for t, v in both.items():
            raw = {k: q[k] * math.prod(e[who, k, x] / every[who, k] if every[who, k] else 0 for who, x in v)
                   for k in labels}
            p[t] = {k: x / sum(raw.values()) for k, x in raw.items()}
    right = defaultdict(list)
    for t, v in both.items():
        for who, label in v:
            right[who].append(p[t][label])
    return {who: sum(x) / len(x) for who, x in right.items()}, p


def test_annotators_are_weighed_as_in_plain_python(spark):
    r = random.Random(7)
    # Made-up votes: three annotators of known error rates, some texts with one vote only.
    votes = []
    for i in range(120):
        text, truth = f"{WORDS[i % 12]} {WORDS[i // 12]} uno", r.choice("xy")
        for who, wrong in (("good", 0.05), ("fair", 0.2), ("poor", 0.45))[:r.choice([1, 2, 3])]:
            votes.append((text, who, r.choice("xyz") if r.random() < wrong else truth))
    rows = [(i, *v) for i, v in enumerate(votes)]
    table = spark.createDataFrame(rows + rows[:9] + [(900, "uno", "good", None), (901, "!!", "good", "x"),
                                                     (902, None, "late", "x"), (903, "solo", "once", "z")],
                                  "sample_id long, text string, annotator string, label string")
    annotators, texts = annotator_reliability(table, 6)
    accuracy, p = plain_reliability(votes, 6)
    found = {x.annotator: x for x in annotators.collect()}
    assert set(found) == {"good", "fair", "poor", "once"}
    assert {k: found[k].accuracy for k in accuracy} == pytest.approx(accuracy, rel=1e-6)
    assert (found["once"].n_votes, found["once"].n_compared, found["once"].accuracy) == (1, 0, None)
    assert sum(x.n_votes for x in found.values()) == len(votes) + 1
    labels = {x.text: x for x in texts.collect()}
    assert len(labels) == len({v[0] for v in votes}) + 1 and labels["solo"].label == "z"
    assert all(labels[t].probability == pytest.approx(max(x.values()), rel=1e-6) for t, x in p.items())
