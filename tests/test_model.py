import math
import os

import pytest
from pyspark.sql import functions as F

from opinari.operators import features as X
from opinari.operators import model as M

from .bruteforce import BruteForceModel, bucket, terms

TINY = [("muy bueno bueno", "positivo"), ("servicio bueno", "positivo"),
        ("servicio malo", "negativo"), ("pedido enviado", "neutral")]


@pytest.fixture(scope="module")
def tiny(spark):
    return M.fit(spark.createDataFrame(TINY, "text string, label string"))


def test_tiny_class_table(spark, tiny):
    rows = M.class_table(spark, tiny).orderBy("label_index").collect()
    assert [(r.label, r.label_index, r.n_rows) for r in rows] == \
        [("positivo", 0, 2), ("negativo", 1, 1), ("neutral", 2, 1)]
    assert [round(math.exp(r.log_prior), 6) for r in rows] == \
        [round(3 / 7, 6), round(2 / 7, 6), round(2 / 7, 6)]


def test_tiny_idf(spark, tiny):
    idf = {r.bucket: r.idf for r in X.idf_table(spark, tiny).collect()}
    expected = {1934: 0.510826, 1959: 0.510826, 251: 0.916291, 2037: 0.916291,
                854: 0.916291, 1758: 1.609438}
    assert {b: round(idf[b], 6) for b in expected} == expected


@pytest.mark.parametrize("text,sentiment,conf", [
    ("bueno", "positivo", 0.546583),
    ("no bueno", "positivo", 0.546583),
    ("malo malo", "negativo", 0.568585),
    ("pedido enviado", "neutral", 0.568460),
    ("", "positivo", 0.428571),
    (None, "positivo", 0.428571),
    ("desconocido", "positivo", 0.428492),
])
def test_tiny_scores(spark, tiny, text, sentiment, conf):
    df = spark.createDataFrame([(text,)], "text string")
    r = M.score(tiny, df).first()
    assert (r.sentiment, round(r.confidence, 6)) == (sentiment, conf)


# A made-up corpus with odd rows: nulls, an empty label, labels differing by case
# or spaces, repeats, letter-free text, URLs and accents.
ODD_CORPUS = [
    ("Excelente servicio, muy rápido", "positivo"),
    ("Excelente servicio, muy rápido", "positivo"),
    ("pésimo, llegó roto http://x.test/a", "negativo"),
    ("no me gustó nada", "negativo"),
    ("el pedido llegó el lunes", "neutral"),
    ("EL PEDIDO LLEGÓ", " neutral"),
    ("increíble calidad 😀", "Positivo"),
    ("123 !!", "neutral"),
    (None, "positivo"),
    ("sin etiqueta", None),
    ("texto con etiqueta vacía", ""),
    ("señor, qué desastre", "negativo"),
    ("garçon straße", "mixto"),
]

PROBES = [None, "", "excelente", "pedido roto", "nada", "desconocido término",
          "Excelente servicio, muy rápido", "qué desastre http://y.test", "ÑANDÚ"]


def test_model_matches_brute_force(spark):
    model = M.fit(spark.createDataFrame(ODD_CORPUS, "text string, label string"))
    ref = BruteForceModel(ODD_CORPUS)
    assert M.labels(model) == ref.labels
    classes = M.class_table(spark, model).orderBy("label_index").collect()
    assert [r.n_rows for r in classes] == ref.n_rows
    df = spark.createDataFrame([(i, t) for i, t in enumerate(PROBES)], "i int, text string")
    scored = {r.i: r for r in M.score(model, df, keep_vectors=True).collect()}
    for i, t in enumerate(PROBES):
        label, conf, raw = ref.predict(t)
        r = scored[i]
        assert r.sentiment == label
        assert r.confidence == pytest.approx(conf, rel=1e-9, abs=1e-12)
        assert list(r.log_scores.toArray()) == pytest.approx(list(raw), rel=1e-9)


def test_nb_parameters_match_brute_force(spark):
    model = M.fit(spark.createDataFrame(ODD_CORPUS, "text string, label string"))
    ref = BruteForceModel(ODD_CORPUS)
    params = X.nb_parameters(spark, model).where(F.col("bucket") < 64).collect()
    for r in params:
        assert r.log_likelihood == pytest.approx(ref.theta[r.label_index, r.bucket], rel=1e-9)
        assert r.log_prior == pytest.approx(ref.pi[r.label_index], rel=1e-12)


def test_term_counts_match_brute_force(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(ODD_CORPUS)],
                               "id int, text string")
    counts = X.term_counts(X.with_terms(df), ["id"]).collect()
    got = {(r.id, r.bucket): r.tf for r in counts}
    expected = {}
    for i, (t, _) in enumerate(ODD_CORPUS):
        for w in terms(t):
            expected[(i, bucket(w))] = expected.get((i, bucket(w)), 0.0) + 1.0
    assert got == expected


def test_scoring_keeps_input_columns_and_ignores_labels(spark, tiny):
    df = spark.createDataFrame([(1, "bueno", "desconocida"), (2, None, None)],
                               "id int, text string, label string")
    out = M.score(tiny, df).orderBy("id").collect()
    assert [(r.id, r.label, r.sentiment) for r in out] == \
        [(1, "desconocida", "positivo"), (2, None, "positivo")]


def test_roundtrip_in_new_session(spark, tiny, tmp_path):
    path = str(tmp_path / "model")
    M.save(M.fit(spark.createDataFrame(TINY[:3], "text string, label string")), path)
    M.save(tiny, path)  # replaces the earlier model
    other = spark.newSession()
    df = other.createDataFrame([(t,) for t in ["bueno", "pedido", "", "malo malo"]],
                               "text string")
    before = [(r.sentiment, r.confidence) for r in M.score(tiny, df).collect()]
    after = [(r.sentiment, r.confidence) for r in M.score(M.load(path), df).collect()]
    assert before == after


def test_load_or_fit(spark, tmp_path):
    corpus = spark.createDataFrame(TINY, "text string, label string")
    calls = []

    def factory():
        calls.append(1)
        return corpus

    path = str(tmp_path / "m")
    _, trained = M.load_or_fit(path, factory)
    assert trained and calls == [1]
    _, trained = M.load_or_fit(path, factory)
    assert not trained and calls == [1]
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "metadata").write_text("not a model")
    with pytest.raises(Exception):
        M.load_or_fit(str(broken), factory)
    assert os.listdir(broken) == ["metadata"] and calls == [1]


def test_save_refuses_to_replace_something_else(spark, tiny, tmp_path):
    other = tmp_path / "not-a-model"
    other.mkdir()
    (other / "notes.txt").write_text("kept")
    with pytest.raises(ValueError):
        M.save(tiny, str(other))
    assert (other / "notes.txt").read_text() == "kept"


def test_class_counts_with_other_smoothing_and_new_training_data(spark, tmp_path):
    from opinari.plans import classifier

    rows = [("bueno", "a")] * 6 + [("malo", "b")] * 2
    corpus = spark.createDataFrame(rows, "text string, label string")
    assert [r.n_rows for r in M.class_table(spark, M.fit(corpus, smoothing=5.0)).collect()] == [6, 2]
    table = str(tmp_path / "labelled_texts.parquet")
    for label in ("x", "y"):
        spark.createDataFrame([("bueno", label), ("malo", "z")], "text string, label string"
                              ).write.mode("overwrite").parquet(table)
        assert {r.label for r in classifier.train_model(spark, str(tmp_path)).collect()} == {label, "z"}
