from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover

from opinari.functions.text import clean_text, spanish_stop_words, text_stages, tokenize
from opinari.operators import features

# (input, cleaned): nulls, URLs, accents, other alphabets, symbols and whitespace.
CLEANING_CASES = [
    (None, ""),
    ("", ""),
    ("  123 !! ", ""),
    ("¡Qué BUENO, señor!", "qué bueno señor"),
    ("see HTTPS://x.io/a?b=1 now", "see now"),
    ("xhttpd ok", "x ok"),
    ("http alone", "http alone"),
    ("http://a.b tail", "tail"),
    ("cafés", "cafe s"),
    ("garçon straße", "gar on stra e"),
    ("we're 4.5%", "we re"),
    ("a\tb\nc", "a b c"),
    ("ÑANDÚ pingüino", "ñandú pingüino"),
    ("x http://a.b y", "x y"),
    ("emoji 😀 only", "emoji only"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING_CASES)],
                               "i int, text string")
    got = {r.i: r.c for r in df.select("i", clean_text("text").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEANING_CASES))] == [c for _, c in CLEANING_CASES]


def test_model_stages_clean_like_the_column_expression(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING_CASES], "text string")
    staged = PipelineModel(text_stages()).transform(df)
    rows = staged.select("clean_text", clean_text("text").alias("expected"), "tokens").collect()
    for r in rows:
        assert r.clean_text == r.expected
        assert r.tokens == ([] if r.expected == "" else r.expected.split(" "))


def test_tokenize_never_yields_empty_tokens(spark):
    df = spark.createDataFrame([("",), ("a  b",), (" x ",)], "c string")
    assert [r.t for r in df.select(tokenize("c").alias("t")).collect()] == \
        [[], ["a", "b"], ["x"]]


def test_stop_words_list():
    words = spanish_stop_words()
    assert len(words) == 310 and len(set(words)) == 310
    for w in ["no", "ni", "nada", "sin", "ser", "si", "sido", "siendo", "vosotras", "vosotros"]:
        assert w in words
    for w in ["sentido", "siente", "vosostros"]:
        assert w not in words
    bundled = set(StopWordsRemover.loadDefaultStopWords("spanish"))
    assert len(bundled - set(words)) == 9 and len(set(words) - bundled) == 6


def test_stop_words_removed_case_insensitively_keeping_accents_and_repeats(spark):
    df = spark.createDataFrame([("No bueno bueno SIN él el mas más",)], "text string")
    terms = PipelineModel(text_stages()).transform(df).first().terms
    # "el", "él" and "más" are stop words; "mas" (no accent) is not.
    assert terms == ["bueno", "bueno", "mas"]


KNOWN_BUCKETS = {"bueno": 1934, "servicio": 1959, "malo": 251, "pedido": 2037,
                 "enviado": 854, "a": 611, "bad": 2020, "good": 792, "señor": 22,
                 "excelente": 314, "desconocido": 1758}


def test_term_buckets_known_values(spark):
    rows = [([t, t],) for t in KNOWN_BUCKETS] + [(["bueno", "a"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "terms array<string>")
    got = {r.term: (r.bucket, r.n_rows) for r in features.term_document_counts(df).collect()}
    assert got == {t: (b, 2 if t in ("bueno", "a") else 1) for t, b in KNOWN_BUCKETS.items()}


def test_clean_text_matches_python_statement_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from .bruteforce import clean

    # Characters chosen to exercise URL ends, whitespace classes, case and accents.
    alphabet = st.sampled_from(list(
        "aAbZzñÑüÜáÉíÓúçßK€😀 \t\n\r\x0b\x0c\x1c\x1f\x85\xa0  　"
        "-.,:/?!'\"0123456789") + ["http", "HTTPS://", "www.", "http://x.test/a?b=1"])
    samples = []

    @settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(alphabet, max_size=24).map("".join))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    mismatches = [(t, got[i], clean(t)) for i, t in enumerate(samples) if got[i] != clean(t)]
    assert not mismatches, mismatches[:5]
