"""Classifier jobs: train on a folder's labelled corpus, inspect the model, score tables.

The model of these jobs is trained on ``labelled_texts`` (rows with text and
label, labels as stored, no hold-out). Jobs that only use a model take one as
``model``; without it they fit one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.functions.text import spanish_stop_words, text_stages
from opinari.operators import features as X
from opinari.operators.annotators import annotator_reliability as annotator_reliability_of
from opinari.operators import model as M
from opinari.operators import reports as R
from opinari.operators import validation as V
from opinari.plans.tables import prediction_log, read_table
from opinari.session import new_folder
from opinari.sources.log import new_prediction_id, prediction_records


def corpus_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The classifier fitted on ``labelled_texts`` of ``data_dir``."""
    return M.fit(read_table(spark, data_dir, "labelled_texts"))


def sentiment_overview(scored: DataFrame) -> DataFrame:
    """Per predicted sentiment: how many rows and their mean confidence."""
    return scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"),
                                           F.avg("confidence").alias("avg_confidence"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus rows training uses: text and label both present, all columns kept."""
    return M.drop_incomplete(read_table(spark, data_dir, "labelled_texts"))


DROP_INCOMPLETE_SQL = """
SELECT * FROM labelled_texts WHERE text IS NOT NULL AND label IS NOT NULL
"""


def evaluate_model(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Precision, recall and F1 per label, each row predicted by a model that saw neither it
    nor any text that cleans alike."""
    return R.label_scores(V.cross_validated(read_table(spark, data_dir, "labelled_texts"), folds))


def tune_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
               buckets: tuple[int, ...] = (512, 2048, 8192),
               smoothings: tuple[float, ...] = (0.1, 1.0, 10.0)) -> DataFrame:
    """Cross-validate every combination of settings, train with the best one and save that model
    to ``model_dir``. Returns how many rows each combination predicted right."""
    corpus = read_table(spark, data_dir, "labelled_texts")
    found = V.compare_settings(corpus, buckets, smoothings)
    size, smoothing = found[0][:2]
    M.save(M.fit(corpus, num_features=size, smoothing=smoothing), model_dir or new_folder(spark, "model"))
    return spark.createDataFrame(
        [(b, s, right, right / n, i == 0) for i, (b, s, right, n) in enumerate(found)],
        "buckets int, smoothing double, n_correct long, accuracy double, chosen boolean")


def calibrated_confidence(spark: SparkSession, data_dir: str, curve_dir: str | None = None) -> DataFrame:
    """Score the log's texts and say how often predictions of such a confidence are right. The
    curve behind it is learned by cross-validation and saved to ``curve_dir``."""
    corpus = read_table(spark, data_dir, "labelled_texts")
    curve = V.calibration_curve(V.cross_validated(corpus))
    curve.write().overwrite().save(curve_dir or new_folder(spark, "calibration"))
    scored = M.score(M.fit(corpus), prediction_log(spark, data_dir).select("prediction_id", "text"))
    return V.with_calibrated(curve, scored.select("prediction_id", "sentiment", "confidence"))


def texts_to_label(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """The ``k`` logged texts without a label on which the corpus model is least sure."""
    corpus = read_table(spark, data_dir, "labelled_texts")
    return V.least_sure(M.fit(corpus), prediction_log(spark, data_dir), corpus, k)


def annotator_reliability(spark: SparkSession, data_dir: str, texts_dir: str | None = None) -> DataFrame:
    """How reliable each annotator is. Every text's most probable label is written to
    ``texts_dir`` as a table to train on."""
    annotators, texts = annotator_reliability_of(read_table(spark, data_dir, "labelled_texts"))
    texts.write.parquet(texts_dir or new_folder(spark, "agreed-labels"))
    return annotators


def train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the corpus, save to ``model_dir`` (replacing a model saved there) and
    return one row per class: label, label_index, n_rows, log_prior."""
    model = corpus_model(spark, data_dir)
    M.save(model, model_dir or new_folder(spark, "model"))
    return M.class_table(spark, model)


TRAIN_MODEL_SQL = """
WITH t AS (SELECT label FROM labelled_texts WHERE text IS NOT NULL AND label IS NOT NULL),
counts AS (SELECT label, count(*) AS n_rows FROM t GROUP BY label),
sizes AS (SELECT (SELECT count(*) FROM t) AS n, (SELECT count(*) FROM counts) AS c)
SELECT label,
       (row_number() OVER (ORDER BY n_rows DESC, label ASC) - 1)::INTEGER AS label_index,
       n_rows, ln(n_rows + 1) - ln(n + c) AS log_prior
FROM counts, sizes
"""


def load_or_train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None
                        ) -> DataFrame:
    """Load the model in ``model_dir`` if one is there, else train and save one there.

    A folder holding something that does not load raises and is left as it is.
    Returns the model's class table.
    """
    target = model_dir or new_folder(spark, "model")
    model, _ = M.load_or_fit(target, lambda: read_table(spark, data_dir, "labelled_texts"))
    return M.class_table(spark, model)


def index_labels(spark: SparkSession, data_dir: str,
                 model: PipelineModel | None = None) -> DataFrame:
    """The class order: label, n_rows, label_index (by descending count, then label)."""
    return M.class_table(spark, model or corpus_model(spark, data_dir)) \
        .select("label", "n_rows", "label_index")


INDEX_LABELS_SQL = """
SELECT label, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1)::INTEGER AS label_index
FROM labelled_texts WHERE text IS NOT NULL AND label IS NOT NULL
GROUP BY label
"""


def idf_fit(spark: SparkSession, data_dir: str,
            model: PipelineModel | None = None) -> DataFrame:
    """The fitted IDF weight, document frequency and corpus size of every bucket."""
    return X.idf_table(spark, model or corpus_model(spark, data_dir))


def nb_fit(spark: SparkSession, data_dir: str,
           model: PipelineModel | None = None) -> DataFrame:
    """Fitted log priors and per-bucket log likelihoods: classes x buckets rows."""
    return X.nb_parameters(spark, model or corpus_model(spark, data_dir))


def score_texts(spark: SparkSession, data_dir: str,
                model: PipelineModel | None = None) -> DataFrame:
    """Score the log's texts as unlabelled input: prediction_id, text, sentiment, confidence."""
    log = prediction_log(spark, data_dir).select("prediction_id", "text")
    return M.score(model or corpus_model(spark, data_dir), log)


def nb_predict(spark: SparkSession, data_dir: str,
               model: PipelineModel | None = None) -> DataFrame:
    """Per logged text and class: raw log score, probability and the winner's index."""
    log = prediction_log(spark, data_dir).select("prediction_id", "text")
    return X.class_scores(model or corpus_model(spark, data_dir), log, ["prediction_id"])


def decode_label(spark: SparkSession, data_dir: str,
                 model: PipelineModel | None = None) -> DataFrame:
    """Each logged text's winning class index and its label."""
    log = prediction_log(spark, data_dir).select("prediction_id", "text")
    scored = M.score(model or corpus_model(spark, data_dir), log, keep_vectors=True)
    return scored.select("prediction_id",
                         F.col("prediction").cast("int").alias("prediction_index"), "sentiment")


def confidence(spark: SparkSession, data_dir: str,
               model: PipelineModel | None = None) -> DataFrame:
    """Each logged text's largest class probability."""
    return score_texts(spark, data_dir, model).select("prediction_id", "confidence")


def tfidf(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """TF-IDF weights of the log's texts under the corpus model's IDF."""
    return X.tfidf_weights(model or corpus_model(spark, data_dir), prediction_log(spark, data_dir),
                           ["prediction_id"])


def sentiment_overview_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus, score every corpus row (unlabelled ones too), and report
    how many fall in each sentiment and how confident the model is."""
    corpus = read_table(spark, data_dir, "labelled_texts").select("text")
    return sentiment_overview(M.score(corpus_model(spark, data_dir), corpus))


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None
                    ) -> DataFrame:
    """Save the model over an earlier one, load it in a separate session that did not
    train, and score the log's texts there: prediction_id, sentiment, confidence."""
    target = model_dir or new_folder(spark, "model")
    if model_dir is None:
        # A fresh folder: put an earlier model there first, so the save replaces one.
        M.save(PipelineModel(text_stages()), target)
    M.save(corpus_model(spark, data_dir), target)
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(target)
    log = prediction_log(other, data_dir).select("prediction_id", "text")
    return M.score(loaded, log).select("prediction_id", "sentiment", "confidence")


def prediction_record(spark: SparkSession, data_dir: str,
                      model: PipelineModel | None = None) -> DataFrame:
    """Every corpus row scored and shaped as a prediction-log record."""
    corpus = read_table(spark, data_dir, "labelled_texts").select("text", "label")
    return prediction_records(M.score(model or corpus_model(spark, data_dir), corpus))


def rescore_prediction_log(spark: SparkSession, data_dir: str, output: str | None = None
                           ) -> DataFrame:
    """Score every logged text with the corpus model and write the results as a new
    log table at ``output``; the old log is not touched. Returns the new table."""
    target = output or new_folder(spark, "rescored-log")
    log = prediction_log(spark, data_dir).select(F.col("prediction_id").alias("source_id"),
                                                 "text")
    scored = M.score(corpus_model(spark, data_dir), log)
    new = scored.select("source_id", new_prediction_id().alias("prediction_id"), "text",
                        "sentiment", "confidence", F.current_timestamp().alias("scored_at"))
    new.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# The cleaning of ``opinari.functions.text.clean_text`` in SQL (RE2 and Java regex
# read these patterns alike).
_CLEAN_SQL = r"""trim(regexp_replace(regexp_replace(lower(coalesce(text, '')),
    'http[^\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'), '[^a-záéíóúñü]+', ' ', 'g'))"""

CLEAN_TEXT_SQL = f"SELECT prediction_id, {_CLEAN_SQL} AS clean_text FROM prediction_log"

TOKENIZE_SQL = f"""
SELECT prediction_id, list_filter(string_split({_CLEAN_SQL}, ' '), lambda x: x <> '') AS tokens
FROM prediction_log
"""

# ``{stop_words}`` takes a SQL list literal of the stop words (see ``stop_words_sql``).
REMOVE_STOPWORDS_SQL = f"""
SELECT prediction_id,
       list_filter(string_split({_CLEAN_SQL}, ' '),
                   lambda x: x <> '' AND NOT list_contains({{stop_words}}, lower(x))) AS terms
FROM prediction_log
"""

TEXT_TERMS_SQL = f"""
SELECT sample_id, text, label,
       list_filter(string_split({_CLEAN_SQL}, ' '),
                   lambda x: x <> '' AND NOT list_contains({{stop_words}}, lower(x))) AS terms
FROM labelled_texts
"""


def stop_words_sql(sql: str, words: list[str] | None = None) -> str:
    """Fill a ``{stop_words}`` placeholder with a SQL list of the stop words."""
    listed = ", ".join("'" + w.replace("'", "''") + "'" for w in (words or spanish_stop_words()))
    return sql.replace("{stop_words}", f"[{listed}]")


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row with the terms the classifier sees."""
    corpus = read_table(spark, data_dir, "labelled_texts").select("sample_id", "text", "label")
    return X.with_terms(corpus)


def term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct corpus term with its feature bucket and the rows using it."""
    return X.term_document_counts(text_terms(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged text cleaned: lower-case, no URLs, Spanish letters, single spaces."""
    log = prediction_log(spark, data_dir).select("prediction_id", "text")
    return X.with_terms(log, keep=("clean_text",)).drop("text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged text's tokens, in order, repeats kept."""
    log = prediction_log(spark, data_dir).select("prediction_id", "text")
    return X.with_terms(log, keep=("tokens",)).drop("text")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged text's tokens without the stop words."""
    log = prediction_log(spark, data_dir).select("prediction_id", "text")
    return X.with_terms(log, keep=("terms",)).drop("text")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per logged text and feature bucket."""
    log = X.with_terms(prediction_log(spark, data_dir).select("prediction_id", "text"))
    return X.term_counts(log, ["prediction_id"])



# ---------------------------------------------------------------------------
# The classifier in plain SQL (DuckDB dialect), used by the tests to check the
# jobs above. ``{stop_words}`` is filled by ``stop_words_sql``. The CTEs state:
# the terms of a text; MurmurHash3 x86_32 (seed 42) of each distinct term's UTF-8
# bytes, taken modulo 2048; IDF ln((N + 1) / (df + 1)); Naive Bayes with smoothing
# 1; and scores raw[c] = log_prior[c] + sum_j tf[j] * idf[j] * theta[c, j].

_TERMS_SQL = f"""list_filter(string_split({_CLEAN_SQL}, ' '),
    lambda x: x <> '' AND NOT list_contains({{stop_words}}, lower(x)))"""

# 32-bit helpers on UBIGINT values below 2^32.
_MUL = "(({a}) * {c}::UBIGINT) % 4294967296"
_ROTL = "(((({a}) << {r}) | (({a}) >> {s})) & 4294967295)"


def _mixk(k: str) -> str:
    return _MUL.format(a=_ROTL.format(a=_MUL.format(a=k, c=0xCC9E2D51), r=15, s=17),
                       c=0x1B873593)


_MIXH = ("((" + _MUL.format(a=_ROTL.format(a="xor(h, {k})", r=13, s=19), c=5)
         + ") + 3864292196) % 4294967296")

_BUCKETS_SQL = f"""
hashed_bytes AS (
  SELECT term, hex(encode(term)) AS hx, octet_length(encode(term)) AS n FROM vocab),
blocks AS (
  SELECT term, n, hx,
         list_transform(generate_series(0, n // 4 - 1),
           lambda i: ('0x' || substr(hx, 8 * i + 7, 2) || substr(hx, 8 * i + 5, 2)
                      || substr(hx, 8 * i + 3, 2) || substr(hx, 8 * i + 1, 2))::UBIGINT)
           AS words,
         substr(hx, (n // 4) * 8 + 1) AS tail_hex
  FROM hashed_bytes),
mixed AS (
  SELECT term, n,
         list_reduce(words, lambda h, k: {_MIXH.format(k=_mixk('k'))}, 42::UBIGINT) AS h,
         CASE WHEN tail_hex = '' THEN 0::UBIGINT
              ELSE ('0x' || substr(tail_hex, 5, 2) || substr(tail_hex, 3, 2)
                    || substr(tail_hex, 1, 2))::UBIGINT END AS tail
  FROM blocks),
final0 AS (SELECT term, xor(xor(h, {_mixk('tail')}), n::UBIGINT) AS h FROM mixed),
final1 AS (SELECT term, xor(h, h >> 16) AS h FROM final0),
final2 AS (SELECT term, {_MUL.format(a='h', c=0x85EBCA6B)} AS h FROM final1),
final3 AS (SELECT term, xor(h, h >> 13) AS h FROM final2),
final4 AS (SELECT term, {_MUL.format(a='h', c=0xC2B2AE35)} AS h FROM final3),
final5 AS (SELECT term, xor(h, h >> 16) AS h FROM final4),
buckets AS (
  SELECT term, (((CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END)
                 % 2048 + 2048) % 2048)::INTEGER AS bucket
  FROM final5)"""

_MODEL_SQL = f"""
train AS (
  SELECT row_number() OVER () AS rid, text, label FROM labelled_texts
  WHERE text IS NOT NULL AND label IS NOT NULL),
n_train AS (SELECT count(*) AS n FROM train),
classes AS (
  SELECT label, count(*) AS n_c,
         (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS c
  FROM train GROUP BY label),
n_classes AS (SELECT count(*) AS k FROM classes),
train_terms AS (SELECT rid, label, unnest({_TERMS_SQL}) AS term FROM train)"""

_MODEL_FIT_SQL = """
all_buckets AS (SELECT range::INTEGER AS bucket FROM range(2048)),
train_tf AS (
  SELECT rid, label, bucket, count(*) AS tf
  FROM train_terms JOIN buckets USING (term) GROUP BY ALL),
doc_freq AS (SELECT bucket, count(DISTINCT rid) AS df FROM train_tf GROUP BY bucket),
idf AS (
  SELECT bucket, coalesce(df, 0) AS df, n, ln((n + 1.0) / (coalesce(df, 0) + 1.0)) AS idf
  FROM all_buckets LEFT JOIN doc_freq USING (bucket), n_train),
class_sums AS (
  SELECT c, bucket, sum(tf * idf) AS s
  FROM train_tf JOIN classes USING (label) JOIN idf USING (bucket) GROUP BY ALL),
class_totals AS (
  SELECT c, coalesce(sum(s), 0) AS total FROM classes LEFT JOIN class_sums USING (c)
  GROUP BY c),
theta AS (
  SELECT cl.c, cl.label, b.bucket,
         ln(coalesce(s.s, 0) + 1.0) - ln(t.total + 2048) AS theta
  FROM classes cl CROSS JOIN all_buckets b
  LEFT JOIN class_sums s ON s.c = cl.c AND s.bucket = b.bucket
  JOIN class_totals t ON t.c = cl.c),
prior AS (
  SELECT c, label, ln(n_c + 1.0) - ln(n + k) AS pi FROM classes, n_train, n_classes)"""

_DOC_TERMS_SQL = f"""
doc_terms AS (SELECT id, unnest({_TERMS_SQL}) AS term FROM docs)"""

_SCORES_SQL = """
doc_tf AS (
  SELECT id, bucket, count(*) AS tf FROM doc_terms JOIN buckets USING (term) GROUP BY ALL),
dot AS (
  SELECT d.id, t.c, sum(d.tf * i.idf * t.theta) AS dot
  FROM doc_tf d JOIN idf i USING (bucket) JOIN theta t USING (bucket) GROUP BY ALL),
raw AS (
  SELECT docs.id, p.c, p.label, p.pi + coalesce(dot.dot, 0) AS raw
  FROM docs CROSS JOIN prior p LEFT JOIN dot ON dot.id = docs.id AND dot.c = p.c),
shifted AS (SELECT *, exp(raw - max(raw) OVER (PARTITION BY id)) AS e FROM raw),
probs AS (
  SELECT id, c, label, raw, e / sum(e) OVER (PARTITION BY id) AS probability,
         row_number() OVER (PARTITION BY id ORDER BY raw DESC, c ASC) AS rank
  FROM shifted),
winners AS (
  SELECT id, c AS prediction_index, label AS sentiment, probability AS confidence
  FROM probs WHERE rank = 1)"""


def _classifier_sql(docs: str, select: str, vocab_from: str = "doc_terms") -> str:
    return (f"WITH {docs},{_MODEL_SQL},{_DOC_TERMS_SQL},\n"
            f"vocab AS (SELECT term FROM train_terms UNION SELECT term FROM {vocab_from}),"
            f"{_BUCKETS_SQL},{_MODEL_FIT_SQL},{_SCORES_SQL}\n{select}")


_LOG_DOCS = "docs AS (SELECT prediction_id AS id, text FROM prediction_log)"

SCORE_TEXTS_SQL = _classifier_sql(_LOG_DOCS, """
SELECT d.id AS prediction_id, d.text, w.sentiment, w.confidence
FROM docs d JOIN winners w USING (id)""")

CONFIDENCE_SQL = _classifier_sql(
    _LOG_DOCS, "SELECT id AS prediction_id, confidence FROM winners")

DECODE_LABEL_SQL = _classifier_sql(
    _LOG_DOCS, "SELECT id AS prediction_id, prediction_index, sentiment FROM winners")

NB_PREDICT_SQL = _classifier_sql(_LOG_DOCS, """
SELECT p.id AS prediction_id, p.c AS label_index, p.raw AS raw_score, p.probability,
       w.prediction_index
FROM probs p JOIN winners w USING (id)""")

SENTIMENT_OVERVIEW_ENTRY_SQL = _classifier_sql(
    "docs AS (SELECT row_number() OVER () AS id, text FROM labelled_texts)", """
SELECT sentiment, count(*) AS n, avg(confidence) AS avg_confidence
FROM winners GROUP BY sentiment""")

HASHING_TF_SQL = _classifier_sql(
    _LOG_DOCS, "SELECT id AS prediction_id, bucket, tf::DOUBLE AS tf FROM doc_tf")

TFIDF_SQL = _classifier_sql(_LOG_DOCS, """
SELECT d.id AS prediction_id, d.bucket, d.tf * i.idf AS weight
FROM doc_tf d JOIN idf i USING (bucket)""")

IDF_FIT_SQL = _classifier_sql(_LOG_DOCS, """
SELECT bucket, df::BIGINT AS doc_freq, idf, n::BIGINT AS num_docs FROM idf""",
                              vocab_from="train_terms")

NB_FIT_SQL = _classifier_sql(_LOG_DOCS, """
SELECT t.label, t.c AS label_index, t.bucket, p.pi AS log_prior, t.theta AS log_likelihood
FROM theta t JOIN prior p USING (c)""", vocab_from="train_terms")

TERM_BUCKETS_SQL = f"""
WITH corpus AS (SELECT row_number() OVER () AS rid, text FROM labelled_texts),
corpus_terms AS (SELECT DISTINCT rid, unnest({_TERMS_SQL}) AS term FROM corpus),
vocab AS (SELECT DISTINCT term FROM corpus_terms),{_BUCKETS_SQL}
SELECT term, bucket, count(*) AS n_rows
FROM corpus_terms JOIN buckets USING (term) GROUP BY term, bucket
"""
