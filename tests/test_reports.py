import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from opinari.operators import reports as R
from opinari.plans import classifier as C
from opinari.plans import log_reports as L
from opinari.plans import requests as Q
from opinari.sources.log import LOG_SCHEMA, read_log

from .sqlcheck import duck, same_rows

CHECKED = [
    (L.count_predictions, L.COUNT_PREDICTIONS_SQL),
    (L.sentiment_distribution, L.SENTIMENT_DISTRIBUTION_SQL),
    (L.avg_confidence, L.AVG_CONFIDENCE_SQL),
    (L.avg_confidence_by_sentiment, L.AVG_CONFIDENCE_BY_SENTIMENT_SQL),
    (L.stats_summary, L.STATS_SUMMARY_SQL),
    (L.filter_sentiment, L.FILTER_SENTIMENT_SQL),
    (L.list_predictions, L.LIST_PREDICTIONS_SQL),
    (L.latest_predictions, L.LATEST_PREDICTIONS_SQL),
    (L.latest_predictions_by_sentiment, L.LATEST_PREDICTIONS_BY_SENTIMENT_SQL),
    (L.listing_document, L.LISTING_DOCUMENT_SQL),
    (L.prediction_timeline, L.PREDICTION_TIMELINE_SQL),
    (L.log_scan, L.LOG_SCAN_SQL),
    (L.confidence_histogram, L.CONFIDENCE_HISTOGRAM_SQL),
    (L.writer_activity, L.WRITER_ACTIVITY_SQL),
    (C.clean_text, C.CLEAN_TEXT_SQL),
    (C.tokenize, C.TOKENIZE_SQL),
    (C.remove_stopwords, C.REMOVE_STOPWORDS_SQL),
    (C.text_terms, C.TEXT_TERMS_SQL),
    (C.index_labels, C.INDEX_LABELS_SQL),
    (C.drop_incomplete, C.DROP_INCOMPLETE_SQL),
    (C.train_model, C.TRAIN_MODEL_SQL),
    (C.term_buckets, C.TERM_BUCKETS_SQL),
    (C.hashing_tf, C.HASHING_TF_SQL),
    (C.tfidf, C.TFIDF_SQL),
    (C.idf_fit, C.IDF_FIT_SQL),
    (C.nb_fit, C.NB_FIT_SQL),
    (C.nb_predict, C.NB_PREDICT_SQL),
    (C.decode_label, C.DECODE_LABEL_SQL),
    (C.confidence, C.CONFIDENCE_SQL),
    (C.score_texts, C.SCORE_TEXTS_SQL),
    (C.sentiment_overview_entry, C.SENTIMENT_OVERVIEW_ENTRY_SQL),
    (Q.validate_requests, Q.VALIDATE_REQUESTS_SQL),
]

TABLES = ["prediction_log", "labelled_texts", "score_requests"]


def tables(folder):
    return {t: os.path.join(folder, f"{t}.parquet") for t in TABLES}


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_equals_sql(spark, odd_dir, sf001, job, sql, which):
    folder = odd_dir if which == "odd" else sf001
    statement = C.stop_words_sql(sql) if "{stop_words}" in sql else sql
    assert same_rows(job(spark, folder).collect(), duck(tables(folder), statement))


def test_positions_delivered_in_order(spark, sf001):
    rows = L.list_predictions(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.scored_at, r.prediction_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    latest = L.latest_predictions(spark, sf001, n=7).collect()
    assert [r.position for r in latest] == list(range(1, 8))


def made_up_log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


T0 = dt.datetime(2025, 3, 1, 8, 5, 0)


def test_equal_times_break_ties_by_descending_id(spark):
    log = made_up_log(spark, [("a", "x", "p", 0.5, T0, "api", None),
                              ("c", "y", "p", 0.5, T0, "api", None),
                              ("b", "z", "p", 0.5, T0, "api", None)])
    assert [r.prediction_id for r in R.list_predictions(log, None).collect()] == ["c", "b", "a"]
    assert [r.prediction_id for r in R.latest_predictions(log, 2).collect()] == ["c", "b"]
    doc = R.listing_document(log, "p").first()
    assert doc.total == 3 and [r.prediction_id for r in doc.records] == ["c", "b", "a"]


def test_empty_log(spark, tmp_path):
    log = read_log(spark, str(tmp_path / "never-written"))
    assert log.schema == LOG_SCHEMA and log.count() == 0
    s = R.stats_summary(log).first()
    assert (s.total, s.distribution, s.avg_confidence) == (0, {}, 0.0)
    assert R.avg_confidence(log).first().avg_confidence == 0.0
    assert R.count_predictions(log).first().total == 0
    assert R.sentiment_distribution(log).count() == 0
    assert json.loads(R.stats_document(log).first().json) == \
        {"total_documentos": 0, "distribucion_sentimientos": {}, "confianza_promedio": 0.0}
    doc = R.listing_document(log, "x").first()
    assert doc.total == 0 and doc.records == []
    assert R.latest_predictions(log, 0).count() == 0


def test_filter_is_exact(spark):
    log = made_up_log(spark, [("a", None, "positivo", 1.0, T0, "api", None),
                              ("b", None, "Positivo", 0.5, T0, "api", None),
                              ("c", None, " positivo", 0.5, T0, "api", None)])
    assert [r.prediction_id for r in R.filter_sentiment(log, "Positivo").collect()] == ["b"]
    assert R.filter_sentiment(log, "").count() == 3
    assert R.filter_sentiment(log, None).count() == 3
    assert R.filter_sentiment(log, "mixto").count() == 0


def test_timeline_and_export_ignore_session_time_zone(spark):
    log = made_up_log(spark, [("a", "hola", "p", 0.25, T0.replace(tzinfo=dt.timezone.utc)
                               .astimezone().replace(tzinfo=None), "api", None)])
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        doc = json.loads(R.export_documents(log).first().json)
        day = R.prediction_timeline(log, "day").select(
            F.date_format(F.col("bucket"), "yyyy-MM-dd HH:mm").alias("b")).first()
        hour = R.prediction_timeline(log, "hour").select(F.unix_seconds("bucket")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert doc == {"_id": "a", "texto_original": "hola", "sentimiento_predicho": "p",
                   "confianza": 0.25, "timestamp": "2025-03-01T08:05:00.000000"}
    assert day.b == "2025-02-28 19:00"  # 2025-03-01 00:00 UTC shown in Bogota time
    assert hour == int(dt.datetime(2025, 3, 1, 8, tzinfo=dt.timezone.utc).timestamp())


def test_stats_document_matches_summary(spark, sf001):
    doc = json.loads(L.stats_document(spark, sf001).first().json)
    s = L.stats_summary(spark, sf001).first()
    assert doc["total_documentos"] == s.total
    assert doc["distribucion_sentimientos"] == s.distribution
    assert doc["confianza_promedio"] == pytest.approx(s.avg_confidence, rel=1e-12)
    assert sum(s.distribution.values()) == s.total


def test_export_json_round_trip(spark, sf001, tmp_path):
    out = L.export_json(spark, sf001, str(tmp_path / "json")).collect()
    log = {r.prediction_id: r for r in read_log(spark, os.path.join(
        sf001, "prediction_log.parquet")).collect()}
    assert len(out) == len(log)
    for r in out[:500]:
        d = json.loads(r.json)
        src = log[r.prediction_id]
        assert set(d) == {"_id", "texto_original", "sentimiento_predicho", "confianza",
                          "timestamp"}
        assert d["texto_original"] == src.text and d["confianza"] == src.confidence
        assert d["timestamp"] == src.scored_at.strftime("%Y-%m-%dT%H:%M:%S.%f")


def test_replayed_batch_writes_are_dropped(spark):
    later = T0 + dt.timedelta(seconds=30)
    tick = dt.timedelta(microseconds=5)
    # Made-up log: batch 7 written twice (the second time 30 s later); it legitimately
    # holds the same text twice. Batch 8 was written once; api rows have no batch.
    rows = [("a1", "hola", "p", 0.9, T0, "s1", 7), ("a2", "hola", "p", 0.9, T0 + tick, "s1", 7),
            ("a3", "malo", "n", 0.8, T0 + 2 * tick, "s1", 7),
            ("b1", "hola", "p", 0.9, later, "s1", 7), ("b2", "hola", "p", 0.9, later + tick, "s1", 7),
            ("b3", "malo", "n", 0.8, later + 2 * tick, "s1", 7),
            ("c1", "x", "p", 0.5, later, "s1", 8),
            ("d1", "y", "p", 0.5, T0, "api", None), ("d2", "y", "p", 0.5, T0, "api", None)]
    kept = sorted(r.prediction_id for r in R.drop_replayed_writes(made_up_log(spark, rows))
                  .collect())
    assert kept == ["a1", "a2", "a3", "c1", "d1", "d2"]


def kept_ids(spark, rows):
    return sorted(r.prediction_id for r in R.drop_replayed_writes(made_up_log(spark, rows)).collect())


def test_batch_written_once_with_a_pause_keeps_every_row(spark):
    # Made-up log: one write of ten texts that pauses for a minute; one text comes up twice.
    rows = [(f"a{i}", f"texto {i % 9}", "p", 0.9, T0 + dt.timedelta(minutes=i > 4), "s1", 7)
            for i in range(10)]
    assert kept_ids(spark, rows) == sorted(r[0] for r in rows)


def test_replays_complete_a_write_that_was_cut_short(spark):
    # Made-up log: the first write broke off after two records; two whole replays follow.
    writes = ["aa", "aabc", "aabc"]
    rows = [(f"{w}{i}", text, "p", 0.9, T0 + dt.timedelta(minutes=w), "s1", 7)
            for w, texts in enumerate(writes) for i, text in enumerate(texts)]
    assert kept_ids(spark, rows) == ["00", "01", "12", "13"]


def test_pauses_and_replays_of_batches_with_few_different_texts(spark):
    texts = [f"frase {random.Random(i).randrange(30)}" for i in range(1000)]

    def write(name, n, seconds, batch):
        return [(f"{name}{i:04d}", texts[i], "p", 0.9, T0 + dt.timedelta(seconds=seconds), "s1", batch)
                for i in n]

    # Made-up log: one batch written once with a pause, one cut off after 100 rows and replayed.
    once = write("a", range(200), 0, 1) + write("a", range(200, 500), 3, 1)
    replayed = write("b", range(100), 0, 2) + write("c", range(1000), 60, 2)
    kept = kept_ids(spark, once + replayed)
    assert kept == sorted(r[0] for r in once + replayed[:100] + replayed[200:])


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_parameters_equal_sql(spark, odd_dir, sf001, which):
    folder = odd_dir if which == "odd" else sf001
    t = tables(folder)
    hourly = L.prediction_timeline(spark, folder, grain="hour").collect()
    assert same_rows(hourly, duck(t, L.PREDICTION_TIMELINE_SQL.replace("86400", "3600")))
    latest = L.latest_predictions(spark, folder, n=7, sentiment="neutral").collect()
    assert same_rows(latest, duck(t, """
        SELECT row_number() OVER (ORDER BY scored_at DESC, prediction_id DESC) AS position,
               prediction_id, text, sentiment, confidence, scored_at
        FROM prediction_log WHERE sentiment = 'neutral' ORDER BY position LIMIT 7"""))
    listed = L.list_predictions(spark, folder, sentiment=None).collect()
    assert same_rows(listed, duck(t, L.LIST_PREDICTIONS_SQL.replace(
        "WHERE sentiment = 'negativo'", "")))
    top = L.latest_predictions_by_sentiment(spark, folder, n=1).collect()
    assert same_rows(top, duck(t, L.LATEST_PREDICTIONS_BY_SENTIMENT_SQL.replace(
        "position <= 5", "position <= 1")))
    top = L.latest_predictions_by_sentiment(spark, folder, n=2000).collect()
    assert same_rows(top, duck(t, L.LATEST_PREDICTIONS_BY_SENTIMENT_SQL.replace(
        "position <= 5", "position <= 2000")))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_throughput_of_a_log_without_replays_equals_sql(spark, odd_dir, sf001, tmp_path, which):
    folder = odd_dir if which == "odd" else sf001
    cleaned = str(tmp_path / "prediction_log.parquet")
    L.log_replay_dedup(spark, folder).coalesce(1).write.parquet(cleaned)
    expected = duck({"prediction_log": f"{cleaned}/*.parquet"}, L.BATCH_THROUGHPUT_SQL)
    assert same_rows(L.batch_throughput(spark, folder).collect(), expected)


def test_throughput_of_batches_stamped_with_one_time(spark):
    log = made_up_log(spark, [(f"{b}{i}", "x", "p", 0.5, T0 + dt.timedelta(seconds=4 * b), "s", b)
                              for b in range(3) for i in range(8)])
    got = {r.batch_id: r.rows_per_second for r in R.batch_throughput(log).collect()}
    assert got == {0: None, 1: 2.0, 2: 2.0}


def test_top_terms_count_each_prediction_once(spark):
    log = spark.createDataFrame(
        [("p", ["b", "b", "a"]), ("p", ["a", "c"]), ("n", ["b"]), ("n", []), ("q", None)],
        "sentiment string, terms array<string>")
    assert [tuple(r) for r in R.top_terms(log, 2).orderBy("sentiment", "position").collect()] == [
        ("n", 1, "b", 1, 2), ("p", 1, "a", 2, 2), ("p", 2, "b", 1, 2)]


def test_label_scores(spark):
    scored = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "a"), ("a", "a")],
                                   "label string, sentiment string")
    assert {tuple(r) for r in R.label_scores(scored).collect()} == {
        ("a", 3, 3, 2, 2 / 3, 2 / 3, 4 / 6), ("b", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("c", 1, 0, 0, None, 0.0, 0.0)}


def test_accuracy_per_day_of_labelled_records(spark):
    day, later = dt.datetime(2025, 3, 1), T0 + dt.timedelta(days=1)
    scored = spark.createDataFrame(
        [(T0, "p", "p", 0.5), (T0, "P", "p", 1.0), (T0, None, "p", 0.1), (later, None, "n", 0.9)],
        "at timestamp, label string, sentiment string, confidence double")
    assert {tuple(r) for r in R.daily_accuracy(scored, "at").collect()} == {
        (day, 3, 2, 1, 0.5, 0.75), (day + dt.timedelta(days=1), 1, 0, 0, None, None)}


def test_compaction_searches_no_path_for_each_record(spark, tmp_path):
    from opinari.sources import log

    rows = spark.range(3).selectExpr("string(id) AS prediction_id", "'text' AS text", "'neutral' AS sentiment",
                                     "0.5D AS confidence", "timestamp_seconds(id) AS scored_at")
    log.append_records(rows, f"{tmp_path}/log")

    def plan():
        found = log._with_batches(spark, f"{tmp_path}/log", log.LOG_SCHEMA)
        assert found.count() == 3
        return found._jdf.queryExecution().optimizedPlan().toString()

    assert "regexp" not in plan()
    for _ in range(2):  # the second attempt replaces the first one
        log.write_batch(rows, f"{tmp_path}/other", "stream-a", 7)
    found = log._with_batches(spark, f"{tmp_path}/other", log.LOG_SCHEMA)
    assert {r["__batch"] for r in found.collect()} == {"stream-a/batch-000000000007"} and found.count() == 3
    assert "substring_index" in found._jdf.queryExecution().optimizedPlan().toString()
