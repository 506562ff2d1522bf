"""Dashboard jobs over a folder's prediction log.

Each job reads ``<data_dir>/prediction_log.parquet`` (or any log root) and
returns one report. The ``*_SQL`` constants state the same reports in plain SQL
over a table named ``prediction_log``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.operators import reports as R
from opinari.operators.features import with_terms
from opinari.plans.tables import prediction_log
from opinari.session import new_folder


def count_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log records, every record counted; 0 for a log never written."""
    return R.count_predictions(prediction_log(spark, data_dir))


COUNT_PREDICTIONS_SQL = "SELECT count(*) AS total FROM prediction_log"


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per predicted sentiment, labels exactly as stored."""
    return R.sentiment_distribution(prediction_log(spark, data_dir))


SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment, count(*) AS n FROM prediction_log GROUP BY sentiment
"""


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per predicted sentiment and tenth of confidence."""
    return R.confidence_histogram(prediction_log(spark, data_dir))


CONFIDENCE_HISTOGRAM_SQL = """
SELECT sentiment,
       (CASE WHEN isnan(confidence) OR confidence < 0 OR confidence > 1 OR confidence IS NULL
             THEN -1
             ELSE (SELECT max(b) FROM range(10) t(b) WHERE b = 0 OR confidence >= b / 10) END
       )::INTEGER AS band,
       count(*) AS n
FROM prediction_log GROUP BY ALL
"""


def avg_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence of the whole log; 0.0 when it is empty."""
    return R.avg_confidence(prediction_log(spark, data_dir))


AVG_CONFIDENCE_SQL = """
SELECT coalesce(avg(confidence), 0.0) AS avg_confidence FROM prediction_log
"""


def avg_confidence_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicted sentiment: records and mean confidence."""
    return R.confidence_by_sentiment(prediction_log(spark, data_dir))


AVG_CONFIDENCE_BY_SENTIMENT_SQL = """
SELECT sentiment, count(*) AS n, avg(confidence) AS avg_confidence
FROM prediction_log GROUP BY sentiment
"""


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count per sentiment and mean confidence as one record."""
    return R.stats_summary(prediction_log(spark, data_dir))


STATS_SUMMARY_SQL = """
WITH per_label AS (
  SELECT sentiment, count(*) AS n, sum(confidence) AS conf_sum
  FROM prediction_log GROUP BY sentiment)
SELECT coalesce(sum(n), 0)::BIGINT AS total,
       coalesce(map_from_entries(list(struct_pack(k := sentiment, v := n))),
                MAP {}::MAP(VARCHAR, BIGINT)) AS distribution,
       coalesce(sum(conf_sum) / sum(n), 0.0) AS avg_confidence
FROM per_label
"""


def stats_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary as one JSON document (total, distribution, mean)."""
    return R.stats_document(prediction_log(spark, data_dir))


def filter_sentiment(spark: SparkSession, data_dir: str,
                     sentiment: str | None = "Positivo") -> DataFrame:
    """Records whose sentiment equals ``sentiment`` exactly; empty keeps all."""
    return R.filter_sentiment(prediction_log(spark, data_dir), sentiment)


FILTER_SENTIMENT_SQL = "SELECT * FROM prediction_log WHERE sentiment = 'Positivo'"


def list_predictions(spark: SparkSession, data_dir: str,
                     sentiment: str | None = "negativo") -> DataFrame:
    """Matching records newest first, numbered, with the match count."""
    return R.list_predictions(prediction_log(spark, data_dir), sentiment)


LIST_PREDICTIONS_SQL = """
SELECT row_number() OVER (ORDER BY scored_at DESC, prediction_id DESC) AS position,
       count(*) OVER () AS total,
       prediction_id, text, sentiment, confidence, scored_at
FROM prediction_log WHERE sentiment = 'negativo'
ORDER BY position
"""


def latest_predictions(spark: SparkSession, data_dir: str, n: int = 50,
                       sentiment: str | None = None) -> DataFrame:
    """The newest ``n`` records, optionally of one sentiment, in order."""
    return R.latest_predictions(prediction_log(spark, data_dir), n, sentiment)


LATEST_PREDICTIONS_SQL = """
SELECT row_number() OVER (ORDER BY scored_at DESC, prediction_id DESC) AS position,
       prediction_id, text, sentiment, confidence, scored_at
FROM prediction_log
ORDER BY position
LIMIT 50
"""


def latest_predictions_by_sentiment(spark: SparkSession, data_dir: str,
                                    n: int = 5) -> DataFrame:
    """Each sentiment's newest ``n`` records."""
    return R.latest_by_sentiment(prediction_log(spark, data_dir), n)


LATEST_PREDICTIONS_BY_SENTIMENT_SQL = """
SELECT sentiment,
       row_number() OVER (PARTITION BY sentiment
                          ORDER BY scored_at DESC, prediction_id DESC) AS position,
       prediction_id, text, confidence, scored_at
FROM prediction_log
QUALIFY position <= 5
"""


def listing_document(spark: SparkSession, data_dir: str,
                     sentiment: str | None = "neutro") -> DataFrame:
    """One row: match count and every match, newest first, as an array."""
    return R.listing_document(prediction_log(spark, data_dir), sentiment)


LISTING_DOCUMENT_SQL = """
SELECT count(*) AS total,
       coalesce(list(struct_pack(prediction_id, text, sentiment, confidence, scored_at)
                     ORDER BY scored_at DESC, prediction_id DESC), []) AS records
FROM prediction_log WHERE sentiment = 'neutro'
"""


def prediction_timeline(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Records per UTC hour or day and sentiment."""
    return R.prediction_timeline(prediction_log(spark, data_dir), grain)


PREDICTION_TIMELINE_SQL = """
SELECT to_timestamp(floor(epoch(scored_at) / 86400) * 86400) AS bucket, sentiment,
       count(*) AS n
FROM prediction_log GROUP BY ALL
"""


def writer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer: records, micro-batches, mean confidence, first and last write."""
    return R.writer_activity(prediction_log(spark, data_dir))


WRITER_ACTIVITY_SQL = """
SELECT writer, count(*) AS n, count(DISTINCT batch_id) AS batches,
       avg(confidence) AS avg_confidence, min(scored_at) AS first_scored_at,
       max(scored_at) AS last_scored_at
FROM prediction_log GROUP BY writer
"""


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream micro-batch: rows, time since the writer's previous one, rows per second."""
    return R.batch_throughput(R.drop_replayed_writes(prediction_log(spark, data_dir)))


# Over a log without replayed writes.
BATCH_THROUGHPUT_SQL = """
WITH per_batch AS (
  SELECT writer, batch_id, count(*) AS n, min(scored_at) AS first_scored_at,
         max(scored_at) AS last_scored_at
  FROM prediction_log WHERE batch_id IS NOT NULL GROUP BY writer, batch_id),
timed AS (
  SELECT *, (epoch_us(last_scored_at) - epoch_us(lag(last_scored_at) OVER (
               PARTITION BY writer ORDER BY batch_id))) / 1000000.0 AS seconds_since_previous
  FROM per_batch)
SELECT *, CASE WHEN seconds_since_previous > 0 THEN n / seconds_since_previous END
            AS rows_per_second
FROM timed
"""


def sentiment_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per predicted sentiment, the terms found in most of its predictions."""
    log = prediction_log(spark, data_dir).select("sentiment", "text")
    return R.top_terms(with_terms(log), k)


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log under its fixed schema."""
    return prediction_log(spark, data_dir)


LOG_SCAN_SQL = "SELECT * FROM prediction_log"


def export_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the log as JSON-lines documents to ``output`` (a new folder by default)
    and return ``(prediction_id, json)`` read back from the written files."""
    target = output or new_folder(spark, "log-json")
    R.write_json_lines(prediction_log(spark, data_dir), target)
    docs = spark.read.text(target)
    return docs.select(F.get_json_object("value", "$._id").alias("prediction_id"),
                       F.col("value").alias("json"))


def log_replay_dedup(spark: SparkSession, data_dir: str, gap_seconds: float = 1.0
                     ) -> DataFrame:
    """The log without the second writes of replayed stream micro-batches."""
    return R.drop_replayed_writes(prediction_log(spark, data_dir), gap_seconds)
