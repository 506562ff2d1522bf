"""Request jobs: the scoring endpoint's validation and scoring over a table of bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinari.operators import requests as Q
from opinari.plans.classifier import corpus_model
from opinari.plans.tables import read_table
from opinari.session import new_folder


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's extracted text, or the endpoint's error message."""
    return Q.validate(read_table(spark, data_dir, "score_requests"))


VALIDATE_REQUESTS_SQL = """
WITH checked AS (
  SELECT request_id, body,
         coalesce(try(json_array_length('[' || body || ']')) = 1
                  AND try(json_array_length('[' || body || ',0]')) = 2, false) AS one_value
  FROM score_requests),
members AS (
  SELECT request_id, one_value,
         CASE WHEN one_value THEN json_keys(body) END AS names,
         CASE WHEN one_value THEN json_extract(body, '$.*') END AS vals
  FROM checked),
last_texto AS (
  SELECT request_id,
         CASE WHEN list_position(list_reverse(names), 'texto') > 0
              THEN vals[len(names) - list_position(list_reverse(names), 'texto') + 1] END AS member
  FROM members),
extracted AS (
  SELECT request_id,
         CASE WHEN json_type(member) = 'VARCHAR' AND length(member ->> '$') >= 1
              THEN member ->> '$' END AS text
  FROM last_texto)
SELECT request_id, text,
       CASE WHEN text IS NULL THEN 'Debe enviarse el campo ''texto'' (string)' END AS error
FROM extracted
"""


def score_request_bodies(spark: SparkSession, data_dir: str, log_path: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Validate and score every request, write one result row per request to ``output``,
    log the accepted ones to ``log_path`` (new folders by default) and return the results."""
    output = output or new_folder(spark, "request-results")
    Q.score_requests(corpus_model(spark, data_dir), read_table(spark, data_dir, "score_requests")
                     ).write.parquet(output)
    results = spark.read.parquet(output)
    Q.log_accepted(results, log_path or new_folder(spark, "prediction-log"))
    return results


def request_retries(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Requests that a client merely sent again, with the first one and the attempt's number."""
    return Q.retries(read_table(spark, data_dir, "score_requests"), window_seconds)


REQUEST_RETRIES_SQL = """
WITH ordered AS (
  SELECT request_id, client, body, received_at,
         row_number() OVER w AS place,
         coalesce(received_at - lag(received_at) OVER w > INTERVAL 60 SECOND, true) AS is_first
  FROM score_requests
  WINDOW w AS (PARTITION BY client, body ORDER BY received_at, request_id)),
chains AS (
  SELECT *, max(CASE WHEN is_first THEN place END) OVER (
           PARTITION BY client, body ORDER BY place) AS first_place
  FROM ordered)
SELECT c.request_id, f.request_id AS first_request_id, c.place - c.first_place + 1 AS attempt
FROM chains c JOIN ordered f
  ON c.client IS NOT DISTINCT FROM f.client AND c.body = f.body AND f.place = c.first_place
WHERE NOT c.is_first
"""
