"""Structured Streaming job: serve scoring requests that arrive as files of request rows.

Each micro-batch is validated and scored like the batch job
(:func:`opinari.operators.requests.score_requests`); its results are written to
a new attempt folder of the results table and its accepted requests to a new
attempt folder of the prediction log (writer ``api``); readers take only the
newest completed attempt of each batch. A restart or a replayed batch therefore
never logs a request twice, and nothing is deleted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, \
    TimestampType

from opinari.operators.requests import accepted_records, score_requests
from opinari.sources.log import read_resolved, write_attempt, write_batch
from opinari.streaming.inbox import _trigger, writer_name

REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType(), True),
    StructField("received_at", TimestampType(), True),
    StructField("client", StringType(), True),
    StructField("body", StringType(), True),
])


def read_request_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of request rows landing in ``folder``, as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def start_request_stream(requests: DataFrame, model: PipelineModel, results_path: str,
                         log_path: str, checkpoint: str, available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Validate, score and log a stream of request rows; restart-safe."""
    stream = writer_name(checkpoint, "requests")
    scored = score_requests(model, requests)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not write_attempt(batch, results_path, stream, batch_id):
                return
            write_batch(accepted_records(batch), log_path, "api", batch_id,
                        store_batch_id=False, folder=stream)
        finally:
            batch.unpersist()

    w = (scored.writeStream.foreachBatch(sink).outputMode("append")
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, processing_time).start()


RESULT_SCHEMA = StructType([
    StructField("request_id", LongType(), True),
    StructField("text", StringType(), True),
    StructField("sentiment", StringType(), True),
    StructField("confidence", DoubleType(), True),
    StructField("error", StringType(), True),
])


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """All request results written so far (a replayed batch counts once)."""
    return read_resolved(spark, results_path, RESULT_SCHEMA)
