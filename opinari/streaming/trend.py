"""Keep an hourly sentiment trend per calling application up to date while requests arrive.

Requests count in the hour in which they were sent, however late they arrive, so the stream
keeps the totals of all hours as its state: a row per hour, application and sentiment. Each
micro-batch writes the totals that it changed. The stream's checkpoint and the batch numbers
in the table see to it that a restart counts no request twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, \
    TimestampType

from opinari.functions.requests import request_text
from opinari.operators import model as M
from opinari.operators.reports import utc_bucket
from opinari.sources.log import read_resolved, write_attempt
from opinari.streaming.inbox import _trigger, writer_name

KEY = ["hour", "client", "sentiment"]
# Decimals add up to the same sum in any order.
TREND_SCHEMA = StructType([
    StructField("hour", TimestampType()), StructField("client", StringType()),
    StructField("sentiment", StringType()), StructField("n", LongType()),
    StructField("confidence", DecimalType(38, 18)), StructField("stream", StringType()),
    StructField("batch", LongType())])


def trend_totals(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Accepted requests per UTC hour, client (null is one too) and sentiment, with the sum of
    their confidences. ``requests`` may be a stream; rejected ones don't count."""
    rows = requests.select(utc_bucket(F.col("received_at"), "hour").alias("hour"), "client",
                           request_text("body").alias("text")).where("text IS NOT NULL")
    return M.score(model, rows).groupBy(*KEY).agg(
        F.count("*").alias("n"), F.sum(F.col("confidence").cast("decimal(28,18)")).alias("confidence"))


def start_trend_stream(requests: DataFrame, model: PipelineModel, trend_path: str, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None
                       ) -> StreamingQuery:
    """Update the trend table at ``trend_path`` from a stream of request rows; read it with
    :func:`read_trend`. Several streams may share one table."""
    stream = writer_name(checkpoint, "trend")

    def sink(changed: DataFrame, batch: int) -> None:
        write_attempt(changed.withColumns({"stream": F.lit(stream), "batch": F.lit(batch).cast("long")}),
                      trend_path, stream, batch)

    w = (trend_totals(requests, model).writeStream.foreachBatch(sink).outputMode("update")
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, processing_time).start()


def read_trend(spark: SparkSession, trend_path: str) -> DataFrame:
    """The trend so far: hour, client, sentiment, n and avg_confidence."""
    last = F.max_by(F.struct("n", "confidence"), "batch").alias("last")
    totals = (read_resolved(spark, trend_path, TREND_SCHEMA).groupBy(*KEY, "stream").agg(last)
              .groupBy(*KEY).agg(F.sum("last.n").alias("n"), F.sum("last.confidence").alias("sum")))
    return totals.select(*KEY, "n", (F.col("sum").cast("double") / F.col("n")).alias("avg_confidence"))
