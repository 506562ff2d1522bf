"""Import a document store's dump of predictions into the prediction log.

A dump is one or more text files with a JSON document per line, as document databases export
them: ids as ``{"$oid": ...}`` and times as ``{"$date": ...}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.session import new_folder
from opinari.sources.log import append_records, prediction_records, read_log

DOCUMENT = ("_id struct<`$oid`:string>, texto_original string, sentimiento_predicho string, "
            "confianza double, timestamp struct<`$date`:string>, broken string")


def read_dump(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: log records of the dump's documents, and the lines that are no
    valid document, with their file.

    A document needs an id; a time that is given must be one. Blank lines are passed over.
    A missing confidence counts as 0, as it does in the log.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file")).where(
        "trim(value) != ''")
    doc = F.from_json("value", DOCUMENT, {"columnNameOfCorruptRecord": "broken"})
    date = F.col("doc.timestamp")["$date"]
    parsed = lines.withColumn("doc", doc).withColumn("time", F.try_to_timestamp(date))
    valid = (F.col("doc.broken").isNull() & F.col("doc._id")["$oid"].isNotNull()
             & (date.isNull() | F.col("time").isNotNull()))
    parsed = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    records = prediction_records(
        parsed.where("valid").select("doc.*", "time"), "texto_original", "sentimiento_predicho",
        "confianza", scored_at=F.col("time"), prediction_id=F.col("_id")["$oid"])
    return records, parsed.where("NOT valid").select("file", F.col("value").alias("line"))


def import_dump(spark: SparkSession, dump_path: str, log_path: str, rejected_path: str | None = None,
                writer: str = "import") -> DataFrame:
    """Append the dump's records that the log lacks, by id, and return the rejected lines.

    Nothing in the log is rewritten, and importing a dump again adds nothing. If the dump has an
    id more than once, the record with the earliest time is taken. The rejected lines are
    written to ``rejected_path``, a new folder by default.
    """
    records, rejected = read_dump(spark, dump_path)
    rejected_path = rejected_path or new_folder(spark, "rejected-lines")
    rejected.write.parquet(rejected_path)
    known = read_log(spark, log_path).select("prediction_id")
    fields = [c for c in records.columns if c != "prediction_id"]
    new = (records.join(known, "prediction_id", "left_anti").groupBy("prediction_id")
           .agg(F.min(F.struct("scored_at", *(c for c in fields if c != "scored_at"))).alias("r"))
           .select("prediction_id", "r.*"))
    if not new.isEmpty():
        append_records(new, log_path, writer)
    return spark.read.parquet(rejected_path)
