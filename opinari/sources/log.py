"""The prediction log: a Parquet table that stream jobs and on-demand scoring append to.

Layout under the log root::

    <root>/<writer>/batch-<n>/attempt-<k>-<id>/part-*.parquet   a stream micro-batch
    <root>/<writer>/append-<id>/part-*.parquet                  an on-demand append
    <root>/_compacted/<g>/rows/part-*.parquet                   the log merged into few files
    <root>/_compacted/<g>/<writer>/...                          what was written since

Every write goes to a hidden folder first and is then renamed, so readers see all of it
or nothing. A micro-batch that is written again is a new attempt, and readers take each
batch's last attempt only. Which one that is comes from the file list that the scan itself
uses, so a replay that ends while the log is read neither hides a batch nor repeats it.
Nothing is deleted: superseded attempts and files from before a compaction are skipped,
and may be removed once no reader uses them. A plain Parquet file or folder with the same
columns reads the same way. A stream writer's name should be tied to its checkpoint,
because batch numbers restart with a new checkpoint.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

LOG_SCHEMA = StructType([
    StructField("prediction_id", StringType(), True),
    StructField("text", StringType(), True),
    StructField("sentiment", StringType(), True),
    StructField("confidence", DoubleType(), True),
    StructField("scored_at", TimestampType(), True),
    StructField("writer", StringType(), True),
    StructField("batch_id", LongType(), True),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

_WRITER_NAME = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_.-]*$")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log under its fixed schema; a log never written reads as empty."""
    return read_resolved(spark, path, LOG_SCHEMA)


def read_resolved(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_batch` / :func:`append_records` style
    writers: every file, except batch attempts superseded by a later one."""
    return _with_batches(spark, path, schema).select(*schema.fieldNames())


# "<writer>/batch-<n>" and "attempt-<k>-<id>" of a data file's path.
_ATTEMPT_OF_FILE = r"([^/]+/batch-[0-9]+)/(attempt-[^/]+)/[^/]+$"
# In compacted files: the batch folder that a record came from, null for appends.
_BATCH = "__batch"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its class of paths."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def _current_root(spark: SparkSession, root: str) -> str:
    """The folder to read and to write: that of the last compaction, if there was one."""
    fs, to_path = _file_system(spark, root)
    done = fs.globStatus(to_path(f"{root.rstrip('/')}/_compacted/*/rows")) or []
    numbers = [s.getPath().getParent().getName() for s in done]
    return f"{root.rstrip('/')}/_compacted/{max(numbers)}" if numbers else root


def _with_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records that count, with the batch folder of each as ``__batch``."""
    stored = StructType([*schema.fields, StructField(_BATCH, StringType())])
    try:
        df = (spark.read.schema(stored).option("recursiveFileLookup", "true")
              .parquet(_current_root(spark, path)))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], stored)
    # One call for the scan's whole file list, however many files there are.
    files = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles())
    attempts = set(re.findall(_ATTEMPT_OF_FILE, files, re.MULTILINE))
    last: dict[str, str] = {}
    for batch, attempt in sorted(attempts):
        last[batch] = attempt
    stale = [f"{b}/{a}" for b, a in attempts if last[b] != a]

    # Only the end of the path, from its start: a search through all of it takes longer for each
    # record than everything else.
    end = F.substring_index("_metadata.file_path", "/", -4)
    if stale:
        attempt = F.concat_ws("/", *(F.regexp_extract(end, f"^{_ATTEMPT_OF_FILE}", i) for i in (1, 2)))
        df = df.where(~attempt.isin(stale))
    own = F.regexp_extract(end, f"^{_ATTEMPT_OF_FILE}", 1) if last else F.lit("")
    df = df.select(*schema.fieldNames(), F.col(_BATCH).alias("__merged"),
                   F.coalesce(_BATCH, F.when(own != "", own)).alias(_BATCH))
    if last and re.search(r"/_compacted/[0-9]+/rows/[^/]+$", files, re.MULTILINE):
        # A batch written again since the compaction replaces its merged records.
        again = spark.createDataFrame([(b,) for b in last], "__merged string")
        df = df.join(again, "__merged", "left_anti")
    return df.drop("__merged")


def _publish(df: DataFrame, target: str) -> None:
    """Write ``df`` so that the folder ``target`` appears at once and whole."""
    parent, name = target.rsplit("/", 1)
    hidden = f"{parent}/_writing-{name}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(hidden)
    fs, to_path = _file_system(df.sparkSession, parent)
    if fs.exists(to_path(target)) or not fs.rename(to_path(hidden), to_path(target)):
        raise OSError(f"could not rename {hidden} to {target}")


def compact_log(spark: SparkSession, path: str, rows_per_file: int = 5_000_000) -> bool:
    """Merge the log's files into few, each of about ``rows_per_file`` records of one time.

    No record changes, and copies that replays left stay. Readers may go on meanwhile; no
    writer may be active. A compaction that stops midway leaves the log as it was. Files
    from before stay where they are but are no longer listed. Returns whether the log had
    any records to merge.
    """
    rows = _with_batches(spark, path, LOG_SCHEMA)
    n = rows.count()
    if not n:
        return False
    done = re.search(r"/_compacted/([0-9]+)$", _current_root(spark, path))
    number = int(done[1]) + 1 if done else 1
    _publish(rows.repartitionByRange(-(-n // rows_per_file), "scored_at", "prediction_id"),
             f"{path.rstrip('/')}/_compacted/{number:06d}/rows")
    return True


def new_prediction_id() -> Column:
    """A fresh id per row: a random UUID without dashes (32 lower-case hex digits)."""
    return F.regexp_replace(F.expr("uuid()"), "-", "")


def prediction_records(scored: DataFrame, text_col: str = "text",
                       sentiment_col: str = "sentiment", confidence_col: str = "confidence",
                       scored_at: Column | None = None,
                       prediction_id: Column | None = None) -> DataFrame:
    """Shape scored rows into log records: id, original text, label, confidence, time.

    The input's true label and other columns are dropped. The id and time default to
    a new UUID and the current time (UTC-based instants); callers may supply both.
    """
    return scored.select(
        (prediction_id if prediction_id is not None else new_prediction_id())
        .alias("prediction_id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(sentiment_col).cast("string").alias("sentiment"),
        F.coalesce(F.col(confidence_col).cast("double"), F.lit(0.0)).alias("confidence"),
        (scored_at if scored_at is not None else F.current_timestamp()).alias("scored_at"),
    )


def _check_writer(writer: str) -> str:
    if not _WRITER_NAME.match(writer):
        raise ValueError(f"invalid writer name {writer!r}")
    return writer


def _as_log_rows(records: DataFrame, writer: str, batch_id: int | None) -> DataFrame:
    return records.select(
        "prediction_id", "text", "sentiment", "confidence", "scored_at",
        F.lit(writer).alias("writer"),
        F.lit(batch_id).cast("bigint").alias("batch_id"))


def append_records(records: DataFrame, log_path: str, writer: str = "api") -> str:
    """Append records (see :func:`prediction_records`) as a new folder of the log.

    Existing log files are never rewritten. Returns the folder written.
    """
    root = _current_root(records.sparkSession, log_path).rstrip("/")
    folder = f"{root}/{_check_writer(writer)}/append-{uuid.uuid4().hex}"
    _publish(_as_log_rows(records, writer, None), folder)
    return folder


def write_attempt(df: DataFrame, root: str, key: str, batch_id: int,
                  check_empty: bool = True) -> bool:
    """Write ``df`` as a new attempt of ``<root>/<key>/batch-<n>``; nothing if empty.

    Read such folders with :func:`read_resolved`: only the last attempt
    of each batch counts, so writing a batch again replaces it for readers while
    nothing is deleted. Callers that know ``df`` is not empty pass
    ``check_empty=False`` to save a job.
    """
    if check_empty and df.isEmpty():
        return False
    root = _current_root(df.sparkSession, root).rstrip("/")
    batch = f"{root}/{_check_writer(key)}/batch-{int(batch_id):012d}"
    fs, to_path = _file_system(df.sparkSession, root)
    earlier = fs.globStatus(to_path(f"{batch}/attempt-*")) or []
    number = max((int(s.getPath().getName().split("-")[1]) for s in earlier), default=0) + 1
    _publish(df, f"{batch}/attempt-{number:015d}-{uuid.uuid4().hex[:8]}")
    return True


def write_batch(records: DataFrame, log_path: str, writer: str, batch_id: int,
                store_batch_id: bool = True, folder: str | None = None,
                check_empty: bool = True) -> bool:
    """Write one stream micro-batch of log records (see :func:`write_attempt`).

    ``folder`` keys the batch folder (default: the writer name), for several
    streams logging under one writer name such as ``api``. With ``store_batch_id``
    false the records carry a null batch id. Returns whether anything was written.
    """
    rows = _as_log_rows(records, writer, int(batch_id) if store_batch_id else None)
    return write_attempt(rows, log_path, folder or writer, batch_id, check_empty)
