"""Access to the tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinari.sources.log import read_log


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's prediction log under the log's fixed schema."""
    return read_log(spark, table_path(data_dir, "prediction_log"))
