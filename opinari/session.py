"""Where jobs keep the folders they create: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by all executors.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder. On a cluster the setting
    is required, because a machine-local folder is invisible to other hosts.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="opinari-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's outputs."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def with_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """What is built and run inside has the session's setting at this value."""
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """What is built and run inside leaves no shuffle files behind.

    Else they stay until the driver happens to collect its garbage, and the disk holds those of
    all steps of a job at once.
    """
    return with_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def saved(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder, without the shuffle files that they came from."""
    shared_folder(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint()
