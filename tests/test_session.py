import time

from pyspark.sql import functions as F

from opinari.session import saved


def test_saved_rows_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for name in files.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before, setting = shuffles(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting_before = spark.conf.get(setting)
    rows = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(.1)
    assert not shuffles() - before
    assert rows.count() == 7 and spark.conf.get(setting) == setting_before
