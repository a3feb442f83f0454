"""Intermediate tables: what they hold and what they leave behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from reelrank.session import CLEANUP_CONF, materialize


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = disk.getAllFiles().mkString("\n").split("\n")
    return {name for name in names if "shuffle_" in name and name.endswith(".data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(CLEANUP_CONF, None)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).agg(F.count("*").alias("n"))
    table = materialize(counts)
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP_CONF, None) == setting
    assert table.count() == 100 and table.where("n <> 100").isEmpty()
