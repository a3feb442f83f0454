"""Per-batch versioned folders: the sink that makes ``foreachBatch`` idempotent.

Batch ``b`` writes its rows to ``<root>/batch_id=b``, replacing whatever a
previous attempt of the same batch wrote; readers take, per key, the rows of
the latest batch that touched the key.  Nothing is ever deleted in place, so
an executor or driver lost mid-batch leaves the previous versions intact.

A long-running stream would otherwise read ever more small folders, so every
few batches the folders are folded into ``<root>/_compacted/upto=b`` (a name
Spark's file listing skips); readers then take the newest compaction plus the
batches after it.  A compaction is itself an idempotent overwrite.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(batch_id)}")


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a location exists, asked through Hadoop's file system layer (any scheme)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows; a replay of the same batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _numbered(spark: SparkSession, location: str, prefix: str) -> list[int]:
    """Numbers of the folders named ``prefix`` and a number, in order; none are opened."""
    if not path_exists(spark, location):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))


def _newest_compaction(spark: SparkSession, root: str, below: float) -> int | None:
    location = os.path.join(root, "_compacted")
    for upto in reversed(_numbered(spark, location, "upto=")):
        if upto < below and path_exists(spark, os.path.join(location, f"upto={upto}", "_SUCCESS")):
            return upto
    return None


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None, compacted_below: int | None = None) -> DataFrame:
    """The rows of every batch under ``root`` before ``before`` (all batches by default).

    Reads the newest completed compaction below ``before`` (and below
    ``compacted_below`` when given) and the batch folders after it, without
    opening older ones; rows keep the ``batch_id`` that wrote them.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    limit = math.inf if before is None else int(before)
    newest = _newest_compaction(
        spark, root, limit if compacted_below is None else min(limit, int(compacted_below)))
    parts = []
    if newest is not None:
        parts.append(spark.read.schema(full).parquet(os.path.join(root, "_compacted", f"upto={newest}")))
    later = [batch_path(root, number) for number in _numbered(spark, root, "batch_id=")
             if number < limit and (newest is None or number > newest)]
    if later:
        parts.append(spark.read.schema(full).option("basePath", root).parquet(*later))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)


def compact(spark: SparkSession, root: str, schema: T.StructType, upto: int,
            shrink=None) -> None:
    """Fold every batch up to ``upto`` into one compaction, optionally reduced.

    ``shrink`` maps the rows (with ``batch_id``) to the rows worth keeping,
    for example the latest row per key or distinct pairs; it must keep the
    ``batch_id`` column.
    """
    # Never read the compaction being replaced: build only from older ones.
    rows = read_batches(spark, root, schema, before=int(upto) + 1, compacted_below=int(upto))
    if shrink is not None:
        rows = shrink(rows)
    rows.write.mode("overwrite").parquet(os.path.join(root, "_compacted", f"upto={int(upto)}"))


def latest_per_key(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the batch id of the latest version that touched it."""
    return versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows of the latest batch that holds it."""
    return rows.join(latest_per_key(rows, keys), [*keys, "batch_id"])
