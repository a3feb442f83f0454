"""Stored tables that change in one step.

A root folder holds the files of its tables and a series of numbered releases.  A
release is one small file that names the folders every table consists of, so
readers see all tables as they were before a change or all as they are after it,
and a job that fails midway publishes nothing.  Tables are divided into buckets by
a hash of their key: a change writes only the buckets it touches, and the next
release takes the others over as they are.  No file is ever changed or removed.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


def _file_system(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _newest(spark: SparkSession, root: str) -> int:
    files, folder = _file_system(spark, os.path.join(root, "releases"))
    if not files.exists(folder):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)


def current_release(spark: SparkSession, root: str) -> dict[str, dict]:
    """What the newest release says of each table: schema, key, bucket count and folders; empty before the first."""
    number = _newest(spark, root)
    if not number:
        return {}
    location = os.path.join(root, "releases", f"{number}.json")
    return json.loads(spark.read.text(location, wholetext=True).first()[0])


def publish(spark: SparkSession, root: str, tables: Mapping[str, dict]) -> None:
    """Make written ``tables`` current, all together; others stay as they are.

    The release file is complete before it gets its name.  One job may publish at a time.
    """
    text = json.dumps(current_release(spark, root) | dict(tables))
    files, draft = _file_system(spark, os.path.join(root, "releases", f"_{uuid.uuid4().hex}"))
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    name = _file_system(spark, os.path.join(root, "releases", f"{_newest(spark, root) + 1}.json"))[1]
    if files.exists(name) or not files.rename(draft, name):
        raise RuntimeError(f"another job has just published {name}")


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _write(df: DataFrame, root: str, table: str, key: Sequence[str], buckets: int) -> dict[str, list[str]]:
    """Write rows into a new folder, sorted by key within buckets; returns the folder of each bucket it has."""
    folder = os.path.join(root, table, uuid.uuid4().hex)
    (df.withColumn(BUCKET, bucket_of(key, buckets)).repartitionByRange(BUCKET, *key)
     .sortWithinPartitions(BUCKET, *key).write.partitionBy(BUCKET).parquet(folder))
    files, path = _file_system(df.sparkSession, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return {name.partition("=")[2]: [os.path.join(folder, name)] for name in names if name.startswith(BUCKET)}


def write_whole(df: DataFrame, root: str, table: str, key: Sequence[str], buckets: int = 16) -> dict:
    """Write all rows of a table; pass the result to ``publish`` under the table's name.

    Choose so many ``buckets`` that a usual change touches few of them.
    """
    return {"schema": df.schema.jsonValue(), "key": list(key), "buckets": buckets,
            "folders": _write(df, root, table, key, buckets)}


def adopt(df: DataFrame, location: str, key: Sequence[str]) -> dict:
    """Take over a table stored elsewhere, in one bucket and without a copy; ``df`` is its content."""
    return {"schema": df.schema.jsonValue(), "key": list(key), "buckets": 1, "folders": {"0": [location]}}


def write_added(df: DataFrame, root: str, table: str, stored: dict) -> dict:
    """Write rows that a stored table gets in addition; its present files are taken over."""
    folders = dict(stored["folders"])
    for bucket, added in _write(df, root, table, stored["key"], stored["buckets"]).items():
        folders[bucket] = folders.get(bucket, []) + added
    return stored | {"folders": folders}


def read(spark: SparkSession, stored: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    """The rows of a stored table, or of some of its buckets."""
    schema = T.StructType.fromJson(stored["schema"])
    wanted = stored["folders"] if buckets is None else map(str, buckets)
    folders = [folder for bucket in wanted for folder in stored["folders"].get(bucket, [])]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of ``table`` in the newest release."""
    return read(spark, current_release(spark, root)[table])


def write_changed(spark: SparkSession, root: str, table: str, stored: dict, keys: DataFrame,
                  change: Callable[[DataFrame], DataFrame]) -> dict:
    """Write the buckets of a stored table that ``keys`` fall into anew, as ``change`` returns them.

    ``change`` gets all rows of those buckets, also of keys that do not change, and returns
    the rows they have from then on.  At most one number a bucket reaches the driver.
    """
    touched = keys.select(bucket_of(stored["key"], stored["buckets"]).alias(BUCKET)).distinct().collect()
    numbers = [row[BUCKET] for row in touched]
    if not numbers:
        return stored
    changed = _write(change(read(spark, stored, numbers)), root, table, stored["key"], stored["buckets"])
    others = {bucket: folders for bucket, folders in stored["folders"].items() if int(bucket) not in numbers}
    return stored | {"folders": others | changed}
