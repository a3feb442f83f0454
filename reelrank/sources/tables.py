"""Reading and writing stored tables.

Tables live as Parquet by default.  A stored table is replaced whole: it is
range-partitioned and sorted by its key before writing, so every file covers
a narrow key range and Parquet min/max statistics prune lookups by key.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelrank.session import releasing_shuffles


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str,
         columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table of a data folder, optionally projecting columns early."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Typed scan of a stored table in any format Spark can load.

    With a schema the reader never infers types, and the result carries
    exactly the declared columns and types.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(location)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_table(df: DataFrame, location: str, fmt: str = "parquet",
                cluster_by: Sequence[str] | None = None, num_files: int | None = None,
                options: dict[str, str] | None = None, mode: str = "overwrite") -> str:
    """Replace a stored table whole, with files ordered by ``cluster_by``.

    ``repartitionByRange`` samples the keys to cut balanced ranges, then each
    task sorts its range, so files are both key-ordered and key-disjoint.
    The default mode replaces what is stored at ``location``; pass
    ``mode="errorifexists"`` to refuse instead.
    """
    out = df
    if cluster_by:
        out = (out.repartitionByRange(num_files, *cluster_by) if num_files
               else out.repartitionByRange(*cluster_by))
        out = out.sortWithinPartitions(*cluster_by)
    with releasing_shuffles(df.sparkSession):
        out.write.mode(mode).format(fmt).options(**(options or {})).save(location)
    return location


def write_search_documents(docs: DataFrame, location: str, id_col: str = "item_id",
                           fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Overwrite the search corpus with one document per id.

    If the input repeats an id, the copy with the smallest remaining
    columns wins, so the corpus stays keyed.
    """
    from pyspark.sql import functions as F
    others = [c for c in docs.columns if c != id_col]
    one_per_id = (docs.groupBy(id_col)
                  .agg(F.min(F.struct(*others)).alias("_doc"))
                  .select(id_col, "_doc.*"))
    return write_table(one_per_id, location, fmt=fmt, cluster_by=[id_col], options=options)
