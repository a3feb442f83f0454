"""Intermediate tables and size-checked broadcasts shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import materialize

BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return the stored table.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    return materialize(df, name)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table of few rows; leave a larger one to a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
