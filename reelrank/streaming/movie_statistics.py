"""Each movie's rating count and average, kept current from the live rating stream.

A micro-batch merges its events into the ratings and learns for every touched
(user, movie) pair the score before and after.  A movie's new totals are its totals
before the batch plus these differences, so a re-rating moves the average but not
the count, and no stored rating of an untouched pair is read again.  Totals are
written per batch from earlier batches only, which makes a replay a no-op.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.maintenance import collapse_ratings
from reelrank.streaming import versioned
from reelrank.streaming.upsert import start_rating_upserts

TOTALS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("total", T.DoubleType()),
])


def _locations(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "stored_totals"), os.path.join(out_dir, "totals")


def _store_base(base: DataFrame, location: str) -> None:
    if not versioned.path_exists(base.sparkSession, os.path.join(location, "_SUCCESS")):
        (collapse_ratings(base).groupBy("item_id")
         .agg(F.count("*").alias("count"), F.sum("score").alias("total"))
         .repartitionByRange("item_id").write.mode("overwrite").parquet(location))


def _latest_totals(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Totals of every movie: of the last batch that touched it, else those of the stored ratings."""
    stored, live = _locations(out_dir)
    latest = (versioned.read_batches(spark, live, TOTALS_SCHEMA, before=before).groupBy("item_id")
              .agg(F.max(F.struct("batch_id", "count", "total")).alias("last"))
              .select("item_id", "last.count", "last.total"))
    base = spark.read.schema(TOTALS_SCHEMA).parquet(stored)
    return base.join(latest.select("item_id"), "item_id", "left_anti").unionByName(latest)


def _update_totals(out_dir: str, compact_every: int):
    def update(merged: DataFrame, batch_id: int) -> None:
        spark = merged.sparkSession
        _, live = _locations(out_dir)
        changes = merged.groupBy("item_id").agg(
            F.count_if(F.col("before").isNull()).alias("added"),
            F.sum(F.col("score") - F.coalesce("before", F.lit(0.0))).alias("moved"))
        current = _latest_totals(spark, out_dir, before=batch_id).join(changes.select("item_id"), "item_id", "left_semi")
        versioned.write_batch(changes.join(current, "item_id", "left").select(
            "item_id", (F.coalesce("count", F.lit(0)) + F.col("added")).alias("count"),
            (F.coalesce("total", F.lit(0.0)) + F.col("moved")).alias("total")), live, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            versioned.compact(spark, live, TOTALS_SCHEMA, batch_id,
                              lambda rows: versioned.latest_rows(rows, ["item_id"]))
    return update


def start_movie_statistics(events: DataFrame, base: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = False, interval: str = "2 seconds",
                           compact_every: int = 100, rating_buckets: int | None = None) -> StreamingQuery:
    """Start keeping the statistics of ``base`` (the stored ratings) current from ``events``.

    The merged ratings are kept too; ``upsert.current_ratings`` reads them from the same
    folder.  ``rating_buckets`` is as for ``upsert.start_rating_upserts``.
    """
    _store_base(base, _locations(out_dir)[0])
    return start_rating_upserts(events, base, out_dir, checkpoint, available_now, interval, compact_every,
                                rating_buckets, on_merged=_update_totals(out_dir, compact_every))


def current_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """``item_id, count, score`` (the mean) of every rated movie as of the last finished batch."""
    return _latest_totals(spark, out_dir).select(
        "item_id", "count", (F.col("total") / F.col("count")).alias("score"))
