"""Merging live rating events into the stored ratings, batch by batch.

Each micro-batch writes a delta version holding the merged rows of the
(user, item) pairs it touched, with the ordering key of the last applied
event, so a later batch can tell a late event from a newer one.  A replayed
batch rewrites its own delta from the same inputs (only earlier deltas are
read), which makes it a no-op.  The current table is the stored table with
each touched pair replaced by its latest delta row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.maintenance import collapse_ratings
from reelrank.sources.user_buckets import ratings_of
from reelrank.streaming import versioned

DELTA_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("ev_ts", T.LongType()),
    T.StructField("ev_seq", T.LongType()),
    T.StructField("from_base", T.BooleanType()),
    T.StructField("before", T.DoubleType()),
])

PAIR = ["user_id", "item_id"]


def _latest_deltas(deltas: DataFrame) -> DataFrame:
    cols = [c for c in DELTA_SCHEMA.fieldNames() if c not in PAIR]
    return (deltas.groupBy(*PAIR)
            .agg(F.max(F.struct("batch_id", *cols)).alias("_d"))
            .select(*PAIR, *[F.col(f"_d.{c}").alias(c) for c in cols]))


def merge_events(current: DataFrame, events: DataFrame) -> DataFrame:
    """Apply one batch of events to the current rows of the pairs they touch.

    ``before`` is a pair's score until then, null for a new pair.
    """
    incoming = (events.groupBy(*PAIR)
                .agg(F.max(F.struct("ts", "seq", "score")).alias("_last"),
                     F.min("ts").alias("_first_ts")))
    cur = current.select(*PAIR, F.col("score").alias("_score"), F.col("ts").alias("_ts"),
                         "ev_ts", "ev_seq", "from_base")
    joined = incoming.join(cur, PAIR, "left")
    newer = (F.col("ev_ts").isNull()
             | (F.struct(F.col("_last.ts"), F.col("_last.seq"))
                > F.struct(F.col("ev_ts"), F.col("ev_seq"))))
    from_base = F.coalesce("from_base", F.lit(False))
    return joined.select(
        *PAIR,
        F.when(newer, F.col("_last.score")).otherwise(F.col("_score")).alias("score"),
        F.when(from_base, F.col("_ts"))
        .otherwise(F.least(F.col("_ts"), F.col("_first_ts"))).alias("ts"),
        F.when(newer, F.col("_last.ts")).otherwise(F.col("ev_ts")).alias("ev_ts"),
        F.when(newer, F.col("_last.seq")).otherwise(F.col("ev_seq")).alias("ev_seq"),
        from_base.alias("from_base"), F.col("_score").alias("before"))


def _latest_rows(rows: DataFrame) -> DataFrame:
    cols = [c for c in DELTA_SCHEMA.fieldNames() if c not in PAIR]
    return (rows.groupBy(*PAIR).agg(F.max(F.struct("batch_id", *cols)).alias("_d"))
            .select(*PAIR, *[F.col(f"_d.{c}").alias(c) for c in ["batch_id"] + cols]))


def _merge_batch(base: DataFrame, delta_root: str, compact_every: int = 100,
                 rating_buckets: int | None = None,
                 on_merged: Callable[[DataFrame, int], None] | None = None):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select(*PAIR, "score", "ts", "seq").persist()
        try:
            touched = events.select(*PAIR).distinct()
            prior = _latest_deltas(
                versioned.read_batches(spark, delta_root, DELTA_SCHEMA, before=batch_id)
                .join(touched, PAIR, "left_semi")).drop("before")
            stored = (collapse_ratings(ratings_of(base, touched, rating_buckets).join(touched, PAIR, "left_semi"))
                      .join(prior.select(*PAIR), PAIR, "left_anti")
                      .withColumn("ev_ts", F.lit(None).cast("long"))
                      .withColumn("ev_seq", F.lit(None).cast("long"))
                      .withColumn("from_base", F.lit(True)))
            current = prior.unionByName(stored)
            versioned.write_batch(merge_events(current, events), delta_root, batch_id)
            if on_merged is not None:
                on_merged(spark.read.schema(DELTA_SCHEMA).parquet(versioned.batch_path(delta_root, batch_id)),
                          int(batch_id))
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                versioned.compact(spark, delta_root, DELTA_SCHEMA, batch_id, _latest_rows)
        finally:
            events.unpersist()
    return process


def start_rating_upserts(events: DataFrame, base: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = False, interval: str = "2 seconds",
                         compact_every: int = 100,
                         rating_buckets: int | None = None,
                         on_merged: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start merging a stream of rating events into ``base`` (the stored ratings).

    Give ``rating_buckets`` where ``base`` comes from ``user_buckets.store_by_user``:
    a micro-batch then reads only the folders of its users.  ``on_merged`` is called with
    the merged rows (``DELTA_SCHEMA``) and the number of every batch, again on a replay.
    """
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_batch(base, os.path.join(out_dir, "deltas"), compact_every,
                                         rating_buckets, on_merged)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def current_ratings(spark, base: DataFrame, out_dir: str) -> DataFrame:
    """The merged ratings table: stored pairs without events keep their collapsed row."""
    deltas = _latest_deltas(versioned.read_batches(spark, os.path.join(out_dir, "deltas"),
                                                   DELTA_SCHEMA))
    kept = collapse_ratings(base).join(deltas.select(*PAIR), PAIR, "left_anti")
    return kept.unionByName(deltas.select(*PAIR, "score", "ts"))
