"""The real-time recommender as one Structured Streaming query.

log lines -> marked payloads -> typed events -> per-user recent queue
(state store) -> ``foreachBatch``: candidates and priorities for the users
triggered in the batch -> versioned list folders.

Per micro-batch, for each user in it, the user's largest-seq event triggers
scoring against the newest ``k`` queue entries, with seen movies being the
user's stored ratings plus every event of theirs so far (each batch's rated
pairs are persisted for that).  The user's list is then replaced whole, by
an empty list when nothing survives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import realtime, similarity
from reelrank.session import materialize
from reelrank.sources.user_buckets import ratings_of
from reelrank.streaming import versioned
from reelrank.streaming.recent_state import track_for_online

SEEN_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                            T.StructField("item_id", T.LongType())])
UPDATED_SCHEMA = T.StructType([T.StructField("user_id", T.LongType())])
LIST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _earliest_per_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "item_id").agg(F.min("batch_id").alias("batch_id"))


def _compact_lists(spark: SparkSession, out_dir: str, upto: int) -> None:
    """Fold the list versions into each user's latest one, then the record of who was updated."""
    updated = os.path.join(out_dir, "updated")
    latest = versioned.latest_per_key(
        versioned.read_batches(spark, updated, UPDATED_SCHEMA, before=upto + 1, compacted_below=upto),
        ["user_id"])
    versioned.compact(spark, os.path.join(out_dir, "lists"), LIST_SCHEMA, upto,
                      lambda rows: rows.join(latest, ["user_id", "batch_id"]))
    versioned.compact(spark, updated, UPDATED_SCHEMA, upto,
                      lambda rows: versioned.latest_per_key(rows, ["user_id"]))


def _score_batch(ratings: DataFrame, vector_pairs: DataFrame, members: DataFrame, out_dir: str,
                 n: int, min_sim: float, compact_every: int, rating_buckets: int | None):
    seen_root = os.path.join(out_dir, "seen")
    lists_root = os.path.join(out_dir, "lists")
    updated_root = os.path.join(out_dir, "updated")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            versioned.write_batch(batch.filter(F.col("kind") == "seen")
                                  .select("user_id", "item_id"), seen_root, batch_id)
            triggers = batch.filter(F.col("kind") == "trigger").select("user_id", "item_id")
            history = batch.filter(F.col("kind") == "history").select("user_id", "item_id", "score")
            users = triggers.select("user_id")
            streamed = (versioned.read_batches(spark, seen_root, SEEN_SCHEMA,
                                               before=int(batch_id) + 1)
                        .select("user_id", "item_id"))
            rated = ratings_of(ratings, users, rating_buckets).select("user_id", "item_id")
            seen = (rated.unionByName(streamed)
                    .join(users, "user_id", "left_semi"))
            edges = similarity.expand_vector_pairs(
                vector_pairs, members, left_ids=realtime.trigger_reach(triggers, seen, n))
            cands = materialize(realtime.online_candidates(triggers, edges, seen, n=n))
            cand_edges = similarity.expand_asked_pairs(
                vector_pairs, members, realtime.compared_movies(cands, history))
            lists = realtime.online_priority(cands, history, cand_edges, min_sim=min_sim)
            versioned.write_batch(lists.select("user_id", "rank", "item_id", "score"),
                                  lists_root, batch_id)
            versioned.write_batch(users, updated_root, batch_id)
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                versioned.compact(spark, seen_root, SEEN_SCHEMA, batch_id, _earliest_per_pair)
                _compact_lists(spark, out_dir, int(batch_id))
        finally:
            batch.unpersist()
    return process


def start_online_recommendations(lines: DataFrame, ratings: DataFrame, vector_pairs: DataFrame,
                                 members: DataFrame, out_dir: str, checkpoint: str,
                                 available_now: bool = False, interval: str = "2 seconds",
                                 capacity: int = 40, k: int = 20, n: int = 20,
                                 min_sim: float = 0.7, compact_every: int = 100,
                                 rating_buckets: int | None = None) -> StreamingQuery:
    """Start the real-time job over a stream of log lines.

    ``vector_pairs`` and ``members`` are the similarity model
    (``operators.similarity.sparse_vector_pairs``), loaded once at start.
    Give ``rating_buckets`` where ``ratings`` come from ``user_buckets.store_by_user``:
    a micro-batch then reads only the folders of its users.
    """
    events = realtime.rating_events_from_log(lines)
    tracked = track_for_online(events, capacity=capacity, k=k)
    writer = (tracked.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_score_batch(ratings, vector_pairs, members, out_dir, n, min_sim,
                                         compact_every, rating_buckets)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def current_lists(spark, out_dir: str) -> DataFrame:
    """Each user's latest list: the list of the last batch that updated the user.

    Users whose latest list is empty have no rows.
    """
    updated = versioned.read_batches(spark, os.path.join(out_dir, "updated"), UPDATED_SCHEMA)
    latest = versioned.latest_per_key(updated, ["user_id"])
    lists = versioned.read_batches(spark, os.path.join(out_dir, "lists"), LIST_SCHEMA)
    return lists.join(latest, ["user_id", "batch_id"]).drop("batch_id")
