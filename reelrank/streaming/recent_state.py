"""Per-user recent-ratings queues as streaming state.

Each user's state is a queue of at most ``capacity`` entries, newest first
by arrival order ``seq``.  Events of a micro-batch are pushed in ``seq`` order
(rows arrive unordered) and the oldest entries are evicted at capacity.
Readers see the newest ``k``.  The state lives in Spark's checkpointed state
store, so a restarted query resumes it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.streaming import versioned

QUEUE_STATE = T.StructType([
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("seqs", T.ArrayType(T.LongType())),
])

RECENT_OUTPUT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

# The online job also needs the batch's trigger and rated pairs per user.
ONLINE_OUTPUT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])


def push_events(queue: pd.DataFrame, events: Iterator[pd.DataFrame],
                capacity: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Push a batch's events onto a queue; return ``(new queue, batch events)``.

    The queue never holds more than ``capacity`` rows, even while the batch
    is consumed chunk by chunk, so memory is bounded for any account.  The
    batch events returned keep only what the caller needs: at most
    ``capacity`` newest rows plus one row per distinct item.
    """
    seen_items = []
    newest = None
    for chunk in events:
        chunk = chunk[["item_id", "score", "seq"]]
        seen_items.append(chunk["item_id"].drop_duplicates())
        top = chunk.nlargest(1, "seq")
        newest = top if newest is None else pd.concat([newest, top]).nlargest(1, "seq")
        queue = pd.concat([queue, chunk], ignore_index=True).nlargest(capacity, "seq")
    queue = queue.sort_values("seq", ascending=False, kind="stable").reset_index(drop=True)
    items = (pd.concat(seen_items).drop_duplicates() if seen_items
             else pd.Series([], dtype="int64"))
    return queue, pd.DataFrame({"items": [items.to_numpy()], "newest": [newest]})


def _load_queue(state: GroupState) -> pd.DataFrame:
    if state.exists:
        items, scores, seqs = state.get
        return pd.DataFrame({"item_id": pd.Series(items, dtype="int64"),
                             "score": pd.Series(scores, dtype="float64"),
                             "seq": pd.Series(seqs, dtype="int64")})
    return pd.DataFrame({"item_id": pd.Series([], dtype="int64"),
                         "score": pd.Series([], dtype="float64"),
                         "seq": pd.Series([], dtype="int64")})


def _save_queue(state: GroupState, queue: pd.DataFrame) -> None:
    state.update((queue["item_id"].astype("int64").tolist(),
                  queue["score"].astype("float64").tolist(),
                  queue["seq"].astype("int64").tolist()))


def _recent_update(capacity: int, k: int):
    def update(key, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        queue, _ = push_events(_load_queue(state), events, capacity)
        _save_queue(state, queue)
        top = queue.head(k)
        yield pd.DataFrame({"user_id": [int(key[0])] * len(top),
                            "position": list(range(1, len(top) + 1)),
                            "item_id": top["item_id"].astype("int64").tolist(),
                            "score": top["score"].astype("float64").tolist(),
                            "seq": top["seq"].astype("int64").tolist()})
    return update


def track_recent_ratings(events: DataFrame, capacity: int = 40, k: int = 20) -> DataFrame:
    """Stream of each updated user's newest ``k`` entries after every micro-batch."""
    return (events.select("user_id", "item_id", "score", "seq")
            .groupBy("user_id")
            .applyInPandasWithState(_recent_update(capacity, k), RECENT_OUTPUT, QUEUE_STATE,
                                    "update", GroupStateTimeout.NoTimeout))


def _online_update(capacity: int, k: int):
    def update(key, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user = int(key[0])
        queue, batch = push_events(_load_queue(state), events, capacity)
        _save_queue(state, queue)
        top = queue.head(k)
        rows = [pd.DataFrame({"user_id": user, "kind": "history",
                              "position": list(range(1, len(top) + 1)),
                              "item_id": top["item_id"].astype("int64").tolist(),
                              "score": top["score"].astype("float64").tolist(),
                              "seq": top["seq"].astype("int64").tolist()})]
        newest = batch["newest"].iat[0]
        if newest is not None and len(newest):
            rows.append(pd.DataFrame({"user_id": [user], "kind": ["trigger"], "position": [1],
                                      "item_id": [int(newest["item_id"].iat[0])],
                                      "score": [float(newest["score"].iat[0])],
                                      "seq": [int(newest["seq"].iat[0])]}))
        items = batch["items"].iat[0]
        rows.append(pd.DataFrame({"user_id": user, "kind": "seen", "position": 0,
                                  "item_id": pd.Series(items, dtype="int64"),
                                  "score": 0.0, "seq": 0}))
        out = pd.concat(rows, ignore_index=True)
        yield out.astype({"user_id": "int64", "position": "int32", "item_id": "int64",
                          "score": "float64", "seq": "int64"})
    return update


def track_for_online(events: DataFrame, capacity: int = 40, k: int = 20) -> DataFrame:
    """Per updated user and micro-batch: history (newest ``k``), trigger and rated items.

    ``kind`` is 'history', 'trigger' (the batch's largest-seq event) or
    'seen' (each distinct item the user rated in the batch).
    """
    return (events.select("user_id", "item_id", "score", "seq")
            .groupBy("user_id")
            .applyInPandasWithState(_online_update(capacity, k), ONLINE_OUTPUT, QUEUE_STATE,
                                    "update", GroupStateTimeout.NoTimeout))


def current_snapshots(snapshots: DataFrame, key: str = "user_id") -> DataFrame:
    """From per-batch snapshots, each key's rows of the latest batch that emitted it."""
    return versioned.latest_rows(snapshots, [key]).drop("batch_id")


def start_recent_ratings(events: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = False, capacity: int = 40, k: int = 20,
                         compact_every: int = 100):
    """Start the recent-ratings tracker; each batch's snapshots go to a versioned folder."""
    snapshots = os.path.join(out_dir, "snapshots")

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_batch(batch, snapshots, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            versioned.compact(batch.sparkSession, snapshots, RECENT_OUTPUT, batch_id,
                              lambda rows: versioned.latest_rows(rows, ["user_id"]))

    writer = (track_recent_ratings(events, capacity, k).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="2 seconds")
    return writer.start()


def current_recent_ratings(spark, out_dir: str) -> DataFrame:
    """Each user's newest entries as of the last batch that touched the user."""
    snaps = versioned.read_batches(spark, os.path.join(out_dir, "snapshots"), RECENT_OUTPUT)
    return current_snapshots(snaps)
