"""Streams equal their batch forms for any micro-batch split and across a restart."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from reelrank.operators import maintenance
from reelrank.operators.ranking import recent_ratings
from reelrank.plans.streams import rating_log_filter_stream
from reelrank.sources.streams import read_line_stream
from reelrank.streaming.log_filter import rating_payloads, start_log_filter
from reelrank.sources.user_buckets import ratings_of, store_by_user
from reelrank.streaming import versioned
from reelrank.streaming.online import (LIST_SCHEMA, UPDATED_SCHEMA, _compact_lists, current_lists,
                                       )
from reelrank.streaming.upsert import _merge_batch, current_ratings, start_rating_upserts
from reelrank.streaming.recent_state import current_recent_ratings, start_recent_ratings


def write_parts(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest file first."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        out = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        os.replace(os.path.join(out, name), target)
        stamp = time.time() - 1000 + i
        os.utime(target, (stamp, stamp))


def as_set(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def run_in_two_halves(start, folder, later_parts, schema, spark):
    """Run over the files present, then add the rest and restart from the checkpoint."""
    stream = read_line_stream(spark, folder, "parquet", schema, file_glob="part-*.parquet",
                              max_files_per_trigger=1)
    start(stream).awaitTermination()
    for src, dst in later_parts:
        os.replace(src, dst)
    stream = read_line_stream(spark, folder, "parquet", schema, file_glob="part-*.parquet",
                              max_files_per_trigger=1)
    start(stream).awaitTermination()


def staged(spark, df, order_col, scratch, parts=4, first=2):
    folder = os.path.join(scratch, "in")
    stash = os.path.join(scratch, "stash")
    write_parts(df, stash, order_col, parts)
    os.makedirs(folder)
    files = sorted(f for f in os.listdir(stash) if f.startswith("part-"))
    for f in files[:first]:
        os.replace(os.path.join(stash, f), os.path.join(folder, f))
    later = [(os.path.join(stash, f), os.path.join(folder, f)) for f in files[first:]]
    return folder, later


def test_recent_ratings_stream_equals_batch(spark, sf_small, scratch_dir):
    events = spark.read.parquet(f"{sf_small}/rating_events.parquet")
    folder, later = staged(spark, events, "seq", scratch_dir)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run_in_two_halves(lambda s: start_recent_ratings(s, out, ck, available_now=True),
                      folder, later, events.schema, spark)
    cols = ["user_id", "position", "item_id", "score", "seq"]
    assert as_set(current_recent_ratings(spark, out), cols) == as_set(recent_ratings(events, 20), cols)


def test_log_filter_stream_equals_batch(spark, sf_small, scratch_dir):
    lines = spark.read.parquet(f"{sf_small}/log_lines.parquet")
    folder, later = staged(spark, lines, "offset", scratch_dir)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run_in_two_halves(lambda s: start_log_filter(s, out, ck, available_now=True),
                      folder, later, lines.schema, spark)
    got = spark.read.parquet(out)
    assert got.count() == got.select("offset").distinct().count()
    assert as_set(got, ["offset", "payload"]) == as_set(rating_payloads(lines), ["offset", "payload"])


def test_upsert_stream_equals_batch(spark, sf_small, scratch_dir):
    events = spark.read.parquet(f"{sf_small}/rating_events.parquet")
    base = spark.read.parquet(f"{sf_small}/ratings.parquet")
    # Made-up events: a late re-rating and a redelivery of a stored pair, split across batches.
    first = base.first()
    extra = spark.createDataFrame(
        [(10 ** 9, first["user_id"], first["item_id"], 0.5, first["ts"] + 10),
         (10 ** 9 + 1, first["user_id"], first["item_id"], 1.5, first["ts"] + 5),
         (10 ** 9 + 2, first["user_id"], first["item_id"], 0.5, first["ts"] + 10)],
        events.schema)
    events = events.unionByName(extra)
    folder, later = staged(spark, events, "seq", scratch_dir, parts=5, first=2)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run_in_two_halves(lambda s: start_rating_upserts(s, base, out, ck, available_now=True),
                      folder, later, events.schema, spark)
    cols = ["user_id", "item_id", "score", "ts"]
    want = maintenance.upsert_ratings(base, events)
    assert as_set(current_ratings(spark, base, out), cols) == as_set(want, cols)


def test_a_micro_batch_reads_only_its_users_ratings(spark, sf_small, scratch_dir):
    base = spark.read.parquet(f"{sf_small}/ratings.parquet")
    stored = store_by_user(base, os.path.join(scratch_dir, "by_user"), 16)
    users = base.select("user_id").distinct().orderBy("user_id").limit(2)
    found = ratings_of(stored, users, 16)
    assert len(found.inputFiles()) > 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [user_bucket" in plan.replace("isnotnull(user_bucket", "user_bucket")
    wanted = base.join(users, "user_id", "left_semi")
    assert as_set(found.join(users, "user_id", "left_semi"), base.columns) == as_set(wanted, base.columns)
    assert found.count() < base.count() / 2


def test_compacted_lists_equal_all_versions(spark, scratch_dir):
    # Made-up list versions: user 1 is replaced, user 2 emptied, user 3 new after the compaction.
    versions = [([(1, 1, 10, 0.5), (2, 1, 11, 0.4)], [1, 2]), ([(1, 1, 12, 0.9)], [1, 2]),
                ([(3, 1, 13, 0.7)], [3])]
    for batch_id, (rows, users) in enumerate(versions):
        versioned.write_batch(spark.createDataFrame(rows, LIST_SCHEMA), f"{scratch_dir}/lists", batch_id)
        versioned.write_batch(spark.createDataFrame([(u,) for u in users], UPDATED_SCHEMA),
                              f"{scratch_dir}/updated", batch_id)
    cols = ["user_id", "rank", "item_id", "score"]
    want = [(1, 1, 12, 0.9), (3, 1, 13, 0.7)]
    assert as_set(current_lists(spark, scratch_dir), cols) == want
    _compact_lists(spark, scratch_dir, 1)
    assert as_set(current_lists(spark, scratch_dir), cols) == want
    read = versioned.read_batches(spark, f"{scratch_dir}/lists", LIST_SCHEMA).inputFiles()
    assert not any("/batch_id=0/" in name or "/batch_id=1/" in name for name in read)


def test_replayed_batch_changes_nothing(spark, sf_small, scratch_dir):
    events = spark.read.parquet(f"{sf_small}/rating_events.parquet")
    base = spark.read.parquet(f"{sf_small}/ratings.parquet")
    merge = _merge_batch(base, os.path.join(scratch_dir, "deltas"))
    early, late = events.filter("seq % 2 = 0"), events.filter("seq % 2 = 1")
    merge(early, 0)
    merge(late, 1)
    cols = ["user_id", "item_id", "score", "ts"]
    once = as_set(current_ratings(spark, base, scratch_dir), cols)
    merge(late, 1)
    assert as_set(current_ratings(spark, base, scratch_dir), cols) == once
    assert once == as_set(maintenance.upsert_ratings(base, events), cols)


def test_compaction_keeps_results(spark, sf_small, scratch_dir):
    events = spark.read.parquet(f"{sf_small}/rating_events.parquet")
    base = spark.read.parquet(f"{sf_small}/ratings.parquet")
    merge = _merge_batch(base, os.path.join(scratch_dir, "deltas"), compact_every=2)
    parts = [events.filter(f"seq % 4 = {i}") for i in range(4)]
    for batch_id, part in enumerate(parts):
        merge(part, batch_id)
    assert os.path.isdir(os.path.join(scratch_dir, "deltas", "_compacted", "upto=2"))
    merge(parts[2], 2)
    cols = ["user_id", "item_id", "score", "ts"]
    assert as_set(current_ratings(spark, base, scratch_dir), cols) == \
        as_set(maintenance.upsert_ratings(base, events), cols)


def test_log_filter_reads_tables_of_one_and_of_several_files(spark, scratch_dir):
    # Log lines made up for the test.
    lines = spark.createDataFrame([(n, f"INFO MOVIE_RATING_PREFIX:{n}|7|4.0|9") for n in range(20)],
                                  "offset long, value string")
    whole, parts, empty = (os.path.join(scratch_dir, name) for name in ("whole", "parts", "empty"))
    write_parts(lines, os.path.join(parts, "log_lines.parquet"), "offset", 3)
    os.makedirs(whole)
    lines.toPandas().to_parquet(os.path.join(whole, "log_lines.parquet"))
    lines.where("offset < 0").write.parquet(os.path.join(empty, "log_lines.parquet"))
    wanted = [(n, f"{n}|7|4.0|9") for n in range(20)]
    for folder, rows in ((whole, wanted), (parts, wanted), (empty, [])):
        assert as_set(rating_log_filter_stream(spark, folder), ["offset", "payload"]) == rows
