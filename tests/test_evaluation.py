"""Backtests of recommendation lists, and statistics kept by a stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_all
from reelrank.operators import maintenance
from reelrank.streaming.movie_statistics import current_statistics, start_movie_statistics
from reelrank.streaming.upsert import current_ratings
from tests.test_streaming import as_set, run_in_two_halves, staged


def test_ranks_run_through_all_tasks(spark):
    rows = rank_all(spark.range(0, 5000, 1, 7), [F.col("id").desc()]).collect()
    assert sorted((row["rank"], row["id"]) for row in rows) == [(n + 1, 4999 - n) for n in range(5000)]


@pytest.mark.parametrize("compact_every", [100, 2])
def test_statistics_stream_equals_batch(spark, sf_small, scratch_dir, compact_every):
    events = spark.read.parquet(f"{sf_small}/rating_events.parquet")
    base = spark.read.parquet(f"{sf_small}/ratings.parquet")
    folder, later = staged(spark, events, "seq", scratch_dir, parts=4, first=3)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run_in_two_halves(lambda stream: start_movie_statistics(stream, base, out, ck, available_now=True,
                                                            compact_every=compact_every),
                      folder, later, events.schema, spark)
    merged = maintenance.upsert_ratings(base, events)
    want = merged.groupBy("item_id").agg(F.count("*").alias("count"), F.avg("score").alias("score"))
    assert as_set(current_statistics(spark, out), want.columns) == as_set(want, want.columns)
    assert as_set(current_ratings(spark, base, out), merged.columns) == as_set(merged, merged.columns)


def test_a_replayed_batch_changes_nothing(spark, scratch_dir):
    from reelrank.streaming.movie_statistics import _locations, _store_base, _update_totals
    from reelrank.streaming.upsert import _merge_batch

    schema = "user_id long, item_id long, score double, ts long"
    base = spark.createDataFrame([(1, 9, 4.0, 5), (2, 9, 2.0, 5)], schema)
    _store_base(base, _locations(scratch_dir)[0])
    merge = _merge_batch(base, os.path.join(scratch_dir, "deltas"), on_merged=_update_totals(scratch_dir, 100))
    first = spark.createDataFrame([(1, 9, 5.0, 6, 1), (1, 9, 5.0, 6, 2)], f"{schema}, seq long")
    second = spark.createDataFrame([(3, 9, 2.0, 7, 3), (1, 9, 1.0, 4, 4)], f"{schema}, seq long")
    for number, batch in ((0, first), (0, first), (1, second), (1, second)):
        merge(batch, number)
    assert [tuple(row) for row in current_statistics(spark, scratch_dir).collect()] == [(9, 3, 3.0)]
