"""Streaming jobs run over stored tables replayed as streams.

Each function starts its Structured Streaming query with an
``availableNow`` trigger (process everything there is, then stop), waits for
it, and returns the final state of its sink.  In production the same
``start_*`` functions run with a processing-time trigger over Kafka.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import similarity
from reelrank.session import scratch_location
from reelrank.sources.streams import read_table_stream
from reelrank.sources.tables import load
from reelrank.sources.user_buckets import store_by_user
from reelrank.streaming.log_filter import start_log_filter
from reelrank.streaming.movie_statistics import current_statistics, start_movie_statistics
from reelrank.streaming.online import current_lists, start_online_recommendations
from reelrank.streaming.recent_state import current_recent_ratings, start_recent_ratings
from reelrank.streaming.upsert import current_ratings, start_rating_upserts
from reelrank.plans.realtime import (RATING_LOG_FILTER_SQL, RECENT_RATINGS_SQL,
                                     PARSE_RATING_EVENTS_SQL, online_recommendations_sql)
from reelrank.plans.maintenance import RECORD_RATING_EVENTS_SQL

RATING_BUCKETS = 256


def _locations(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or scratch_location(spark, name)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def _ratings_for_stream(ratings: DataFrame, target: str, out_dir: str | None) -> tuple[DataFrame, int | None]:
    """The ratings a stream looks its users up in, and their number of buckets.

    A stream that keeps its folder for later runs divides them by user there once, so that
    a micro-batch reads only its users'.  A single run would pay for that copy and not use it.
    """
    if out_dir is None:
        return ratings, None
    return store_by_user(ratings, os.path.join(target, "ratings_by_user"), RATING_BUCKETS), RATING_BUCKETS


def rating_log_filter_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The log filter job: marked log lines to a payload stream; returns the published payloads."""
    target, checkpoint = _locations(spark, "log_filter", out_dir)
    lines = read_table_stream(spark, data_dir, "log_lines", max_files_per_trigger)
    start_log_filter(lines, target, checkpoint, available_now=True).awaitTermination()
    return spark.read.schema("offset long, payload string").parquet(target)


RATING_LOG_FILTER_STREAM_SQL = RATING_LOG_FILTER_SQL


def track_recent_ratings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user recent-ratings queues (capacity 40) kept as streaming state; newest 20 shown."""
    target, checkpoint = _locations(spark, "recent", out_dir)
    events = read_table_stream(spark, data_dir, "rating_events", max_files_per_trigger)
    start_recent_ratings(events, target, checkpoint, available_now=True).awaitTermination()
    return current_recent_ratings(spark, target)


TRACK_RECENT_RATINGS_SQL = RECENT_RATINGS_SQL


def online_recommendation_stream(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The real-time job over the log stream; returns each user's current stored list."""
    target, checkpoint = _locations(spark, "online", out_dir)
    movies = load(spark, data_dir, "movies", ["item_id", "genres"])
    pairs, members = similarity.content_vector_pairs(movies, None, 0.6)
    ratings, buckets = _ratings_for_stream(load(spark, data_dir, "ratings", ["user_id", "item_id"]), target, out_dir)
    lines = read_table_stream(spark, data_dir, "log_lines", max_files_per_trigger)
    start_online_recommendations(lines, ratings, pairs, members, target, checkpoint,
                                 available_now=True, rating_buckets=buckets).awaitTermination()
    return current_lists(spark, target)


ONLINE_RECOMMENDATION_STREAM_SQL = online_recommendations_sql(
    "log_events", prefix=f"log_events AS ({PARSE_RATING_EVENTS_SQL}),")


def stream_upsert_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the live rating stream into the stored ratings; returns the merged table."""
    target, checkpoint = _locations(spark, "upsert", out_dir)
    base = load(spark, data_dir, "ratings")
    events = read_table_stream(spark, data_dir, "rating_events", max_files_per_trigger)
    by_user, buckets = _ratings_for_stream(base, target, out_dir)
    start_rating_upserts(events, by_user, target, checkpoint, available_now=True,
                         rating_buckets=buckets).awaitTermination()
    return current_ratings(spark, base, target)


STREAM_UPSERT_RATINGS_SQL = RECORD_RATING_EVENTS_SQL


def stream_movie_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each movie's rating count and average, kept current from the live rating stream."""
    target, checkpoint = _locations(spark, "movie_statistics", out_dir)
    events = read_table_stream(spark, data_dir, "rating_events", max_files_per_trigger)
    ratings, buckets = _ratings_for_stream(load(spark, data_dir, "ratings"), target, out_dir)
    start_movie_statistics(events, ratings, target, checkpoint, available_now=True,
                           rating_buckets=buckets).awaitTermination()
    return current_statistics(spark, target)


STREAM_MOVIE_STATISTICS_SQL = f"""
SELECT item_id, count(*) AS count, avg(score) AS score FROM ({RECORD_RATING_EVENTS_SQL}) GROUP BY item_id
"""
