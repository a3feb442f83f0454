"""Bulk table maintenance jobs: ratings, accounts, search documents and stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import joins, maintenance, realtime
from reelrank.schemas import USERS
from reelrank.session import scratch_location
from reelrank.sources import releases
from reelrank.sources.tables import load, read_table, write_search_documents, write_table


def store_appended_tags(tags: DataFrame, documents: DataFrame, new_tags: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """Store the tags table with the new rows and the search documents with the new tags.

    Both are new versions beside the old ones, which stay readable throughout.
    Returns the stored documents.
    """
    spark = tags.sparkSession
    out_dir = out_dir or scratch_location(spark, "tags")
    rows, updated = maintenance.append_tags(tags, documents, new_tags)
    write_table(rows, os.path.join(out_dir, "tags"), cluster_by=["item_id"], mode="errorifexists")
    return read_table(spark, write_table(updated, os.path.join(out_dir, "documents"),
                                         cluster_by=["item_id"], mode="errorifexists"))


def publish_user_lists(lists: DataFrame, root: str) -> None:
    """Publish the users' lists under ``root`` as a whole."""
    releases.publish(lists.sparkSession, root,
                     {"user_lists": releases.write_whole(lists, root, "user_lists", ["user_id"])})


def replace_user_lists(updates: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Give ``users`` exactly their updates in the lists published under ``root``; returns all lists.

    Only the buckets of these users are written.  Readers see the old lists until all
    new ones are there, and then the new ones.
    """
    spark = updates.sparkSession
    stored = releases.current_release(spark, root)["user_lists"]
    changed = releases.write_changed(spark, root, "user_lists", stored, users,
                                     lambda rows: maintenance.replace_by_key(rows, updates, users))
    releases.publish(spark, root, {"user_lists": changed})
    return releases.read_current(spark, root, "user_lists")


def record_rating_events(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The rate route in bulk: merge live ratings into the stored ratings table.

    Also appends each event to the rating log as a marked line and stores
    each user's recent-ratings queue (the newest 40 events), as the route
    does one request at a time.  Returns the new ratings table read back.
    """
    out_dir = out_dir or scratch_location(spark, "ratings")
    ratings = load(spark, data_dir, "ratings")
    events = load(spark, data_dir, "rating_events")
    merged = maintenance.upsert_ratings(ratings, events)
    location = write_table(merged, os.path.join(out_dir, "ratings"),
                           cluster_by=["user_id", "item_id"])
    log = realtime.format_rating_log(events).select("seq", "value")
    log.write.mode("append").parquet(os.path.join(out_dir, "rating_log"))
    from reelrank.operators.ranking import recent_ratings
    write_table(recent_ratings(events, k=40), os.path.join(out_dir, "recent_ratings"),
                cluster_by=["user_id", "position"])
    return read_table(spark, location)


RECORD_RATING_EVENTS_SQL = """
WITH s AS (
  SELECT user_id, item_id, arg_max(score, (ts, score)) AS score, min(ts) AS ts
  FROM ratings GROUP BY ALL
),
e AS (
  SELECT user_id, item_id, arg_max(score, (ts, seq)) AS new_score, min(ts) AS first_ts
  FROM rating_events GROUP BY ALL
)
SELECT user_id, item_id, coalesce(e.new_score, s.score) AS score, coalesce(s.ts, e.first_ts) AS ts
FROM s FULL OUTER JOIN e USING (user_id, item_id)
"""


def apply_account_changes(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Register new accounts from signups, then apply preference submissions.

    Stores the new users table and the refused signups; returns the users.
    """
    out_dir = out_dir or scratch_location(spark, "accounts")
    users = load(spark, data_dir, "users")
    signups = load(spark, data_dir, "signups")
    changes = load(spark, data_dir, "pref_updates")
    registered, refused = maintenance.register_users(users, signups)
    updated = maintenance.update_preferences(registered, changes)
    location = write_table(updated, os.path.join(out_dir, "users"), cluster_by=["user_id"])
    write_table(refused, os.path.join(out_dir, "refused_signups"), cluster_by=["signup_id"])
    return read_table(spark, location, USERS)


def delete_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete every ratings row named by a 'rate' request; other tables are untouched."""
    requests = (load(spark, data_dir, "requests")
                .filter((F.col("route") == "rate") & F.col("user_id").isNotNull()
                        & F.col("item_id").isNotNull()))
    kept = maintenance.delete_by_key(load(spark, data_dir, "ratings"), requests,
                                     ["user_id", "item_id"])
    location = write_table(kept, os.path.join(out_dir or scratch_location(spark, "ratings"),
                                              "ratings"), cluster_by=["user_id", "item_id"])
    return read_table(spark, location)


DELETE_BY_KEY_SQL = """
SELECT * FROM ratings r WHERE NOT EXISTS (
  SELECT 1 FROM requests q WHERE q.route = 'rate' AND q.user_id = r.user_id AND q.item_id = r.item_id)
"""


def build_search_documents(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """One search document per catalogue movie with its distinct tags; stored by movie id."""
    docs = joins.items_with_tags(load(spark, data_dir, "movies"), load(spark, data_dir, "tags"))
    location = os.path.join(out_dir or scratch_location(spark, "search"), "documents")
    write_search_documents(docs, location)
    return read_table(spark, location)


def stored_table_roundtrip(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Store users sorted by id, replacing any earlier copy, and read them back by schema."""
    users = load(spark, data_dir, "users")
    location = os.path.join(out_dir or scratch_location(spark, "roundtrip"), "users")
    write_table(users, location, cluster_by=["user_id"])
    return read_table(spark, location, USERS)


STORED_TABLE_ROUNDTRIP_SQL = "SELECT * FROM users"
