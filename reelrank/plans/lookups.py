"""Projections, key lookups and simple joins over the site's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import joins, lookups
from reelrank.sources.tables import load


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row as a (user, item, score) training triple."""
    return lookups.interactions(load(spark, data_dir, "ratings"))


TRAINING_TRIPLES_SQL = "SELECT user_id, item_id, score FROM ratings"


def movie_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue content fields with genres as a list."""
    return lookups.item_content(load(spark, data_dir, "movies"))


MOVIE_CONTENT_SQL = """
SELECT item_id, name, description, language, directors,
       list_filter(string_split(genres, '|'), lambda x: x <> '') AS genres
FROM movies
"""


def lookup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request naming a movie, whether the catalogue has it."""
    keys = (load(spark, data_dir, "requests", ["request_id", "item_id"])
            .filter(F.col("item_id").isNotNull()))
    return lookups.lookup_items(load(spark, data_dir, "movies", ["item_id"]), keys).select(
        "request_id", "item_id", "found")


LOOKUP_MOVIES_SQL = """
SELECT r.request_id, r.item_id, m.item_id IS NOT NULL AS found
FROM requests r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE r.item_id IS NOT NULL
"""


def lookup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'rate' request, the user's existing rating of the movie, if any."""
    keys = (load(spark, data_dir, "requests", ["request_id", "route", "user_id", "item_id"])
            .filter((F.col("route") == "rate") & F.col("user_id").isNotNull()
                    & F.col("item_id").isNotNull()))
    found = lookups.lookup_ratings(load(spark, data_dir, "ratings"), keys)
    return found.select("request_id", "found", "score", "ts")


LOOKUP_RATINGS_SQL = """
WITH k AS (
  SELECT request_id, user_id, item_id FROM requests
  WHERE route = 'rate' AND user_id IS NOT NULL AND item_id IS NOT NULL
),
latest AS (
  SELECT user_id, item_id, arg_max(score, (ts, score)) AS score, max(ts) AS ts
  FROM ratings GROUP BY user_id, item_id
)
SELECT k.request_id, l.user_id IS NOT NULL AS found, l.score, l.ts
FROM k LEFT JOIN latest l USING (user_id, item_id)
"""


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request by a known user id, the account behind it with its preferences."""
    requests = load(spark, data_dir, "requests", ["request_id", "user_id"]).where("user_id is not null")
    return lookups.lookup_accounts(load(spark, data_dir, "users"), requests).select(
        "request_id", "user_id", "found", "username", "is_first", "pref_genres")


LOOKUP_ACCOUNTS_SQL = """
WITH a AS (
  SELECT user_id, username, is_first, pref_genres FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY username) = 1
)
SELECT r.request_id, r.user_id, a.user_id IS NOT NULL AS found, a.username, a.is_first, a.pref_genres
FROM requests r LEFT JOIN a USING (user_id) WHERE r.user_id IS NOT NULL
"""


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each signup, whether the username is taken and by which account."""
    signups = load(spark, data_dir, "signups", ["signup_id", "username"])
    users = load(spark, data_dir, "users", ["user_id", "username"])
    return lookups.lookup_users(users, signups).select("signup_id", "found", "user_id")


LOOKUP_USERS_SQL = """
WITH u AS (SELECT username, min(user_id) AS user_id FROM users GROUP BY username)
SELECT s.signup_id, u.username IS NOT NULL AS found, u.user_id
FROM signups s LEFT JOIN u ON s.username = u.username
"""


def username_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids derived from every distinct username of signups and users."""
    names = (load(spark, data_dir, "signups", ["username"])
             .unionByName(load(spark, data_dir, "users", ["username"])))
    return lookups.assign_user_ids(names)


USERNAME_IDS_SQL = """
WITH names AS (
  SELECT DISTINCT username FROM (SELECT username FROM signups UNION ALL SELECT username FROM users)
),
u AS (
  SELECT username, flatten(list_transform(list_filter(string_split(username, ''), lambda c: c <> ''),
      lambda c: CASE WHEN unicode(c) > 65535
                     THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                     ELSE [unicode(c)] END)) AS units
  FROM names
),
h AS (
  SELECT username, list_reduce(list_prepend(CAST(0 AS BIGINT),
                                            list_transform(units, lambda x: CAST(x AS BIGINT))),
                               lambda acc, x: (acc * 31 + x) % 4294967296) AS h
  FROM u
)
SELECT username, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS user_id FROM h
"""


def movies_with_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies that have ratings, with their average score."""
    return joins.movies_with_average(load(spark, data_dir, "movies"),
                                     load(spark, data_dir, "ratings"))


MOVIES_WITH_AVERAGE_SQL = """
SELECT m.item_id, m.name, m.genres, a.score
FROM movies m JOIN (SELECT item_id, avg(score) AS score FROM ratings GROUP BY item_id) a
USING (item_id)
"""


def exclude_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rating events whose movie the user has never rated before."""
    events = load(spark, data_dir, "rating_events", ["seq", "user_id", "item_id", "score", "ts"])
    return joins.exclude_seen(events, load(spark, data_dir, "ratings", ["user_id", "item_id"]))


EXCLUDE_RATED_SQL = """
SELECT seq, user_id, item_id, score, ts FROM rating_events e
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = e.user_id AND r.item_id = e.item_id)
"""


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie with its distinct tags rolled into one string."""
    return joins.items_with_tags(load(spark, data_dir, "movies"), load(spark, data_dir, "tags"))


SEARCH_DOCUMENTS_SQL = """
WITH t AS (
  SELECT item_id, string_agg(tag, '|' ORDER BY tag COLLATE "C") AS tags
  FROM (SELECT DISTINCT item_id, tag FROM tags) GROUP BY item_id
)
SELECT m.*, t.tags FROM movies m LEFT JOIN t USING (item_id)
"""
