"""The statistics job and the rating reports built from it."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ranking, statistics
from reelrank.session import scratch_location
from reelrank.sources.tables import load, read_table, write_table


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows per movie, for every movie id that occurs in ratings."""
    return statistics.rating_counts(load(spark, data_dir, "ratings"))


RATING_COUNTS_SQL = """
SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id
"""


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie and UTC month, newest month and largest count first."""
    return statistics.monthly_rating_counts(load(spark, data_dir, "ratings"))


MONTHLY_RATING_COUNTS_SQL = """
SELECT item_id, strftime(make_date(1970, 1, 1) + CAST(floor(ts / 86400) AS INTEGER), '%Y%m') AS month,
       count(*) AS count
FROM ratings GROUP BY ALL ORDER BY month DESC, count DESC, item_id
"""


def average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per rated movie, best first."""
    return statistics.average_ratings(load(spark, data_dir, "ratings"))


AVERAGE_RATINGS_SQL = """
SELECT item_id, score FROM (SELECT item_id, avg(score) AS score FROM ratings GROUP BY item_id)
ORDER BY round(score, 9) DESC, item_id
"""


def distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct users and the distinct movies that occur in ratings."""
    return statistics.distinct_raters(load(spark, data_dir, "ratings"))


DISTINCT_RATERS_SQL = """
SELECT DISTINCT 'user' AS kind, user_id AS id FROM ratings
UNION ALL
SELECT DISTINCT 'item' AS kind, item_id AS id FROM ratings
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and lower-cased genre."""
    return ranking.explode_genres(load(spark, data_dir, "movies"))


EXPLODE_GENRES_SQL = """
SELECT g AS genre, item_id
FROM (SELECT item_id, trim(unnest(string_split(lower(genres), '|')), ' ') AS g FROM movies)
WHERE g <> ''
"""


def genre_top_movies(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The best ``k`` movies of each genre by average rating."""
    return ranking.genre_top_movies(load(spark, data_dir, "movies"),
                                    load(spark, data_dir, "ratings"), k=k)


def _genre_top_sql(k: int) -> str:
    return f"""
WITH avg AS (SELECT item_id, avg(score) AS score FROM ratings GROUP BY item_id),
g AS (
  SELECT item_id, trim(unnest(string_split(lower(genres), '|')), ' ') AS genre FROM movies
),
scored AS (SELECT g.genre, g.item_id, a.score FROM g JOIN avg a USING (item_id) WHERE g.genre <> ''),
ranked AS (
  SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id) AS rank,
         item_id, score FROM scored
)
SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= {k}
"""


GENRE_TOP_MOVIES_SQL = _genre_top_sql(3)
GENRE_TOP_TEN_SQL = _genre_top_sql(10)


def hot_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The home page's hot list: the first ``n`` month-movie rating counts."""
    return ranking.hot_movies(load(spark, data_dir, "ratings"), n=n)


HOT_MOVIES_SQL = """
WITH c AS (
  SELECT item_id, strftime(make_date(1970, 1, 1) + CAST(floor(ts / 86400) AS INTEGER), '%Y%m') AS month,
         count(*) AS count FROM ratings GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY month DESC, count DESC, item_id) AS INTEGER) AS rank,
       month, item_id, count
FROM c ORDER BY month DESC, count DESC, item_id LIMIT 10
"""


def most_rated_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most ratings."""
    return ranking.most_rated_movies(load(spark, data_dir, "ratings"), n=n)


MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT item_id, count(*) AS count FROM ratings GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY count DESC, item_id) AS INTEGER) AS rank, item_id, count
FROM c ORDER BY count DESC, item_id LIMIT 10
"""


def newest_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` latest releases, compared as plain strings, with average rating."""
    return ranking.newest_movies(load(spark, data_dir, "movies"),
                                 load(spark, data_dir, "ratings"), n=n)


NEWEST_MOVIES_SQL = """
WITH top AS (
  SELECT item_id, release FROM movies ORDER BY release COLLATE "C" DESC, item_id LIMIT 10
),
avg AS (SELECT item_id, avg(score) AS score FROM ratings GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY t.release COLLATE "C" DESC, t.item_id) AS INTEGER) AS rank,
       t.item_id, t.release, coalesce(a.score, 0.0) AS avg_score
FROM top t LEFT JOIN avg a USING (item_id)
"""


def refresh_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       k: int = 10) -> DataFrame:
    """The statistics job: store counts, monthly counts, averages and genre lists.

    Writes four tables under ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default) and returns the per-genre top ``k`` lists
    read back from storage.  The ratings are scanned once: a partial count
    and score sum per (movie, month) is stored as the monthly table, and the
    per-movie counts and averages are rolled up from it, so the large table
    is never shuffled more than once.
    """
    out_dir = out_dir or scratch_location(spark, "statistics")
    ratings = load(spark, data_dir, "ratings", ["item_id", "score", "ts"])
    movies = load(spark, data_dir, "movies", ["item_id", "genres"])

    from reelrank.functions.time import utc_month
    monthly = (ratings.groupBy("item_id", utc_month("ts").alias("month"))
               .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("_score_sum"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    write_table(monthly.select("item_id", "month", "count"),
                os.path.join(out_dir, "monthly_rating_counts"), cluster_by=["month", "item_id"])
    per_movie = monthly.groupBy("item_id").agg(F.sum("count").alias("count"),
                                              F.sum("_score_sum").alias("_score_sum"))
    write_table(per_movie.select("item_id", "count"), os.path.join(out_dir, "rating_counts"),
                cluster_by=["item_id"])
    avg_location = write_table(
        per_movie.select("item_id", (F.col("_score_sum") / F.col("count")).alias("score")),
        os.path.join(out_dir, "average_ratings"), cluster_by=["item_id"])
    stored_avg = read_table(spark, avg_location)
    monthly.unpersist()

    scored = ranking.movies_with_score(movies, stored_avg)
    exploded = ranking.explode_genres(scored, keep=["score"])
    from reelrank.functions.ranking import rank_key, top_k
    lists = top_k(exploded, ["genre"], [rank_key("score"), F.col("item_id")], k)
    lists = lists.select("genre", F.col("rank").cast("int"), "item_id", "score")
    genre_location = write_table(lists, os.path.join(out_dir, "genre_top_movies"),
                                 cluster_by=["genre", "rank"])
    return read_table(spark, genre_location)


REFRESH_STATISTICS_SQL = GENRE_TOP_TEN_SQL
