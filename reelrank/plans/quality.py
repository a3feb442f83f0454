"""Reports a data team runs on the rating data: dirt profile and genre trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ranking import explode_genres
from reelrank.sources.tables import load


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dirty the ratings are: repeats, re-ratings, off-scale scores, unknown movies.

    One row per check with the number of rows (or pairs) it finds.  Every
    count is a decomposable aggregate, so the report is two passes over the
    ratings whatever their skew.
    """
    ratings = load(spark, data_dir, "ratings")
    movies = load(spark, data_dir, "movies", ["item_id"])
    on_scale = (F.col("score") >= 0.5) & (F.col("score") <= 5.0) & \
        (F.col("score") * 2 == F.floor(F.col("score") * 2))
    known = movies.distinct().withColumn("_known", F.lit(True))
    totals = (ratings.join(known, "item_id", "left")
              .agg(F.count(F.lit(1)).alias("ratings"),
                   F.count_if(~on_scale).alias("off_scale_scores"),
                   F.count_if(F.col("_known").isNull()).alias("unknown_movies")))
    per_row = ratings.groupBy("user_id", "item_id", "score", "ts").agg(
        F.count(F.lit(1)).alias("_n"))
    repeats = per_row.agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    pairs = (per_row.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_v"))
             .agg(F.count_if(F.col("_v") > 1).alias("re_rated_pairs")))
    checks = totals.select(F.expr(
        "stack(3, 'ratings', ratings, 'off_scale_scores', off_scale_scores,"
        " 'unknown_movies', unknown_movies) AS (check, rows)"))
    return (checks
            .unionByName(repeats.select(F.lit("repeated_rows").alias("check"),
                                        F.col("repeated_rows").alias("rows")))
            .unionByName(pairs.select(F.lit("re_rated_pairs").alias("check"),
                                      F.col("re_rated_pairs").alias("rows")))
            .select("check", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


RATING_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM ratings),
dup AS (SELECT count(*) - 1 AS extra FROM r GROUP BY user_id, item_id, score, ts),
pairs AS (SELECT count(DISTINCT (score, ts)) AS v FROM r GROUP BY user_id, item_id)
SELECT 'ratings' AS "check", count(*) AS rows FROM r
UNION ALL SELECT 'off_scale_scores', count(*) FILTER (WHERE NOT (score >= 0.5 AND score <= 5.0
  AND score * 2 = floor(score * 2))) FROM r
UNION ALL SELECT 'unknown_movies', count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM movies)) FROM r
UNION ALL SELECT 'repeated_rows', coalesce(sum(extra), 0) FROM dup
UNION ALL SELECT 're_rated_pairs', count(*) FILTER (WHERE v > 1) FROM pairs
"""


def genre_yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per lower-cased genre and UTC year: how many and their mean score.

    Ratings are first reduced per movie and year (a partial aggregate),
    then spread over the movie's genres, so a hot movie is one row per year
    when it meets the catalogue.
    """
    ratings = load(spark, data_dir, "ratings", ["item_id", "score", "ts"])
    year = F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))
    per_movie = (ratings.groupBy("item_id", year.alias("year"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s")))
    genres = explode_genres(load(spark, data_dir, "movies", ["item_id", "genres"])).distinct()
    return (genres.join(per_movie, "item_id")
            .groupBy("genre", "year")
            .agg(F.sum("_n").alias("ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_score"))
            .select("genre", F.col("year").cast("int"), "ratings", "mean_score"))


GENRE_YEARLY_RATINGS_SQL = """
WITH g AS (
  SELECT DISTINCT item_id, trim(unnest(string_split(lower(genres), '|')), ' ') AS genre FROM movies
)
SELECT g.genre, CAST(year(make_date(1970, 1, 1) + CAST(floor(r.ts / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS ratings, avg(r.score) AS mean_score
FROM g JOIN ratings r USING (item_id) WHERE g.genre <> '' GROUP BY ALL
"""
