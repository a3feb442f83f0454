"""Per-group and global rankings: genre lists, hot and newest movies, stored lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_key, top_k
from reelrank.functions.text import lowercase_genres
from reelrank.operators.statistics import average_ratings, monthly_rating_counts


def explode_genres(movies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per movie and lower-cased genre; a genre listed twice gives two rows."""
    keep = keep or []
    return movies.select(F.explode(lowercase_genres("genres")).alias("genre"), "item_id", *keep)


def movies_with_score(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Inner join of catalogue movies to their average score; unrated movies drop out."""
    return movies.join(averages, "item_id", "inner")


def genre_top_movies(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The best ``k`` catalogue movies of each genre by average rating.

    Averages are computed once per movie and joined to the catalogue before
    the genres are exploded, so the ratings table is shuffled only by its
    partial aggregate.  The per-genre limit runs as a group limit.
    """
    averages = average_ratings(ratings, ordered=False)
    scored = movies_with_score(movies.select("item_id", "genres"), averages)
    exploded = explode_genres(scored, keep=["score"])
    ranked = top_k(exploded, ["genre"], [rank_key("score"), F.col("item_id")], k)
    return ranked.select("genre", F.col("rank").cast("int"), "item_id", "score")


def hot_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` (month, movie) counts, newest month first, then by count."""
    counts = monthly_rating_counts(ratings, ordered=False)
    return global_top(counts, [F.col("month").desc(), F.col("count").desc(), F.col("item_id")],
                      n).select("rank", "month", "item_id", "count")


def most_rated_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most ratings rows."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("count"))
    return global_top(counts, [F.col("count").desc(), F.col("item_id")], n).select(
        "rank", "item_id", "count")


def newest_movies(movies: DataFrame, ratings: DataFrame, n: int = 10,
                  date_format: str | None = None) -> DataFrame:
    """The ``n`` latest releases with their average rating (0.0 when unrated).

    Releases sort as plain strings by default; with ``date_format`` they are
    parsed and unparseable values sort last.
    """
    key = F.col("release")
    if date_format:
        key = F.try_to_date(F.col("release"), F.lit(date_format))
    newest = global_top(movies.select("item_id", "release"),
                        [key.desc_nulls_last(), F.col("item_id")], n)
    averages = average_ratings(ratings, ordered=False).withColumnRenamed("score", "avg_score")
    return (newest.join(averages, "item_id", "left")
            .select("rank", "item_id", "release",
                    F.coalesce("avg_score", F.lit(0.0)).alias("avg_score")))


def global_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed take-ordered: each partition
    keeps its own best ``n`` and only those reach the final merge.
    """
    limited = df.orderBy(*order).limit(int(n))
    return top_k(limited, [], order, None)


def top_stored_recommendations(lists: DataFrame, keys: DataFrame, key: str,
                               n_col: str | None = None, n: int | None = None,
                               list_key: str | None = None) -> DataFrame:
    """The best ``n`` entries of each requested key's stored list.

    ``lists`` is long form (``list_key``, ``rank``, ``item_id``, ``score``);
    ``keys`` holds requests with ``key`` and optionally a per-row ``n_col``.
    Unknown keys give no rows.  Lists are already ranked, so this is a join on
    the key plus a filter on the stored rank, with no sort.
    """
    list_key = list_key or key
    limit = F.col(n_col) if n_col else F.lit(int(n))
    joined = keys.join(lists.withColumnRenamed(list_key, key), key, "inner")
    return joined.filter(F.col("rank") <= limit)


def recent_ratings(events: DataFrame, k: int = 20) -> DataFrame:
    """Each user's ``k`` newest events by arrival order ``seq``, position 1 newest."""
    ranked = top_k(events, ["user_id"], [F.col("seq").desc()], k, rank_col="position")
    return ranked.select("user_id", F.col("position").cast("int"), "item_id", "score", "seq")
