"""Rating statistics: counts, monthly counts, averages, histograms and tag roll-ups.

Every aggregate here is decomposable, so Spark combines rows on the map side
before the shuffle; a movie carrying a large share of all ratings costs one
partial row per input partition, not one shuffled row per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import half_star_bucket, rank_key
from reelrank.functions.time import utc_month


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of ratings rows per movie, repeats and re-ratings included."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame, ordered: bool = True) -> DataFrame:
    """Ratings per movie and UTC calendar month ``yyyyMM``, newest month first."""
    counts = (ratings.select("item_id", utc_month("ts").alias("month"))
              .groupBy("item_id", "month").agg(F.count(F.lit(1)).alias("count")))
    if ordered:
        counts = counts.orderBy(F.col("month").desc(), F.col("count").desc(), "item_id")
    return counts


def average_ratings(ratings: DataFrame, ordered: bool = True) -> DataFrame:
    """Mean score per rated movie, with no minimum number of ratings."""
    avg = ratings.groupBy("item_id").agg(F.avg("score").alias("score"))
    if ordered:
        avg = avg.orderBy(rank_key("score"), "item_id")
    return avg


def distinct_ids(ratings: DataFrame, column: str) -> DataFrame:
    """The distinct values of one id column (users or movies that have ratings)."""
    return ratings.select(column).distinct()


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """Distinct users and distinct movies of the ratings, tagged by kind."""
    users = distinct_ids(ratings, "user_id").select(F.lit("user").alias("kind"),
                                                    F.col("user_id").alias("id"))
    items = distinct_ids(ratings, "item_id").select(F.lit("item").alias("kind"),
                                                    F.col("item_id").alias("id"))
    return users.unionByName(items)


def rating_histogram(ratings: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Ten half-star buckets per requested user, zero-filled.

    ``users`` holds one row per request (any extra columns are kept); bucket
    ``b`` counts the user's ratings with ``round(score / 0.5) = b``.  Scores
    outside 0.5 to 5.0 fall in no bucket.  Counts are pre-aggregated per user
    and bucket before meeting the requests, so a heavy account is one row per
    bucket in the join.
    """
    bucketed = (ratings.select("user_id", half_star_bucket("score").alias("bucket"))
                .filter(F.col("bucket").between(1, 10))
                .groupBy("user_id", "bucket").agg(F.count(F.lit(1)).alias("count")))
    per_user = bucketed.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("_counts"))
    wanted = users.join(per_user.withColumnRenamed("user_id", key), key, "left")
    return (wanted
            .withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(10))))
            .withColumn("count", F.coalesce(F.try_element_at("_counts", F.col("bucket")),
                                            F.lit(0)).cast("long"))
            .drop("_counts"))


def tag_rollup(tags: DataFrame) -> DataFrame:
    """Each movie's distinct tags, sorted by code point and joined with '|'.

    Tags compare exactly: case, spaces and Unicode form all matter.
    """
    return (tags.select("item_id", "tag").distinct()
            .groupBy("item_id")
            .agg(F.concat_ws("|", F.sort_array(F.collect_list("tag"))).alias("tags")))


def nest_recommendations(recs: DataFrame, key: str, order_cols: list | None = None,
                         list_col: str = "recommendations") -> DataFrame:
    """Pack long-form ranked rows into one ordered ``(item_id, score)`` list per key.

    ``order_cols`` are ascending sort columns of the list (default ``rank``).
    A key without rows gets no list.
    """
    order_cols = order_cols or ["rank"]
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                     F.struct("item_id", "score").alias("_e"))
    return (recs.groupBy(key)
            .agg(F.sort_array(F.collect_list(entry)).alias("_l"))
            .select(key, F.transform("_l", lambda x: x["_e"]).alias(list_col)))


def unnest_recommendations(lists: DataFrame, key: str,
                           list_col: str = "recommendations") -> DataFrame:
    """Unpack stored lists into ``key, rank, item_id, score`` rows, rank from 1."""
    return (lists.select(key, F.posexplode(list_col).alias("_pos", "_e"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_e.item_id").alias("item_id"), F.col("_e.score").alias("score")))
