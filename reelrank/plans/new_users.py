"""Recommendations for users who began rating after the last model fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import factorization, maintenance
from reelrank.plans.models import ALS_REG, rating_model
from reelrank.session import materialize, scratch_location
from reelrank.sources import releases
from reelrank.sources.tables import load


def new_user_lists(item_factors: DataFrame, ratings: DataFrame, events: DataFrame, k: int = 20) -> DataFrame:
    """The best ``k`` movies, scored above zero, of each user who has events but no ratings.

    The movie factors stay fixed; a user's own follow from the last score of each movie in
    their events.  Movies they have rated live are left out.  Returns ``user_id, rank,
    item_id, score``.
    """
    latest = (events.join(ratings.select("user_id").distinct(), "user_id", "left_anti")
              .groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "seq", "score")).alias("last"))
              .select("user_id", "item_id", F.col("last.score").alias("score")))
    latest = materialize(latest)
    users = factorization.fold_in_users(latest, item_factors, reg=ALS_REG)
    return factorization.recommend_top_k(users, item_factors, k=k, min_score=0.0, exclude=latest)


def add_user_lists(lists: DataFrame, root: str) -> DataFrame:
    """Add new users' lists to those published under ``root``, which stay as they are; returns all.

    A user listed anew, after a repeated run for example, has only the new list.
    """
    spark = lists.sparkSession
    stored = releases.current_release(spark, root).get("user_lists")
    written = releases.write_whole(lists, root, "user_lists", ["user_id"]) if stored is None else (
        releases.write_changed(spark, root, "user_lists", stored, lists,
                               lambda rows: maintenance.replace_by_key(rows, lists, lists)))
    releases.publish(spark, root, {"user_lists": written})
    return releases.read_current(spark, root, "user_lists")


def fold_in_new_users(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Lists for new users from the movie factors of the stored offline model (fitted now if not given).

    They are added to the user lists published under ``root``; returns the new lists.
    """
    _, items = factorization.model_factors(rating_model(spark, data_dir, model_dir))
    lists = materialize(new_user_lists(materialize(items), load(spark, data_dir, "ratings", ["user_id"]),
                                       load(spark, data_dir, "rating_events")))
    add_user_lists(lists, root or scratch_location(spark, "user-lists"))
    return lists
