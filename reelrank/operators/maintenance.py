"""Table maintenance: merging change tables into stored tables.

The site writes one record at a time; here each change type is a table and
each operator returns the new version of the stored table, which the caller
stores whole.  Order-sensitive merges use ``max``/``min`` over structs of the
ordering columns, which are decomposable aggregates (no per-key sort and no
collected group), so a very active account or movie costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import java_string_hash


def collapse_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): the score of the latest ``ts`` (ties: larger score), earliest ``ts``."""
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.max(F.struct("ts", "score")).alias("_last"), F.min("ts").alias("ts"))
            .select("user_id", "item_id", F.col("_last.score").alias("score"), "ts"))


def upsert_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply rating events to stored ratings.

    A stored pair takes the score of its last event in ``(ts, seq)`` order and
    keeps its time; a new pair gets its last event's score and its first
    event's time.  Redelivered events change nothing further, and a late
    event never overrides a newer one.
    """
    stored = collapse_ratings(ratings)
    incoming = (changes.groupBy("user_id", "item_id")
                .agg(F.max(F.struct("ts", "seq", "score")).alias("_last"),
                     F.min("ts").alias("_first_ts"))
                .select("user_id", "item_id", F.col("_last.score").alias("_new_score"),
                        "_first_ts"))
    merged = stored.join(incoming, ["user_id", "item_id"], "full_outer")
    return merged.select("user_id", "item_id",
                         F.coalesce("_new_score", "score").alias("score"),
                         F.coalesce("ts", "_first_ts").alias("ts"))


def delete_by_key(table: DataFrame, keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Every row whose key is not in ``keys``; all rows of a matching key go, with no cascade."""
    return table.join(keys.select(*key_cols).distinct(), list(key_cols), "left_anti")


def replace_by_key(stored: DataFrame, updates: DataFrame, updated_keys: DataFrame,
                   key: str = "user_id") -> DataFrame:
    """Replace each updated key's whole list by its update, even an empty one.

    Lists are long form, so an empty update is a key in ``updated_keys``
    with no rows in ``updates``.  Other keys keep their stored rows.
    """
    kept = stored.join(updated_keys.select(key).distinct(), key, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def missing_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``stored`` does not have; nulls are equal to nulls.

    The stored table meets the distinct rows first, so a small upload is sent to it and
    the table itself is not shuffled.
    """
    rows = rows.distinct()
    names = rows.columns

    def same(left: DataFrame, right: DataFrame):
        return reduce(Column.__and__, (left[name].eqNullSafe(right[f"_{name}"]) for name in names))

    asked = rows.toDF(*[f"_{name}" for name in names])
    known = stored.join(asked, same(stored, asked), "left_semi").select(*names).distinct().toDF(
        *[f"_{name}" for name in names])
    return rows.join(known, same(rows, known), "left_anti")


def append_tags(tags: DataFrame, docs: DataFrame, new_tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append tag rows and add each new tag to its document's pipe-joined string.

    New tags are appended in ``(ts, user_id, tag)`` order without
    deduplication; a null string is replaced by the new tags alone.
    Returns ``(new tags table, new documents)``.
    """
    new_rows = new_tags.select(*tags.columns)
    ordered = (new_rows.groupBy("item_id")
               .agg(F.sort_array(F.collect_list(F.struct("ts", "user_id", "tag"))).alias("_l"))
               .select("item_id", F.concat_ws("|", F.transform("_l", lambda x: x["tag"]))
                       .alias("_added")))
    updated = (docs.join(ordered, "item_id", "left")
               .withColumn("tags", F.when(F.col("_added").isNull(), F.col("tags"))
                           .when(F.col("tags").isNull(), F.col("_added"))
                           .otherwise(F.concat_ws("|", "tags", "_added")))
               .drop("_added"))
    return tags.unionByName(new_rows), updated


def register_users(users: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add accounts for signups whose name is free; return ``(users, refused signups)``.

    Names compare exactly.  A name already taken, or asked for earlier in
    ``signup_id`` order, is refused.  A new account's id is the Java string
    hash of its name, with ``is_first`` set and no preferences.
    """
    first = (signups.groupBy("username")
             .agg(F.min(F.struct("signup_id", "ts")).alias("_s"))
             .select("username", F.col("_s.signup_id").alias("signup_id"),
                     F.col("_s.ts").alias("ts")))
    accepted = first.join(users.select("username").distinct(), "username", "left_anti")
    new_users = accepted.select(java_string_hash("username").alias("user_id"), "username",
                                F.lit(True).alias("is_first"), "ts",
                                F.array().cast("array<string>").alias("pref_genres"))
    refused = signups.join(accepted.select("signup_id"), "signup_id", "left_anti")
    # Rows equal in username are copies of one account; keep one of each.
    others = [c for c in users.columns if c != "username"]
    accounts = (users.groupBy("username").agg(F.min(F.struct(*others)).alias("_a"))
                .select("username", *[F.col(f"_a.{c}").alias(c) for c in others])
                .select(*users.columns))
    return accounts.unionByName(new_users), refused


def update_preferences(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Append submitted genres to each matching account, in ``update_id`` order.

    The comma-separated string is split, trimmed and emptied of blanks, then
    appended without deduplication; ``is_first`` is cleared.  Every account
    sharing the id is updated; unknown ids are ignored.
    """
    pieces = F.filter(F.transform(F.split("genres", ","), lambda g: F.btrim(g, F.lit(" "))),
                      lambda g: g != F.lit(""))
    per_user = (changes.select("user_id", "update_id", pieces.alias("_g"))
                .groupBy("user_id")
                .agg(F.sort_array(F.collect_list(F.struct("update_id", "_g"))).alias("_l"))
                .select("user_id", F.flatten(F.transform("_l", lambda x: x["_g"])).alias("_add")))
    joined = users.join(per_user, "user_id", "left")
    return joined.select(
        "user_id", "username",
        F.when(F.col("_add").isNull(), F.col("is_first")).otherwise(F.lit(False)).alias("is_first"),
        "ts",
        F.when(F.col("_add").isNull(), F.col("pref_genres"))
        .otherwise(F.concat("pref_genres", "_add")).alias("pref_genres"))
