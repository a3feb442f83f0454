"""Hand-computed cases for the formulas and the edge-case decisions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelrank.functions.ranking import half_star_bucket
from reelrank.functions.text import java_string_hash, tokens
from reelrank.functions.time import utc_month
from reelrank.operators import (factorization, maintenance,
                                similarity, statistics)
from reelrank.operators.ranking import recent_ratings


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_java_string_hash(spark):
    df = spark.createDataFrame([("abc",), ("Aa",), ("BB",), ("",), ("é",), ("𝄞x",)], "username string")
    got = dict(rows(df.select("username", java_string_hash("username").alias("h")), "username", "h"))
    assert got["abc"] == 96354
    assert got["Aa"] == got["BB"] == 2112
    assert got[""] == 0
    assert got["é"] == 233

    def java_hash(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h
    assert got["𝄞x"] == java_hash("𝄞x")


def test_stored_account_ids_are_name_hashes(spark, sf_small):
    users = spark.read.parquet(f"{sf_small}/users.parquet")
    bad = users.filter(java_string_hash("username") != F.col("user_id")).count()
    assert bad == 0


def test_utc_month_boundary(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1554076799,), (1554076800,)], "ts long")
        got = [r[0] for r in df.select(utc_month("ts")).orderBy("ts").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["201903", "201904"]


def test_half_star_buckets(spark):
    df = spark.createDataFrame([(0.5,), (3.0,), (3.2,), (5.0,), (0.2,), (7.0,)], "score double")
    users = spark.createDataFrame([(1, 1)], "request_id long, user_id long")
    ratings = df.withColumn("user_id", F.lit(1).cast("long"))
    hist = statistics.rating_histogram(ratings, users)
    counts = dict(rows(hist, "bucket", "count"))
    assert counts == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 2, 7: 0, 8: 0, 9: 0, 10: 1}
    assert [r[0] for r in df.select(half_star_bucket("score")).collect()] == [1, 6, 6, 10, 0, 14]


def test_tag_rollup_keeps_case_and_sorts(spark):
    tags = spark.createDataFrame([(1, 5, "noir", 1), (2, 5, "Noir", 2), (3, 5, "noir", 3),
                                  (3, 6, "", 4)], "user_id long, item_id long, tag string, ts long")
    got = dict(rows(statistics.tag_rollup(tags), "item_id", "tags"))
    assert got == {5: "Noir|noir", 6: ""}


def test_tokens_keep_unicode_letters(spark):
    df = spark.createDataFrame([("Été, 2049: l'Odyssée — 東京!",)], "t string")
    assert df.select(tokens("t")).first()[0] == ["été", "2049", "l", "odyssée", "東京"]


def test_content_similarity_example(spark):
    movies = spark.createDataFrame([(1, "A|B"), (2, "A|B"), (3, "A"), (4, "C"), (5, ""),
                                    (6, "||")], "item_id long, genres string")
    tf = similarity.term_frequencies(movies)
    w = {(r["item_id"], r["term"]): r["weight"] for r in similarity.tfidf(tf, 6).collect()}
    assert w[(1, "A")] == pytest.approx(math.log(7 / 4))
    got = rows(similarity.content_similarity(movies), "item_id", "neighbor_id", "score", "rank")
    assert [(a, b, rk) for a, b, _, rk in got] == [(1, 2, 1), (2, 1, 1)]
    assert got[0][2] == pytest.approx(1.0)


def test_content_idf_values(spark):
    movies = spark.createDataFrame([(1, "A|B"), (2, "A|B"), (3, "A"), (4, "C")],
                                   "item_id long, genres string")
    w = {(r["item_id"], r["term"]): r["weight"]
         for r in similarity.tfidf(similarity.term_frequencies(movies), 4).collect()}
    assert w[(3, "A")] == pytest.approx(0.223144, abs=1e-6)
    assert w[(1, "B")] == pytest.approx(0.510826, abs=1e-6)
    assert w[(4, "C")] == pytest.approx(0.916291, abs=1e-6)


def test_rmse_example(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.0), (1, 3, 5.0)],
                                   "user_id long, item_id long, score double")
    predicted = spark.createDataFrame([(1, 1, 3.5), (1, 2, 4.0)],
                                      "user_id long, item_id long, prediction double")
    got = factorization.rmse(actual, predicted).first()
    assert got["n"] == 2 and got["rmse"] == pytest.approx(0.790569, abs=1e-6)
    empty = factorization.rmse(actual.limit(0), predicted).first()
    assert empty["n"] == 0 and empty["rmse"] is None


def test_recent_ratings_keeps_newest_twenty(spark):
    data = [(i, 1, 100 + i, 3.0, 1000 - i) for i in range(41)]
    events = spark.createDataFrame(data, "seq long, user_id long, item_id long, score double, ts long")
    got = recent_ratings(events, 20).orderBy("position").collect()
    assert [r["seq"] for r in got] == list(range(40, 20, -1))


def test_upsert_keeps_first_time_and_last_score(spark):
    stored = spark.createDataFrame([(1, 1, 2.0, 100)], "user_id long, item_id long, score double, ts long")
    changes = spark.createDataFrame([(1, 1, 1, 4.0, 200), (2, 1, 1, 5.0, 300), (3, 1, 1, 1.0, 50),
                                     (4, 2, 2, 3.0, 70), (5, 2, 2, 2.0, 60)],
                                    "seq long, user_id long, item_id long, score double, ts long")
    got = rows(maintenance.upsert_ratings(stored, changes), "user_id", "item_id", "score", "ts")
    assert got == [(1, 1, 5.0, 100), (2, 2, 3.0, 60)]


def test_zero_vector_pairs_with_nothing(spark):
    vectors = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.1])],
                                    "id long, features array<double>")
    got = rows(similarity.dense_cosine_pairs(vectors, 0.6), "item_id", "neighbor_id")
    assert got == [(2, 3), (3, 2)]


def test_account_changes(spark):
    # Made-up accounts and signups for the test.
    users = spark.createDataFrame([(2112, "Aa", True, 1, [])],
                                  "user_id long, username string, is_first boolean, ts long, pref_genres array<string>")
    signups = spark.createDataFrame([(1, "BB", 10), (2, "Aa", 11), (3, "BB", 12), (4, " Aa", 13)],
                                    "signup_id long, username string, ts long")
    changes = spark.createDataFrame([(2, 2112, " war,,Drama ", 20), (1, 2112, "drama", 19),
                                     (3, 999, "X", 21)],
                                    "update_id long, user_id long, genres string, ts long")
    registered, refused = maintenance.register_users(users, signups)
    assert sorted(r["signup_id"] for r in refused.collect()) == [2, 3]
    out = {r["username"]: r for r in maintenance.update_preferences(registered, changes).collect()}
    assert set(out) == {"Aa", "BB", " Aa"}
    assert out["BB"]["user_id"] == 2112 and out["BB"]["ts"] == 10
    assert out["Aa"]["pref_genres"] == ["drama", "war", "Drama"]
    assert out["BB"]["pref_genres"] == ["drama", "war", "Drama"] and not out["BB"]["is_first"]
    assert out[" Aa"]["is_first"] and out[" Aa"]["pref_genres"] == []


def test_replace_by_key_empty_list(spark):
    stored = spark.createDataFrame([(1, 10, 1.0), (2, 20, 2.0)], "user_id long, item_id long, score double")
    updates = spark.createDataFrame([(3, 30, 3.0)], "user_id long, item_id long, score double")
    keys = spark.createDataFrame([(1,), (3,)], "user_id long")
    got = rows(maintenance.replace_by_key(stored, updates, keys), "user_id", "item_id")
    assert got == [(2, 20), (3, 30)]


def test_append_tags(spark):
    tags = spark.createDataFrame([(1, 5, "a", 1)], "user_id long, item_id long, tag string, ts long")
    docs = spark.createDataFrame([(5, "a"), (6, None), (7, "z")], "item_id long, tags string")
    new = spark.createDataFrame([(2, 5, "b", 9), (1, 5, "a", 8), (3, 6, "c", 7)],
                                "user_id long, item_id long, tag string, ts long")
    all_tags, updated = maintenance.append_tags(tags, docs, new)
    assert all_tags.count() == 4
    assert dict(rows(updated, "item_id", "tags")) == {5: "a|a|b", 6: "c", 7: "z"}


def test_nest_and_unnest_round_trip(spark):
    recs = spark.createDataFrame([(1, 2, 10, 0.5), (1, 1, 11, 0.9), (2, 1, 12, 0.1)],
                                 "user_id long, rank int, item_id long, score double")
    nested = statistics.nest_recommendations(recs, "user_id")
    assert [e["item_id"] for e in nested.filter("user_id = 1").first()["recommendations"]] == [11, 10]
    back = statistics.unnest_recommendations(nested, "user_id")
    assert rows(back, "user_id", "rank", "item_id") == rows(recs, "user_id", "rank", "item_id")


def test_split_is_stable_across_partitioning(spark, sf_small):
    ratings = spark.read.parquet(f"{sf_small}/ratings.parquet")
    a = factorization.split_ratings(ratings, seed=7)
    b = factorization.split_ratings(ratings.repartition(7), seed=7)
    assert a.exceptAll(b).count() == 0 and a.count() == ratings.count()
    share = a.filter("side = 'train'").count() / a.count()
    assert abs(share - 0.8) < 0.03


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
