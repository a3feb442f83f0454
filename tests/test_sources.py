"""Text loaders and stored-table round trips on files the tests write."""

from __future__ import annotations

import os

import pytest

from reelrank.schemas import USERS
from reelrank.sources import text_lines
from reelrank.sources.tables import read_table, write_search_documents, write_table


def write_text(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_loaders_type_and_reject(spark, scratch_dir):
    # Made-up file contents, including malformed lines.
    movies = write_text(scratch_dir, "movies.txt", [
        " 7 ^Film (1999)^Text^90 minutes^May 1, 1999^1999^English^Drama|War^A|B^C",
        "8^Only^three",
        "9^Extra (2001)^d^1^2^3^4^Comedy^x^y^extra"])
    ratings = write_text(scratch_dir, "ratings.txt", ["1,7,4.5,100", "user,item,score,ts",
                                                      "2,7, 3.0,5", "3,9,4,7,extra"])
    tags = write_text(scratch_dir, "tags.txt", ["1,7, Noir ,5", "1,7,a,b,6", "2,9,,9"])
    got = text_lines.load_items(spark, movies, on_error="drop").collect()
    assert sorted(r["item_id"] for r in got) == [7, 9]
    assert [r for r in got if r["item_id"] == 7][0]["name"] == "Film (1999)"
    with pytest.raises(ValueError):
        text_lines.load_items(spark, movies)
    assert sorted((r["user_id"], r["score"]) for r in
                  text_lines.load_ratings(spark, ratings, on_error="drop").collect()) == [(1, 4.5), (3, 4.0)]
    assert sorted((r["item_id"], r["tag"]) for r in
                  text_lines.load_tags(spark, tags, on_error="drop").collect()) == [(7, "Noir"), (9, "")]


def test_stored_table_round_trip(spark, sf_small, scratch_dir):
    users = spark.read.parquet(f"{sf_small}/users.parquet")
    location = os.path.join(scratch_dir, "users")
    write_table(users, location, cluster_by=["user_id"])
    write_table(users, location, cluster_by=["user_id"])
    back = read_table(spark, location, USERS)
    assert back.schema == USERS or [f.name for f in back.schema] == USERS.fieldNames()
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0
    files = [f for f in os.listdir(location) if f.endswith(".parquet")]
    ids = [read_table(spark, os.path.join(location, f), USERS).select("user_id").collect()
           for f in sorted(files)]
    for part in ids:
        values = [r[0] for r in part]
        assert values == sorted(values)


def test_json_round_trip(spark, sf_small, scratch_dir):
    users = spark.read.parquet(f"{sf_small}/users.parquet")
    location = os.path.join(scratch_dir, "users_json")
    write_table(users, location, fmt="json", cluster_by=["user_id"])
    back = read_table(spark, location, USERS, fmt="json")
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0


def test_search_documents_one_per_id(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "item_id long, tags string")
    location = os.path.join(scratch_dir, "docs")
    write_search_documents(docs, location)
    back = {r["item_id"]: r["tags"] for r in read_table(spark, location).collect()}
    assert back == {1: "a", 2: None}
