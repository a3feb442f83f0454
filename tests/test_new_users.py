"""Fold-in against a direct solution, and publishing of user lists."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import factorization
from reelrank.plans import maintenance, new_users
from reelrank.sources import releases


@pytest.mark.parametrize("slice_rows", [10_000, 3])
def test_fold_in_solves_each_user(spark, slice_rows):
    rng = np.random.default_rng(4)
    vectors = {int(item): rng.normal(size=5) for item in range(40)}
    factors = spark.createDataFrame([(item, v.tolist()) for item, v in vectors.items()], "id long, features array<double>")
    rated = [(user, item, float(rng.integers(1, 11)) / 2) for user in range(12)
             for item in rng.choice(45, size=1 + user * 3, replace=False).tolist()]
    ratings = spark.createDataFrame([*rated, (99, 44, 5.0)], "user_id long, item_id long, score double")
    found = {row.id: row.features for row in factorization.fold_in_users(ratings, factors, 0.1, slice_rows).collect()}
    expected = {}
    for user in range(12):
        own = [(vectors[item], score) for name, item, score in rated if name == user and item in vectors]
        if own:
            v, r = np.array([v for v, _ in own]), np.array([score for _, score in own])
            expected[user] = np.linalg.solve(v.T @ v + 0.1 * len(own) * np.eye(5), v.T @ r)
    assert found.keys() == expected.keys()
    for user, vector in expected.items():
        np.testing.assert_allclose(found[user], vector, atol=1e-9)


def test_new_users_get_unseen_movies_by_their_last_scores(spark):
    factors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.0, 1.0]), (4, [-1.0, 0.0])],
                                    "id long, features array<double>")
    ratings = spark.createDataFrame([(7, 1)], "user_id long, item_id long")
    events = spark.createDataFrame([(1, 8, 1, 1.0, 50), (2, 8, 1, 5.0, 60), (3, 8, 1, 2.0, 40), (4, 7, 2, 5.0, 60),
                                    (5, 9, 77, 5.0, 60)], "seq long, user_id long, item_id long, score double, ts long")
    lists = new_users.new_user_lists(factors, ratings, events).collect()
    assert [(row.user_id, row.rank, row.item_id) for row in lists] == [(8, 1, 2)]
    assert abs(lists[0].score - 5 / 1.1 * 0.9) < 1e-9


def test_lists_are_replaced_in_one_step(spark, scratch_dir):
    schema = "user_id long, item_id long, score double"
    maintenance.publish_user_lists(spark.createDataFrame([(user, 1, 2.0) for user in range(50)], schema), scratch_dir)
    before = releases.current_release(spark, scratch_dir)["user_lists"]
    updates = spark.createDataFrame([(3, 5, 4.0), (3, 6, 3.0)], schema)
    users = spark.createDataFrame([(3,), (4,)], "user_id long")
    replaced = {tuple(row) for row in maintenance.replace_user_lists(updates, users, scratch_dir).collect()}
    assert replaced == {(3, 5, 4.0), (3, 6, 3.0)} | {(user, 1, 2.0) for user in range(50) if user not in (3, 4)}
    assert releases.read(spark, before).count() == 50
    after = releases.current_release(spark, scratch_dir)["user_lists"]
    touched = {str(row[0]) for row in users.select(releases.bucket_of(["user_id"], 16)).collect()}
    assert all(after["folders"][name] == before["folders"][name] for name in before["folders"].keys() - touched)


def test_added_lists_leave_others_alone(spark, scratch_dir):
    schema = "user_id long, rank int, item_id long, score double"
    for lists in ([(1, 1, 9, 4.0)], [(2, 1, 8, 3.0)], [(2, 1, 8, 3.0)]):
        found = new_users.add_user_lists(spark.createDataFrame(lists, schema), scratch_dir).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 9, 4.0), (2, 1, 8, 3.0)]


def test_a_failed_change_publishes_nothing(spark, scratch_dir):
    maintenance.publish_user_lists(spark.createDataFrame([(1, 1, 2.0)], "user_id long, item_id long, score double"),
                                   scratch_dir)
    broken = spark.createDataFrame([(1, 2, "x")], "user_id long, item_id long, score string").selectExpr(
        "user_id", "item_id", "cast(raise_error('lost') as double) as score")
    with pytest.raises(Exception, match="lost"):
        maintenance.replace_user_lists(broken, broken.select("user_id"), scratch_dir)
    assert [tuple(row) for row in releases.read_current(spark, scratch_dir, "user_lists").collect()] == [(1, 1, 2.0)]
