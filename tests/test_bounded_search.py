"""Lists found with fewer comparisons equal those found with all."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import factorization, similarity

SCHEMA = "id long, features array<double>"


def made_up_factors(spark, count: int, seed: int, spread: float):
    rng = np.random.default_rng(seed)
    lengths = np.exp(spread * rng.normal(size=count))
    return spark.createDataFrame([(n, (length * np.round(rng.normal(size=4), 2)).tolist())
                                  for n, length in enumerate(lengths)], SCHEMA)


def listed(frame):
    return sorted((row[0], row[1], row[2], round(row[3], 9)) for row in frame.collect())


@pytest.mark.parametrize("excluding", [False, True])
def test_blocks_by_length_keep_the_same_lists(spark, excluding):
    users, items = made_up_factors(spark, 60, 1, 0.5), made_up_factors(spark, 300, 2, 1.5)
    rng = np.random.default_rng(3)
    seen = spark.createDataFrame([(int(u), int(i)) for u, i in zip(rng.integers(0, 60, 4000), rng.integers(0, 300, 4000))],
                                 "user_id long, item_id long") if excluding else None
    everything = factorization.recommend_top_k(users, items, k=7, exclude=seen)
    assert listed(factorization.recommend_by_norm(users, items, k=7, exclude=seen, block_size=20)) == listed(everything)


def test_users_skip_blocks_of_short_items(spark, monkeypatch):
    met = []
    grid = factorization._grid
    monkeypatch.setattr(factorization, "_grid", lambda users, *rest: met.append(users) or grid(users, *rest))
    users = made_up_factors(spark, 50, 1, 0.1)
    long = [(n, [10.0 if n % 8 & 1 << bit else -10.0 for bit in range(3)] + [0.0]) for n in range(40)]
    items = spark.createDataFrame(long + [(n, [0.001] * 4) for n in range(40, 400)], SCHEMA)
    assert listed(factorization.recommend_by_norm(users, items, k=5, block_size=40)) == listed(
        factorization.recommend_top_k(users, items, k=5))
    assert met[0] < 5


def test_neighbours_of_some_equal_those_of_all(spark):
    vectors = made_up_factors(spark, 200, 5, 1.0)
    seeds = spark.createDataFrame([(3,), (3,), (77,), (999,)], "id long")
    everything = similarity.cosine_neighbors(vectors, 0.6, 9).where("item_id in (3, 77)")
    found = similarity.neighbors_of(seeds, vectors, 0.6, 9)
    assert listed(found.select("item_id", "neighbor_id", "rank", "score")) == listed(
        everything.select("item_id", "neighbor_id", "rank", "score"))


@pytest.mark.parametrize("least", [None, 0.0])
def test_users_who_score_alike_meet_the_first_blocks_only(spark, monkeypatch, least):
    met = []
    grid = factorization._grid
    monkeypatch.setattr(factorization, "_grid", lambda users, *rest: met.append(users) or grid(users, *rest))
    users = spark.createDataFrame([(n, [3.0 + n % 7 / 7, 1.0]) for n in range(50)], SCHEMA)
    items = spark.createDataFrame([(n, [1.0, 1.0 - 4 * (n * 37 % 400) / 400]) for n in range(400)], SCHEMA)
    seen = spark.createDataFrame([(5, n) for n in range(395)], "user_id long, item_id long")
    everything = listed(factorization.recommend_top_k(users, items, 5, least, seen))
    met.clear()
    monkeypatch.setattr(factorization, "BLOCK_ITEMS", 40)
    assert listed(factorization.recommend_top_k(users, items, 5, least, seen)) == everything
    assert met == [1]
