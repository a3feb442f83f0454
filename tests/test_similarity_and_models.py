"""Similarity and factor-model operators against brute force on built inputs."""

from __future__ import annotations

import math
import struct
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import factorization, similarity


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, returned signed."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_buckets_match_murmur3(spark):
    terms = ["Action", "Adventure", "Comedy", "Crime", "Animation", "War", "Sci-Fi", "é", "東京",
             "(no genres listed)", " Drama "]
    movies = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "item_id long, genres string")
    got = {r["item_id"]: r["bucket"] for r in similarity.term_frequencies(movies, 50).collect()}
    for i, t in enumerate(terms):
        assert got[i] == murmur3_32(t.encode("utf-8")) % 50


def brute_force_pairs(vectors, threshold):
    ids = sorted(vectors)
    out = {}
    for a in ids:
        for b in ids:
            va, vb = np.array(vectors[a]), np.array(vectors[b])
            na, nb = np.linalg.norm(va), np.linalg.norm(vb)
            if a == b or na == 0 or nb == 0:
                continue
            c = float(va @ vb / (na * nb))
            if round(c, 9) > threshold:
                out[(a, b)] = c
    return out


def test_dense_blocks_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).round(2).tolist() for i in range(60)}
    vectors[60] = [0.0, 0.0, 0.0, 0.0]
    vectors[61] = vectors[1]
    df = spark.createDataFrame(list(vectors.items()), "id long, features array<double>")
    want = brute_force_pairs(vectors, 0.3)
    got = {(r["item_id"], r["neighbor_id"]): r["score"] for r in
           similarity.dense_cosine_pairs(df, 0.3, block_size=7).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-12)
    capped = similarity.cosine_neighbors(df, 0.3, k=3).collect()
    for item in vectors:
        mine = sorted((r for r in capped if r["item_id"] == item), key=lambda r: r["rank"])
        best = sorted(((-round(s, 9), b) for (a, b), s in want.items() if a == item))[:3]
        assert [r["neighbor_id"] for r in mine] == [b for _, b in best]


def test_sparse_equals_dense(spark):
    movies = spark.createDataFrame(
        [(1, "A|B"), (2, "A|B|B"), (3, "A"), (4, "C|B"), (5, "C"), (6, "A|C|D"), (7, ""),
         (8, "D|D")], "item_id long, genres string")
    sparse = {(r["item_id"], r["neighbor_id"]): r["score"]
              for r in similarity.content_similarity(movies, threshold=0.2).collect()}
    weights = similarity.tfidf(similarity.term_frequencies(movies), movies.count())
    vocab = sorted({r["term"] for r in weights.collect()})
    dense = {}
    for r in weights.collect():
        dense.setdefault(r["item_id"], [0.0] * len(vocab))[vocab.index(r["term"])] = r["weight"]
    want = brute_force_pairs(dense, 0.2)
    assert set(sparse) == set(want)
    for key, value in want.items():
        assert sparse[key] == pytest.approx(value, abs=1e-12)


def test_approximate_neighbours_recall(spark, sf_mid):
    from reelrank.sources.tables import load
    vectors = similarity.rating_histogram_vectors(load(spark, sf_mid, "ratings"))
    exact = similarity.cosine_neighbors(vectors, 0.6, k=20)
    approx = similarity.approx_cosine_neighbors(vectors, 0.6, k=20)
    e = {(r["item_id"], r["neighbor_id"]): r["score"] for r in exact.collect()}
    a = {(r["item_id"], r["neighbor_id"]): r["score"] for r in approx.collect()}
    assert len(set(e) & set(a)) / len(e) >= 0.9
    assert all(k[0] != k[1] for k in a)
    per_item = {}
    for k in a:
        per_item[k[0]] = per_item.get(k[0], 0) + 1
    assert max(per_item.values()) <= 20
    # Every returned score is the true cosine.
    vecs = {r["id"]: np.array(r["features"]) for r in vectors.collect()}
    for (x, y), s in list(a.items())[:500]:
        c = vecs[x] @ vecs[y] / (np.linalg.norm(vecs[x]) * np.linalg.norm(vecs[y]))
        assert s == pytest.approx(c, rel=1e-9) and s > 0.6


def planted_ratings(spark, users=60, items=40, rank=3, seed=5):
    rng = np.random.default_rng(seed)
    u = rng.normal(size=(users, rank))
    v = rng.normal(size=(items, rank))
    full = u @ v.T
    rows = []
    for i in range(users):
        for j in range(items):
            if rng.random() < 0.5:
                rows.append((i, j, float(full[i, j])))
    return spark.createDataFrame(rows, "user_id long, item_id long, score double")


def test_als_factors_and_quality(spark):
    ratings = planted_ratings(spark)
    sides = factorization.split_ratings(ratings, seed=1)
    train = sides.filter("side = 'train'").drop("side")
    test = sides.filter("side = 'test'").drop("side")
    model = factorization.train_als(train, rank=5, iterations=10, reg=0.01, seed=1)
    users, items = factorization.model_factors(model)
    assert all(len(r["features"]) == 5 for r in users.collect())
    predicted = factorization.predict_ratings(users, items, test.select("user_id", "item_id"))
    err = factorization.rmse(test, predicted).first()["rmse"]
    mean = train.agg(F.avg("score")).first()[0]
    base = math.sqrt(test.agg(F.avg((F.col("score") - mean) ** 2)).first()[0])
    assert err < base


def test_recommend_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(9)
    uf = {i: rng.normal(size=3).round(1).tolist() for i in range(25)}
    vf = {j: rng.normal(size=3).round(1).tolist() for j in range(30)}
    users = spark.createDataFrame(list(uf.items()), "id long, features array<double>")
    items = spark.createDataFrame(list(vf.items()), "id long, features array<double>")
    seen = spark.createDataFrame([(0, 1), (0, 2), (3, 5)], "user_id long, item_id long")
    for exclude in (None, seen):
        got = factorization.recommend_top_k(users, items, k=4, min_score=0.0, exclude=exclude,
                                            block_size=6).collect()
        skip = {(0, 1), (0, 2), (3, 5)} if exclude is not None else set()
        for u, fu in uf.items():
            scores = [(-round(float(np.dot(fu, fv)), 9), j, float(np.dot(fu, fv)))
                      for j, fv in vf.items() if (u, j) not in skip]
            want = [j for key, j, s in sorted(scores) if s > 0][:4]
            mine = [r["item_id"] for r in sorted((r for r in got if r["user_id"] == u),
                                                 key=lambda r: r["rank"])]
            assert mine == want


def test_item_similarity_symmetric(spark):
    model = factorization.train_als(planted_ratings(spark), rank=4, iterations=5, reg=0.1, seed=2)
    _, items = factorization.model_factors(model)
    pairs = {(r["item_id"], r["neighbor_id"]): r["score"]
             for r in similarity.dense_cosine_pairs(items, 0.6, block_size=9).collect()}
    assert pairs and all(a != b for a, b in pairs)
    for (a, b), s in pairs.items():
        assert pairs[(b, a)] == pytest.approx(s, abs=1e-9)


def test_tuning_grid_flags_one_best(spark):
    ratings = planted_ratings(spark)
    sides = factorization.split_ratings(ratings, seed=3)
    grid = factorization.tune_als(sides.filter("side = 'train'"), sides.filter("side = 'test'"),
                                  ranks=(2, 3), regs=(0.01, 0.1), iterations=3).collect()
    assert len(grid) == 4 and sum(r["best"] for r in grid) == 1
    best = min(grid, key=lambda r: (r["rmse"], r["rank"], r["reg"]))
    assert best["best"] and all(math.isfinite(r["rmse"]) for r in grid)


def _brute_content(movies_rows, threshold, buckets=None):
    terms = {}
    for item, genres in movies_rows:
        for t in [x for x in genres.split("|") if x != ""]:
            key = murmur3_32(t.encode("utf-8")) % buckets if buckets else t
            terms.setdefault(item, {}).setdefault(key, 0)
            terms[item][key] += 1
    n = len(movies_rows)
    df = {}
    for feats in terms.values():
        for f in feats:
            df[f] = df.get(f, 0) + 1
    vocab = sorted(df, key=str)
    vectors = {item: [feats.get(f, 0) * math.log((n + 1) / (df[f] + 1)) for f in vocab]
               for item, feats in terms.items()}
    return brute_force_pairs(vectors, threshold)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.9])
def test_prefix_filtered_sparse_pairs_are_complete(spark, threshold):
    rng = np.random.default_rng(int(threshold * 10))
    words = ["Drama", "drama", "War", "Comedy", "Sci-Fi", "Noir", "Crime ", "Kids", "é", "(none)"]
    movies_rows = []
    for i in range(120):
        picks = rng.choice(len(words), size=rng.integers(0, 5), replace=True)
        movies_rows.append((i, "|".join(words[p] for p in picks)))
    movies = spark.createDataFrame(movies_rows, "item_id long, genres string")
    got = {(r["item_id"], r["neighbor_id"]): r["score"]
           for r in similarity.content_similarity(movies, threshold=threshold).collect()}
    want = _brute_content(movies_rows, threshold)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_hashed_content_similarity_matches_brute_force(spark, sf_small):
    movies = spark.read.parquet(f"{sf_small}/movies.parquet").select("item_id", "genres")
    rows_ = [(r["item_id"], r["genres"]) for r in movies.collect()]
    got = {(r["item_id"], r["neighbor_id"]): r["score"]
           for r in similarity.content_similarity(movies, num_features=50).collect()}
    want = _brute_content(rows_, 0.6, buckets=50)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_lists_cut_at_their_reach_start_like_whole_lists(spark):
    movies = spark.createDataFrame(
        [(i, ["War", "War|Drama", "War|Drama|Noir", "Kids", "War|War"][i % 5]) for i in range(60)],
        "item_id long, genres string")
    pairs, members = similarity.content_vector_pairs(movies, None, 0.3)
    whole = similarity.rank_neighbors(similarity.expand_vector_pairs(pairs, members)).collect()
    reach = {0: 3, 1: 15, 3: 100, 7: 1, 59: 30}
    asked = spark.createDataFrame([*reach.items(), (7, 2)], "item_id long, reach long")
    cut = similarity.expand_vector_pairs(pairs, members, left_ids=asked)
    reach[7] = 2
    assert cut.count() <= sum(reach.values()) + len(reach)
    got = {(r["item_id"], r["rank"], r["neighbor_id"]) for r in similarity.rank_neighbors(cut).collect()
           if r["rank"] <= reach[r["item_id"]]}
    assert got == {(r["item_id"], r["rank"], r["neighbor_id"]) for r in whole
                   if r["rank"] <= reach.get(r["item_id"], 0)}


def test_asked_pairs_are_scored_without_whole_lists(spark):
    movies = spark.createDataFrame([(1, "War"), (2, "War"), (3, "Kids"), (4, "War|Kids")], "item_id long, genres string")
    pairs, members = similarity.content_vector_pairs(movies, None, 0.6)
    asked = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (1, 3), (3, 4), (4, 9)], "item_id long, neighbor_id long")
    got = {(r["item_id"], r["neighbor_id"]) for r in similarity.expand_asked_pairs(pairs, members, asked).collect()}
    every = {(r["item_id"], r["neighbor_id"]) for r in similarity.expand_vector_pairs(pairs, members).collect()}
    assert got == every & {(1, 2), (1, 3), (3, 4)} and (1, 2) in got


def test_asked_pairs_compare_no_other_vectors(spark, monkeypatch):
    rows_ = [(1, "War|War|Kids"), (2, "War"), (3, "Kids"), (4, "War|Kids"), (5, None), (6, "Noir|War")]
    movies = spark.createDataFrame(rows_, "item_id long, genres string")
    weights, feature = similarity.content_weights(movies)
    every = {(r["item_id"], r["neighbor_id"]): r["score"]
             for r in similarity.sparse_cosine_pairs(weights, 0.6, feature).collect()}
    asked = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (1, 1), (3, 4), (5, 1), (4, 9), (6, 2), (None, 1)],
                                  "item_id long, neighbor_id long")
    monkeypatch.setattr(similarity, "_blocked_dots", None)
    got = similarity.asked_cosine_pairs(weights, asked, 0.6, feature).collect()
    want = {pair: every[pair] for pair in every.keys() & {(1, 2), (2, 1), (3, 4), (6, 2)}}
    assert len(got) == len(want) > 1
    assert {(r["item_id"], r["neighbor_id"]): r["score"] for r in got} == pytest.approx(want, abs=1e-9)


def test_users_with_many_equal_scores_need_little_memory():
    items = pd.DataFrame({"_side": 1, "id": np.arange(8192)[::-1], "features": [np.ones(2)] * 8192, "_seen": None})
    users = pd.DataFrame({"_side": 0, "id": np.arange(256), "features": [np.ones(2)] * 256,
                          "_seen": [np.array([0, 2])] * 256})
    tracemalloc.start()
    found = factorization._block_top_k(0.0, 3)(pd.concat([users, items], ignore_index=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["item_id"].tolist() == [1, 3, 4] * 256
    assert peak < 100e6


def test_many_vectors_probing_one_cluster_need_little_memory():
    queries = pd.DataFrame({"_role": 0, "id": np.arange(20_000), "unit": [np.array([0.6, 0.8])] * 20_000})
    members = queries.iloc[:1000][::-1].assign(_role=1)
    tracemalloc.start()
    found = similarity._cluster_scorer(0.6, 2)(pd.concat([queries, members], ignore_index=True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.groupby("item_id")["neighbor_id"].apply(list).iloc[:4].tolist() == [[1, 2], [0, 2], [0, 1], [0, 1]]
    assert len(found) == 40_000 and peak < 100e6


def test_fitting_lets_go_of_earlier_shuffles(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.glob("rdd-*"))
    factorization.train_als(planted_ratings(spark), rank=2, iterations=3, blocks=2)
    assert set(folder.glob("rdd-*")) - before
