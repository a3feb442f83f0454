"""Explicit-feedback matrix factorisation and everything scored from factor vectors.

Training uses Spark MLlib's alternating least squares.  Scoring from factor
tables (predictions, per-user top-k, hold-out error) is written against
plain ``id, features`` tables so the same operators serve fitted models and
any other factors.  The per-user top-k avoids a users × items product: users
and items are hashed into blocks of bounded size and each block pair is one
matrix product that keeps only each user's best candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ranking import SCORE_DECIMALS, rank_all, rank_key, top_k
from reelrank.session import ensure_checkpoint_dir, materialize

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
BLOCK_ITEMS = 16384


def check_int_ids(ratings: DataFrame, columns: Sequence[str] = ("user_id", "item_id")) -> None:
    """Fail early when an id does not fit the 32-bit ids that ALS requires."""
    bounds = ratings.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                         *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    for c in columns:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is not None and (lo < INT_MIN or hi > INT_MAX):
            raise ValueError(f"{c} values exceed the 32-bit range; index them first")


def train_als(ratings: DataFrame, rank: int = 100, iterations: int = 5, reg: float = 0.1,
              seed: int = 42, blocks: int | None = None, checkpoint_every: int = 2) -> ALSModel:
    """Fit explicit-feedback ALS on ``user_id, item_id, score`` rows (repeats included).

    Each iteration shuffles every factor to all blocks that rate it.  A checkpoint lets go of
    the shuffles before it, so the disk in use holds those of ``checkpoint_every`` iterations;
    it computes the item factors of its iteration twice.  -1 keeps them all.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, implicitPrefs=False,
              userCol="user_id", itemCol="item_id", ratingCol="score",
              coldStartStrategy="drop", nonnegative=False, checkpointInterval=checkpoint_every)
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(ratings.select("user_id", "item_id", "score"))


def model_factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The user and item factor tables as ``id long, features array<double>``."""
    def typed(df):
        return df.select(F.col("id").cast("long").alias("id"),
                         F.transform("features", lambda x: x.cast("double")).alias("features"))
    return typed(model.userFactors), typed(model.itemFactors)


def dot(a, b):
    """Dot product of two equally long numeric arrays, inside the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict_ratings(user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame,
                    out_col: str = "prediction") -> DataFrame:
    """Score each (user, item) pair as the dot product of its factors, unclipped.

    Pairs whose user or item has no factors drop out.
    """
    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_i"))
    return (pairs.join(users, "user_id", "inner").join(items, "item_id", "inner")
            .withColumn(out_col, dot(F.col("_u"), F.col("_i"))).drop("_u", "_i"))


def rmse(actual: DataFrame, predicted: DataFrame, score_col: str = "score",
         prediction_col: str = "prediction") -> DataFrame:
    """Root mean squared error over the (user, item) pairs both sides have.

    One row: ``n`` matched actual rows and ``rmse`` (null when ``n`` is 0).
    """
    joined = actual.select("user_id", "item_id", score_col).join(
        predicted.select("user_id", "item_id", prediction_col), ["user_id", "item_id"], "inner")
    err = F.col(score_col) - F.col(prediction_col)
    return joined.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def split_ratings(ratings: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 7,
                  labels: Sequence[str] = ("train", "test")) -> DataFrame:
    """Label every row with a side, at random in the given proportions.

    The draw is a seeded hash of the row's values, so the same seed and input
    give the same sides however the data is partitioned or re-read after an
    executor is lost.
    """
    total = float(sum(weights))
    draw = (F.pmod(F.xxhash64(*[F.col(c) for c in ratings.columns], F.lit(seed)),
                   F.lit(1 << 30)) / F.lit(float(1 << 30)))
    side = None
    bound = 0.0
    for w, label in zip(weights, labels):
        bound += w / total
        cond = draw < F.lit(bound)
        side = F.when(cond, F.lit(label)) if side is None else side.when(cond, F.lit(label))
    side = side.otherwise(F.lit(labels[-1]))
    return ratings.withColumn("side", side)


# ------------------------------------------------------------ fold-in

_FOLDED_SCHEMA = "id long, features array<double>, gram array<double>, target array<double>, n long"


def _solve(gram: np.ndarray, target: np.ndarray, n: int, reg: float) -> np.ndarray:
    return np.linalg.solve(gram + reg * n * np.eye(len(target)), target)


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.1,
                  slice_rows: int = 10_000) -> DataFrame:
    """Fit only the users' factors to fixed item factors: ``id, features`` for each user.

    ``ratings`` has one ``user_id, item_id, score`` row per pair; items without factors are
    ignored, and so are users left without any.  A user's vector ``u`` minimises the sum of
    ``(score - u.v)**2`` plus ``reg * n * |u|**2`` over the user's ``n`` items, as one
    half-step of the training does.  The ratings of a user with more than ``slice_rows`` are
    spread over tasks, which return their share of the normal equations.
    """
    known = ratings.join(item_factors.select(F.col("id").alias("item_id"), "features"), "item_id")
    sizes = ratings.join(item_factors.select(F.col("id").alias("item_id")), "item_id", "left_semi").groupBy(
        "user_id").agg(F.count("*").alias("n"))
    slices = F.ceil(F.col("n") / slice_rows)
    dealt = known.join(sizes, "user_id").select(
        "user_id", "score", "features", "n", F.pmod(F.xxhash64("item_id"), slices).alias("slice"))
    tasks = max(1, ratings.count() // slice_rows)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for (user, _), part in group.groupby(["user_id", "slice"]):
            vectors, n = np.vstack(part["features"].to_numpy()), int(part["n"].iat[0])
            gram, target = vectors.T @ vectors, vectors.T @ part["score"].to_numpy()
            rows.append((user, _solve(gram, target, n, reg), None, None, n) if n <= slice_rows
                        else (user, None, gram.ravel(), target, n))
        return pd.DataFrame(rows, columns=["id", "features", "gram", "target", "n"])

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        target = group["target"].sum()
        gram = group["gram"].sum().reshape(len(target), len(target))
        return pd.DataFrame({"id": group["id"].iloc[:1],
                             "features": [_solve(gram, target, int(group["n"].iat[0]), reg)]})

    fitted = materialize(dealt.groupBy(F.pmod(F.xxhash64("user_id", "slice"), F.lit(tasks)))
                         .applyInPandas(fit, _FOLDED_SCHEMA))
    shared = fitted.where("features is null").groupBy("id").applyInPandas(finish, "id long, features array<double>")
    return fitted.where("features is not null").select("id", "features").unionByName(shared)


# ------------------------------------------------------------ blocked top-k

_TOPK_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _empty_topk() -> pd.DataFrame:
    return pd.DataFrame({"user_id": pd.Series([], dtype="int64"),
                         "item_id": pd.Series([], dtype="int64"),
                         "score": pd.Series([], dtype="float64")})


def first_of_rows(key: np.ndarray, keep: np.ndarray, k: int) -> np.ndarray:
    """``keep`` cut to the ``k`` largest keys of each row, of equal ones the first columns.

    ``key`` is -inf where ``keep`` is false.  However many columns tie, ``k`` are left.
    """
    if key.shape[1] <= k:
        return keep
    kth = np.partition(key, key.shape[1] - k, axis=1)[:, -k, None]
    above, equal = keep & (key > kth), keep & (key == kth)
    room = k - above.sum(axis=1, keepdims=True)
    return above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room))


def _best_of_rows(scores: np.ndarray, keep: np.ndarray, uid: np.ndarray, iid: np.ndarray, k: int) -> pd.DataFrame:
    """Each row's ``k`` best kept scores, ties by item id; ``iid`` ascends."""
    key = np.where(keep, np.round(scores, SCORE_DECIMALS), -np.inf)
    if k <= 0:
        return _empty_topk()
    rows, cols = np.nonzero(first_of_rows(key, keep, k))
    if rows.size == 0:
        return _empty_topk()
    out = pd.DataFrame({"_row": rows, "user_id": uid[rows], "item_id": iid[cols],
                        "score": scores[rows, cols], "_r": key[rows, cols]})
    out = out.sort_values(["_row", "_r", "item_id"], ascending=[True, False, True])
    return out[["user_id", "item_id", "score"]]


def _block_top_k(min_score: float | None, k: int, rows: int = 512):
    """Score a block's users with its items, ``rows`` users at a time."""
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        users = pdf[pdf["_side"] == 0]
        items = pdf[pdf["_side"] == 1].sort_values("id")
        if users.empty or items.empty:
            return _empty_topk()
        v = np.vstack(items["features"].to_numpy()).astype(np.float64)
        iid = items["id"].to_numpy(dtype=np.int64)
        found = []
        for low in range(0, len(users), rows):
            part = users.iloc[low:low + rows]
            scores = np.vstack(part["features"].to_numpy()).astype(np.float64) @ v.T
            keep = (np.ones_like(scores, dtype=bool) if min_score is None
                    else scores > min_score)
            for row, seen in enumerate(part["_seen"]):
                if seen is not None:
                    keep[row, np.searchsorted(iid, seen)] = False
            found.append(_best_of_rows(scores, keep, part["id"].to_numpy(dtype=np.int64), iid, k))
        return pd.concat(found, ignore_index=True)
    return score


def _grid(n_users: int, n_items: int, parallelism: int, largest: int = 4096) -> tuple[int, int]:
    """User and item block counts: blocks of at most ``largest`` rows, about two groups per core."""
    ib = max(1, math.ceil(n_items / largest))
    ub = max(math.ceil(n_users / largest), math.ceil(2 * max(parallelism, 1) / ib), 1)
    return min(ub, max(n_users, 1)), ib


def recommend_top_k(user_factors: DataFrame, item_factors: DataFrame, k: int = 20,
                    min_score: float | None = 0.0, exclude: DataFrame | None = None,
                    block_size: int | None = None) -> DataFrame:
    """Each user's ``k`` best items by dot product, strictly above ``min_score``.

    Order: score rounded to 9 decimals descending, then item id.  With
    ``exclude`` (``user_id, item_id`` rows) those items are never
    candidates: each block gets its users' excluded items among its own and
    masks them, so a user who has seen most items still costs ``k`` rows a block.
    Of more than ``BLOCK_ITEMS`` items, users meet only the blocks that can change their
    list (see ``recommend_by_norm``), unless ``block_size`` is given.
    Returns ``user_id, rank, item_id, score``.
    """
    users = user_factors.select("id", "features")
    items = item_factors.select("id", "features")
    n_users, n_items = users.count(), items.count()
    if not block_size and n_items > BLOCK_ITEMS:
        return recommend_by_norm(users, items, k, min_score, exclude, BLOCK_ITEMS)
    if block_size:
        ub = max(1, math.ceil(n_users / block_size))
        ib = max(1, math.ceil(n_items / block_size))
    else:
        ub, ib = _grid(n_users, n_items, users.sparkSession.sparkContext.defaultParallelism)
    u = (users.withColumn("_ub", F.pmod(F.xxhash64("id"), F.lit(ub)).cast("int"))
         .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(ib - 1))))
         .withColumn("_side", F.lit(0)))
    v = (items.withColumn("_ib", F.pmod(F.xxhash64("id"), F.lit(ib)).cast("int"))
         .withColumn("_ub", F.explode(F.sequence(F.lit(0), F.lit(ub - 1))))
         .withColumn("_side", F.lit(1)))
    nothing = F.lit(None).cast("array<long>")
    if exclude is None:
        u = u.withColumn("_seen", nothing)
    else:
        item_id = F.col("item_id").cast(items.schema["id"].dataType)
        seen = (exclude.select(F.col("user_id").alias("id"), item_id.alias("item_id"))
                .join(items.select(F.col("id").alias("item_id")), "item_id", "left_semi")
                .groupBy("id", F.pmod(F.xxhash64("item_id"), F.lit(ib)).cast("int").alias("_ib"))
                .agg(F.collect_set(F.col("item_id").cast("long")).alias("_seen")))
        u = u.join(seen, ["id", "_ib"], "left")
    cols = ["_ub", "_ib", "_side", "id", "features", "_seen"]
    both = u.select(*cols).unionByName(v.withColumn("_seen", nothing).select(*cols))
    cands = both.groupBy("_ub", "_ib").applyInPandas(_block_top_k(min_score, k), schema=_TOPK_SCHEMA)
    ranked = top_k(cands, ["user_id"], [rank_key("score"), F.col("item_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "score")


def _promising_blocks(direction: np.ndarray, blocks: list, k: int, min_score: float | None):
    """Arrow-batched: the blocks, after the first, that can still change each user's list.

    A block's best score is at most what its smallest and largest entries allow, and at most
    the share along ``direction`` plus the product of the lengths left across it.
    """
    low, high = (np.array([row[name] for row in blocks]) for name in ("low", "high"))
    near, far, across = (np.array([row[name] for row in blocks]) for name in ("near", "far", "across"))
    numbers = np.array([row["_ib"] for row in blocks], dtype=np.int32)
    floor = -np.inf if min_score is None else min_score

    def choose(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            u = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
            along = u @ direction
            rest = np.sqrt(np.maximum((u * u).sum(axis=1) - along ** 2, 0.0))
            best = np.minimum(np.maximum(u, 0) @ high.T + np.minimum(u, 0) @ low.T,
                              np.maximum(np.outer(along, near), np.outer(along, far)) + np.outer(rest, across))
            wanted = np.where(pdf["_n"].fillna(0) >= k, pdf["_least"].astype(float), floor)
            # Scores that are equal after rounding are ordered by item, so a little less than the score must do.
            keep = best >= wanted[:, None] - 1e-8
            yield pd.DataFrame({"id": pdf["id"], "features": pdf["features"],
                                "_blocks": [numbers[row] for row in keep]})[keep.any(axis=1)]
    return choose


def recommend_by_norm(user_factors: DataFrame, item_factors: DataFrame, k: int = 20,
                      min_score: float | None = 0.0, exclude: DataFrame | None = None,
                      block_size: int = 4096) -> DataFrame:
    """The result of ``recommend_top_k`` without multiplying every user with every item.

    Blocks take items in order of the score that they can reach with usual users: that of the
    average user, and the item's length times how far users differ from it.  The first block
    gives each user a ``k``-th best score; a later one can hold a better item only if the
    bounds of its items' entries and lengths reach that score.  Each user meets only such blocks.
    """
    width = user_factors.select(F.size("features")).first()
    if width is None:
        return recommend_top_k(user_factors, item_factors, k, min_score, exclude, block_size)
    square = dot(F.col("features"), F.col("features"))
    *mean, power = user_factors.agg(*[F.avg(F.col("features")[i]) for i in range(width[0])], F.avg(square)).first()
    length = float(np.linalg.norm(mean))
    direction = np.array(mean) / (length or 1.0)
    spread = math.sqrt(max(power - length ** 2, 0.0))
    along = dot(F.col("features"), F.lit(direction))
    placed = materialize(rank_all(item_factors.select("id", "features", along.alias("_along")),
                                  [(length * F.col("_along") + spread * F.sqrt(square)).desc(), F.col("id")], "_rank")
                         .withColumn("_ib", F.floor((F.col("_rank") - 1) / block_size).cast("int")))
    users = user_factors.select("id", "features")
    first = materialize(recommend_top_k(users, placed.where("_ib = 0"), k, min_score, exclude, block_size))
    across = F.sqrt(F.greatest(square - F.col("_along") ** 2, F.lit(0.0)))
    blocks = placed.where("_ib > 0").groupBy("_ib").agg(
        F.array(*[F.min(F.col("features")[i]) for i in range(width[0])]).alias("low"),
        F.array(*[F.max(F.col("features")[i]) for i in range(width[0])]).alias("high"),
        F.min("_along").alias("near"), F.max("_along").alias("far"), F.max(across).alias("across")).collect()
    if not blocks:
        return first
    reached = first.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("_n"), F.min("score").alias("_least"))
    asking = materialize(users.join(reached, "id", "left").mapInPandas(
        _promising_blocks(direction, blocks, k, min_score), "id long, features array<double>, _blocks array<int>"))
    later = placed.where("_ib > 0").select("id", "features", "_ib")
    groups, _ = _grid(asking.count(), len(blocks) * block_size, users.sparkSession.sparkContext.defaultParallelism, block_size)
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    nothing = F.lit(None).cast("array<long>")
    asked = asking.select(group.alias("_ub"), F.explode("_blocks").alias("_ib"), F.lit(0).alias("_side"),
                          "id", "features")
    if exclude is None:
        asked = asked.withColumn("_seen", nothing)
    else:
        seen = (exclude.select(F.col("user_id").alias("id"), "item_id")
                .join(later.select(F.col("id").alias("item_id"), "_ib"), "item_id")
                .groupBy("id", "_ib").agg(F.collect_set(F.col("item_id").cast("long")).alias("_seen")))
        asked = asked.join(seen, ["id", "_ib"], "left").select("_ub", "_ib", "_side", "id", "features", "_seen")
    offered = asked.select("_ub", "_ib").distinct().join(later, "_ib").select(
        "_ub", "_ib", F.lit(1).alias("_side"), "id", "features", nothing.alias("_seen"))
    found = asked.unionByName(offered).groupBy("_ub", "_ib").applyInPandas(_block_top_k(min_score, k), _TOPK_SCHEMA)
    ranked = top_k(first.drop("rank").unionByName(found), ["user_id"], [rank_key("score"), F.col("item_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "score")


def recommend_for_users(model: ALSModel, k: int = 20, min_score: float = 0.0) -> DataFrame:
    """Each user's best ``k`` predictions from a fitted model, strictly above ``min_score``.

    Already-rated items are kept.  Scores are the model's factor dot products.
    """
    user_factors, item_factors = model_factors(model)
    return recommend_top_k(user_factors, item_factors, k=k, min_score=min_score)


def tune_als(train: DataFrame, test: DataFrame, ranks: Sequence[int] = (50, 100, 200),
             regs: Sequence[float] = (1e-4, 1e-3, 0.1), iterations: int = 5,
             seed: int = 42, parallelism: int = 3, blocks: int | None = None) -> DataFrame:
    """Fit every (rank, regularisation) on one split and report hold-out RMSE with a ``best`` flag.

    Test rows whose user or item is absent from training are not scored.
    The best row has the lowest RMSE, ties to the smaller rank, then the
    smaller regularisation.  Like MLlib's tuning estimators, up to
    ``parallelism`` fits are submitted at once from a thread pool, since a
    single ALS fit leaves much of a cluster idle between its many small
    stages.  The grid itself is a handful of numbers built on the driver.
    """
    from multiprocessing.pool import ThreadPool

    spark = train.sparkSession
    pairs = test.select("user_id", "item_id").distinct()
    grid = [(int(rank), float(reg)) for rank in ranks for reg in regs]

    def evaluate(setting):
        rank, reg = setting
        model = train_als(train, rank=rank, iterations=iterations, reg=reg, seed=seed,
                          blocks=blocks, checkpoint_every=-1)
        users, items = model_factors(model)
        err = rmse(test, predict_ratings(users, items, pairs)).first()
        return rank, reg, err["rmse"]

    with ThreadPool(processes=max(1, min(parallelism, len(grid)))) as pool:
        rows = pool.map(evaluate, grid)
    table = spark.createDataFrame(rows, "rank int, reg double, rmse double")
    order = [F.col("rmse").asc_nulls_last(), F.col("rank"), F.col("reg")]
    ranked = top_k(table, [], order, None, rank_col="_pos")
    return ranked.select("rank", "reg", "rmse", (F.col("_pos") == 1).alias("best"))
