"""Term features, TF-IDF and cosine similarity between movies.

Two exact all-pairs strategies, both keeping every pair above the threshold:

* **Sparse** vectors (TF-IDF of genre terms).  Movies with identical term
  counts have identical vectors, so vectors are deduplicated first and scored
  block by block over their common terms; the pairs of distinct vectors are
  then expanded back to movie pairs.  The work grows with the number of
  distinct vectors, not the number of movies.
* **Dense** vectors (model factors, rating histograms).  Vectors are
  normalised once, hashed into blocks of bounded size, and each pair of
  blocks is multiplied as one matrix product inside an Arrow-batched pandas
  function that keeps only pairs above the threshold (and, with a cap, each
  id's best ``k`` within the block pair).  Memory per task is bounded by the
  block size whatever the catalogue size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ranking import SCORE_DECIMALS, rank_key, top_k
from reelrank.functions.text import genre_terms
from reelrank.operators.factorization import first_of_rows, recommend_top_k
from reelrank.session import materialize


# ---------------------------------------------------------------- features

def term_frequencies(movies: DataFrame, num_features: int | None = None,
                     text_col: str = "genres") -> DataFrame:
    """Raw genre term counts per movie.

    Exact mode (``num_features=None``) gives ``item_id, term, tf`` with the
    terms as written.  Hashed mode maps each term to one of ``num_features``
    buckets with MurmurHash3 (x86, 32-bit, seed 42, non-negative modulo), as
    ``pyspark.ml.feature.HashingTF`` does, and gives ``item_id, bucket, tf``;
    distinct terms may share a bucket.  Movies without terms give no rows.
    """
    terms = movies.select("item_id", genre_terms(text_col).alias("_terms"))
    if num_features is None:
        return (terms.select("item_id", F.explode("_terms").alias("term"))
                .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    hashed = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=int(num_features),
                       binary=False).transform(terms)
    return (hashed.select("item_id", F.posexplode(vector_to_array("_tf")).alias("bucket", "tf"))
            .filter(F.col("tf") > 0)
            .select("item_id", F.col("bucket").cast("int"), F.col("tf").cast("long")))


def tfidf(tf: DataFrame, n_docs: int, feature_col: str = "term") -> DataFrame:
    """Weight each count by Spark's smoothed IDF, ``tf * ln((N + 1) / (df + 1))``.

    ``n_docs`` is the size of the whole collection, documents without
    features included.  A feature present everywhere keeps weight 0.
    """
    df_counts = tf.groupBy(feature_col).agg(F.count(F.lit(1)).alias("_df"))
    idf = df_counts.select(feature_col,
                           F.log((F.lit(float(n_docs)) + 1.0) / (F.col("_df") + 1.0)).alias("_idf"))
    return (tf.join(idf, feature_col, "inner")
            .select("item_id", feature_col, (F.col("tf") * F.col("_idf")).alias("weight")))


# ---------------------------------------------------------------- sparse cosine

def sparse_vector_pairs(weights: DataFrame, threshold: float, feature_col: str = "term",
                        id_col: str = "item_id") -> tuple[DataFrame, DataFrame]:
    """Score pairs of distinct sparse vectors; return ``(vector_pairs, members)``.

    ``weights`` holds ``id_col, feature_col, weight`` rows, one per non-zero
    entry.  A vector's identity is its sorted (feature, weight) list, and the
    ids sharing it are its members, represented by the smallest one.
    ``vector_pairs`` holds ``_a, _b, score`` for both directions and for a
    vector with itself; ``members`` maps ``_id`` to its vector ``_vec``.
    Zero vectors pair with nothing.
    """
    entries = weights.select(F.col(id_col).alias("_id"), F.col(feature_col).alias("_f"),
                             F.col("weight").cast("double").alias("_w"))
    signature = materialize(
        entries.groupBy("_id")
        .agg(F.sort_array(F.collect_list(F.struct("_f", "_w"))).alias("_sig")))
    members = materialize(signature.groupBy("_sig").agg(F.min("_id").alias("_vec"))
                          .join(signature, "_sig").select("_id", "_vec"))
    vectors = (signature.join(members, "_id").filter(F.col("_id") == F.col("_vec"))
               .select("_vec", F.explode("_sig").alias("_e"))
               .select("_vec", F.col("_e._f").alias("_f"), F.col("_e._w").alias("_w"))
               .filter(F.col("_w") != 0.0))
    norms = vectors.groupBy("_vec").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_n"))
    unit = materialize(vectors.join(norms.filter(F.col("_n") > 0), "_vec")
                       .select("_vec", "_f", (F.col("_w") / F.col("_n")).alias("_u")))

    upper = materialize(_blocked_dots(unit, threshold))
    both = upper.unionByName(
        upper.filter(F.col("_a") != F.col("_b"))
        .select(F.col("_b").alias("_a"), F.col("_a").alias("_b"), "score"))
    return both, members


def _dense_columns(rows: pd.DataFrame, features: np.ndarray) -> np.ndarray:
    """The vectors' weights of ``features``, which are sorted, as one dense row a vector."""
    flat = np.concatenate(rows["_f"].to_numpy())
    owner = np.repeat(np.arange(len(rows)), rows["_f"].map(len))
    place = np.minimum(np.searchsorted(features, flat), len(features) - 1)
    known = features[place] == flat
    dense = np.zeros((len(rows), len(features)))
    np.add.at(dense, (owner[known], place[known]), np.concatenate(rows["_u"].to_numpy())[known])
    return dense


def _sparse_block_scorer(threshold: float, block_rows: int = 512, block_features: int = 1024):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["_lo"].iat[0]), int(pdf["_hi"].iat[0])
        left, right = pdf[pdf["_block"] == lo], pdf[pdf["_block"] == hi]
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if len(left) and len(right):
            features = np.intersect1d(np.concatenate(left["_f"].to_numpy()), np.concatenate(right["_f"].to_numpy()))
            ids, other_ids = left["_vec"].to_numpy(), right["_vec"].to_numpy()
            for row in range(0, len(left), block_rows):
                part = left.iloc[row:row + block_rows]
                dots = np.zeros((len(part), len(right)))
                for low in range(0, len(features), block_features):
                    some = features[low:low + block_features]
                    dots += _dense_columns(part, some) @ _dense_columns(right, some).T
                keep = np.round(dots, SCORE_DECIMALS) > threshold
                if lo == hi:
                    keep &= ids[row:row + block_rows, None] <= other_ids
                own, other = np.nonzero(keep)
                found.append((ids[row + own], other_ids[other], dots[own, other]))
        a, b, scores = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({"_a": np.minimum(a, b), "_b": np.maximum(a, b), "score": scores})
    return score


def _blocked_dots(unit: DataFrame, threshold: float) -> DataFrame:
    """Dot products of unit vectors ``_a <= _b`` above the threshold.

    Vectors are dealt into blocks, and each pair of blocks is multiplied in one task, over
    the features that both blocks have.  Only pairs above the threshold leave it, so the
    shuffle carries each vector once for each block and no pair that fails.
    """
    places = materialize(unit.select("_f").distinct().withColumn("_place", F.monotonically_increasing_id()))
    vectors = materialize(unit.join(places, "_f").groupBy("_vec")
                          .agg(F.collect_list(F.struct("_place", "_u")).alias("_e"))
                          .select("_vec", F.col("_e._place").alias("_f"), F.col("_e._u").alias("_u")))
    count = vectors.count()
    blocks = max(1, math.ceil(count / default_block_size(
        count, unit.sparkSession.sparkContext.defaultParallelism)))
    return _block_pairs(vectors, "_vec", blocks).groupBy("_lo", "_hi").applyInPandas(
        _sparse_block_scorer(float(threshold)), "_a long, _b long, score double")


def expand_vector_pairs(vector_pairs: DataFrame, members: DataFrame,
                        left_ids: DataFrame | None = None) -> DataFrame:
    """Expand vector pairs to ordered pairs of different ids ``item_id, neighbor_id, score``.

    ``left_ids`` (one ``item_id`` column) restricts the first id of each
    pair, so callers that need the neighbours of a few movies never build
    the full pair table.  With a column ``reach`` beside it, an id's list may end after
    its first ``reach`` neighbours (by rounded score, then id); an id in several rows
    takes the largest.
    """
    left = members.select(F.col("_id").alias("item_id"), F.col("_vec").alias("_a"))
    right = members.select(F.col("_id").alias("neighbor_id"), F.col("_vec").alias("_b"))
    if left_ids is not None and "reach" in left_ids.columns:
        left = materialize(left.join(left_ids.groupBy("item_id").agg(F.max("reach").alias("reach")), "item_id"))
        lists = _first_members(vector_pairs, right, left.groupBy("_a").agg((F.max("reach") + 1).alias("_reach")))
        return (lists.join(left, "_a")
                .filter((F.col("_place") <= F.col("reach") + 1) & (F.col("item_id") != F.col("neighbor_id")))
                .select("item_id", "neighbor_id", "score"))
    if left_ids is not None:
        left = left.join(left_ids.select("item_id").distinct(), "item_id", "left_semi")
    return (vector_pairs.join(left, "_a").join(right, "_b")
            .filter(F.col("item_id") != F.col("neighbor_id"))
            .select("item_id", "neighbor_id", "score"))


def _first_members(vector_pairs: DataFrame, members: DataFrame, reach: DataFrame) -> DataFrame:
    """The first ``_reach`` ids near each vector of ``reach(_a, _reach)``, numbered by ``_place``.

    Vectors that come after enough members of better ones are left out before any id is
    looked up, and of a vector with many members only the smallest ids are.
    """
    members = members.filter("neighbor_id is not null")
    numbered = members.withColumn("_own", F.row_number().over(Window.partitionBy("_b").orderBy("neighbor_id")))
    sizes = members.groupBy("_b").agg(F.count("*").alias("_size"))
    key = F.round("score", SCORE_DECIMALS)
    upto = F.sum("_size").over(Window.partitionBy("_a").orderBy(F.col("_key").desc()))
    equal = F.sum("_size").over(Window.partitionBy("_a", "_key"))
    near = (vector_pairs.join(reach, "_a").join(sizes, "_b").withColumn("_key", key)
            .withColumn("_upto", upto).withColumn("_equal", equal)
            .filter(F.col("_upto") - F.col("_equal") < F.col("_reach")))
    places = Window.partitionBy("_a").orderBy(F.col("_key").desc(), "neighbor_id")
    return (near.join(numbered, "_b").filter(F.col("_own") <= F.col("_reach"))
            .withColumn("_place", F.row_number().over(places)).filter(F.col("_place") <= F.col("_reach"))
            .select("_a", "neighbor_id", "score", "_place"))


def expand_asked_pairs(vector_pairs: DataFrame, members: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``expand_vector_pairs`` whose ids are a pair of ``asked(item_id, neighbor_id)``."""
    left = members.select(F.col("_id").alias("item_id"), F.col("_vec").alias("_a"))
    right = members.select(F.col("_id").alias("neighbor_id"), F.col("_vec").alias("_b"))
    return (asked.select("item_id", "neighbor_id").distinct().filter(F.col("item_id") != F.col("neighbor_id"))
            .join(left, "item_id").join(right, "neighbor_id").join(vector_pairs, ["_a", "_b"])
            .select("item_id", "neighbor_id", "score"))


def asked_cosine_pairs(weights: DataFrame, asked: DataFrame, threshold: float, feature_col: str = "term",
                       id_col: str = "item_id") -> DataFrame:
    """The rows of ``sparse_cosine_pairs`` whose ids are a pair of ``asked(item_id, neighbor_id)``.

    Each asked pair brings its own two vectors together, so the work grows with the pairs
    asked for and no other vectors are compared.
    """
    weight = F.col("weight").cast("double")
    vectors = materialize(
        weights.where(weight != 0.0).groupBy(F.col(id_col).alias("_id"))
        .agg(F.collect_list(F.struct(F.col(feature_col).alias("f"), weight.alias("w"))).alias("_e"),
             F.sqrt(F.sum(weight * weight)).alias("_n")))
    left = vectors.select(F.col("_id").alias("item_id"), F.col("_e").alias("_a"), F.col("_n").alias("_na"))
    right = vectors.select(F.col("_id").alias("neighbor_id"), F.col("_e").alias("_b"), F.col("_n").alias("_nb"))

    def shared(entry: Column) -> Column:
        same = F.filter("_b", lambda other: other["f"] == entry["f"])
        return F.aggregate(same, F.lit(0.0), lambda total, other: total + entry["w"] * other["w"])

    dots = F.aggregate("_a", F.lit(0.0), lambda total, entry: total + shared(entry))
    return (asked.select("item_id", "neighbor_id").distinct().filter(F.col("item_id") != F.col("neighbor_id"))
            .join(left, "item_id").join(right, "neighbor_id")
            .select("item_id", "neighbor_id", (dots / (F.col("_na") * F.col("_nb"))).alias("score"))
            .filter(F.round("score", SCORE_DECIMALS) > threshold))


def sparse_cosine_pairs(weights: DataFrame, threshold: float, feature_col: str = "term",
                        id_col: str = "item_id") -> DataFrame:
    """All ordered pairs of different ids whose sparse vectors have cosine above ``threshold``.

    Returns ``item_id, neighbor_id, score``; the comparison uses the score
    rounded to 9 decimals.
    """
    pairs, members = sparse_vector_pairs(weights, threshold, feature_col, id_col)
    return expand_vector_pairs(pairs, members)


def rank_neighbors(pairs: DataFrame, k: int | None = None) -> DataFrame:
    """Number each id's neighbours by score (rounded) descending, then neighbour id."""
    ranked = top_k(pairs, ["item_id"], [rank_key("score"), F.col("neighbor_id")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def content_weights(movies: DataFrame, num_features: int | None = None) -> tuple[DataFrame, str]:
    """TF-IDF weights of each movie's genre terms and the name of the feature column."""
    n_docs = movies.count()
    tf = term_frequencies(movies, num_features)
    feature = "term" if num_features is None else "bucket"
    return tfidf(tf, n_docs, feature_col=feature), feature


def content_vector_pairs(movies: DataFrame, num_features: int | None = None,
                         threshold: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """Distinct-vector pairs and members of the genre TF-IDF similarity (see ``sparse_vector_pairs``)."""
    weights, feature = content_weights(movies, num_features)
    return sparse_vector_pairs(weights, threshold, feature_col=feature)


def content_similarity(movies: DataFrame, num_features: int | None = None,
                       threshold: float = 0.6, k: int | None = None) -> DataFrame:
    """Movie-to-movie similarity from TF-IDF of genre terms, ranked per movie.

    ``num_features=None`` uses exact terms; an integer hashes terms into that
    many buckets.  ``N`` counts every catalogue row.
    """
    weights, feature = content_weights(movies, num_features)
    pairs = sparse_cosine_pairs(weights, threshold, feature_col=feature)
    return rank_neighbors(pairs, k).select("item_id", "neighbor_id", "score", "rank")


# ---------------------------------------------------------------- dense cosine

def normalize_vectors(vectors: DataFrame, id_col: str = "id",
                      features_col: str = "features") -> DataFrame:
    """Unit-length copies of non-zero vectors as ``id, unit``; zero vectors are dropped."""
    feats = F.transform(F.col(features_col), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("_f", F.lit(0.0), lambda acc, x: acc + x * x))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), feats.alias("_f"))
            .withColumn("_n", norm)
            .filter(F.col("_n") > 0)
            .select("id", F.transform("_f", lambda x: x / F.col("_n")).alias("unit")))


_PAIR_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _empty_pairs() -> pd.DataFrame:
    return pd.DataFrame({"item_id": pd.Series([], dtype="int64"),
                         "neighbor_id": pd.Series([], dtype="int64"),
                         "score": pd.Series([], dtype="float64")})


def _row_top_k(sims: np.ndarray, keep: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray,
               k: int | None) -> pd.DataFrame:
    """Pairs kept by ``keep``; with ``k``, only each row's best ``k`` (ties by id; ``ids_b`` ascends)."""
    if k is not None and keep.shape[1] > k:
        key = np.where(keep, np.round(sims, SCORE_DECIMALS), -np.inf)
        keep = first_of_rows(key, keep, k)
    ia, ib = np.nonzero(keep)
    out = pd.DataFrame({"item_id": ids_a[ia], "neighbor_id": ids_b[ib], "score": sims[ia, ib]})
    return out


def _block_pair_scorer(threshold: float, k: int | None):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["_lo"].iat[0]), int(pdf["_hi"].iat[0])
        pdf = pdf.sort_values("id")
        left = pdf[pdf["_block"] == lo]
        right = pdf[pdf["_block"] == hi]
        if left.empty or right.empty:
            return _empty_pairs()
        a = np.vstack(left["unit"].to_numpy())
        b = np.vstack(right["unit"].to_numpy())
        ids_a = left["id"].to_numpy(dtype=np.int64)
        ids_b = right["id"].to_numpy(dtype=np.int64)
        sims = a @ b.T
        keep = np.round(sims, SCORE_DECIMALS) > threshold
        if lo == hi:
            np.fill_diagonal(keep, False)
            return _row_top_k(sims, keep, ids_a, ids_b, k)
        return pd.concat([_row_top_k(sims, keep, ids_a, ids_b, k),
                          _row_top_k(sims.T, keep.T, ids_b, ids_a, k)], ignore_index=True)
    return score


def default_block_size(count: int, parallelism: int, largest: int = 4096,
                       smallest: int = 256) -> int:
    """Blocks small enough to give every core work, never above ``largest`` rows.

    ``B`` blocks make ``B(B+1)/2`` block pairs; about two pairs per core
    needs ``B`` near ``2 * sqrt(parallelism)``.  The cap keeps one pair's
    product matrix within a few hundred megabytes.
    """
    wanted = math.ceil(count / max(1.0, 2.0 * math.sqrt(max(parallelism, 1))))
    return int(min(largest, max(smallest, wanted)))


def _block_pairs(vectors: DataFrame, id_col: str, num_blocks: int) -> DataFrame:
    """Each vector once for every pair of blocks ``_lo, _hi`` that involves its own ``_block``."""
    blocks = vectors.withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(num_blocks)).cast("int"))
    return (blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
            .withColumn("_lo", F.least("_block", "_other"))
            .withColumn("_hi", F.greatest("_block", "_other"))
            .drop("_other"))


def dense_cosine_pairs(vectors: DataFrame, threshold: float, k: int | None = None,
                       id_col: str = "id", features_col: str = "features",
                       block_size: int | None = None, num_blocks: int | None = None) -> DataFrame:
    """Ordered pairs of different ids with cosine above ``threshold`` (rounded to 9 places).

    With ``k`` each id keeps only its ``k`` best neighbours (score descending,
    then neighbour id).  Vectors are split into ``B`` hash blocks of about
    ``block_size``; each vector is sent to the ``B`` block pairs that involve
    its block, and each pair is one matrix product.  The number of blocks is
    derived from the vector count and the cluster's parallelism, so a task
    never holds more than two blocks of at most 4096 vectors.
    """
    unit = normalize_vectors(vectors, id_col, features_col)
    if num_blocks is None:
        count = unit.count()
        block_size = block_size or default_block_size(
            count, unit.sparkSession.sparkContext.defaultParallelism)
        num_blocks = max(1, math.ceil(count / block_size))
    spread = _block_pairs(unit, "id", num_blocks)
    pairs = spread.groupBy("_lo", "_hi").applyInPandas(
        _block_pair_scorer(float(threshold), k), schema=_PAIR_SCHEMA)
    if k is None:
        return pairs
    return rank_neighbors(pairs, k).drop("rank")


def rating_histogram_vectors(ratings: DataFrame) -> DataFrame:
    """Each rated movie's ten-number histogram of half-star buckets 1 to 10.

    Scores outside the buckets are ignored; all-zero vectors are left out.
    A single partial aggregate per movie, so a hot movie costs no more
    shuffle than a cold one.
    """
    from reelrank.functions.ranking import half_star_bucket
    bucket = half_star_bucket("score")
    counts = [F.count_if(bucket == F.lit(b)).cast("double") for b in range(1, 11)]
    return (ratings.groupBy("item_id").agg(F.array(*counts).alias("features"))
            .filter(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x) > 0)
            .select(F.col("item_id").alias("id"), "features"))


def cosine_neighbors(vectors: DataFrame, threshold: float = 0.6, k: int | None = 20,
                     id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Each id's most similar other ids by cosine above ``threshold``, at most ``k``, ranked."""
    pairs = dense_cosine_pairs(vectors, threshold, k=k, id_col=id_col,
                               features_col=features_col)
    return rank_neighbors(pairs, k)


def neighbors_of(seeds: DataFrame, vectors: DataFrame, threshold: float = 0.6, k: int = 20) -> DataFrame:
    """What ``cosine_neighbors`` finds for the ids in ``seeds(id)`` only.

    Seeds meet the whole catalogue in blocks; other pairs are not compared.
    """
    units = materialize(normalize_vectors(vectors).withColumnRenamed("unit", "features"))
    asked = materialize(units.join(seeds.select("id").distinct(), "id", "left_semi"))
    itself = asked.select(F.col("id").alias("user_id"), F.col("id").alias("item_id"))
    found = recommend_top_k(asked, units, k=k, min_score=threshold, exclude=itself)
    return found.where(F.round("score", SCORE_DECIMALS) > threshold).select(
        F.col("user_id").alias("item_id"), "rank", F.col("item_id").alias("neighbor_id"), "score")


# ---------------------------------------------------------------- approximate neighbours

def _probe_clusters(centroids: np.ndarray, nprobe: int):
    """Arrow-batched: each vector's home cluster and its ``nprobe`` nearest clusters."""
    def probe(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(home=pd.Series([], dtype="int32"),
                                 probes=pd.Series([], dtype=object))
                continue
            u = np.vstack(pdf["unit"].to_numpy())
            sims = u @ centroids.T
            order = np.argsort(-sims, axis=1, kind="stable")[:, :nprobe]
            yield pdf.assign(home=order[:, 0].astype("int32"),
                             probes=[row.astype("int32") for row in order])
    return probe


def _cluster_scorer(threshold: float, k: int, rows: int = 512):
    """Score a cluster's members against the vectors that probe it, ``rows`` of these at a time."""
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[pdf["_role"] == 0]
        members = pdf[pdf["_role"] == 1].sort_values("id")
        if queries.empty or members.empty:
            return _empty_pairs()
        q = np.vstack(queries["unit"].to_numpy())
        m = np.vstack(members["unit"].to_numpy())
        qid = queries["id"].to_numpy(dtype=np.int64)
        mid = members["id"].to_numpy(dtype=np.int64)
        found = []
        for low in range(0, len(q), rows):
            sims, ids = q[low:low + rows] @ m.T, qid[low:low + rows]
            keep = (np.round(sims, SCORE_DECIMALS) > threshold) & (ids[:, None] != mid[None, :])
            found.append(_row_top_k(sims, keep, ids, mid, k))
        return pd.concat(found, ignore_index=True)
    return score


def approx_cosine_neighbors(vectors: DataFrame, threshold: float = 0.6, k: int = 20,
                            clusters: int | None = None, nprobe: int = 6,
                            chunk_size: int = 4096, seed: int = 7,
                            id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Approximate top-``k`` cosine neighbours with an inverted-file index.

    Unit vectors are clustered with MLlib k-means (``clusters`` defaults to
    about the square root of the count); each vector is a member of its
    nearest cluster and searches its ``nprobe`` nearest clusters.  Each
    cluster's members are split into chunks of at most ``chunk_size`` and each
    chunk is scored against the vectors probing the cluster as one matrix
    product, keeping each query's best ``k`` above the threshold.  Work is
    about ``n * nprobe * n / clusters`` products instead of ``n * n``; every
    returned score is the exact cosine.  Recall (the share of the exact lists
    found) rises with ``nprobe``; the tests measure it against the exact
    blocked search.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    unit = materialize(normalize_vectors(vectors, id_col, features_col))
    count = unit.count()
    if count == 0:
        return vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA).withColumn(
            "rank", F.lit(None).cast("int"))
    clusters = clusters or max(1, int(round(math.sqrt(count))))
    clusters = min(clusters, count)
    nprobe = max(1, min(nprobe, clusters))
    model = KMeans(k=clusters, seed=seed, maxIter=20, featuresCol="_v").fit(
        unit.select(array_to_vector("unit").alias("_v")))
    # At most ``clusters`` centres of the vectors' width: a bounded broadcast.
    centres = np.vstack(model.clusterCenters())
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = centres / np.where(norms > 0, norms, 1.0)
    probe_schema = T.StructType(unit.schema.fields + [
        T.StructField("home", T.IntegerType()),
        T.StructField("probes", T.ArrayType(T.IntegerType()))])
    placed = materialize(unit.mapInPandas(_probe_clusters(centres, nprobe), schema=probe_schema))

    sizes = placed.groupBy("home").agg(F.count(F.lit(1)).alias("_size"))
    chunks = sizes.select("home", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(chunk_size)))
                          .cast("int").alias("_chunks"))
    members = (placed.join(chunks, "home")
               .select(F.col("home").alias("_cluster"),
                       F.pmod(F.xxhash64("id"), F.col("_chunks")).cast("int").alias("_chunk"),
                       F.lit(1).alias("_role"), "id", "unit"))
    queries = (placed.select("id", "unit", F.explode("probes").alias("_cluster"))
               .join(chunks.withColumnRenamed("home", "_cluster"), "_cluster")
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
               .select("_cluster", "_chunk", F.lit(0).alias("_role"), "id", "unit"))
    cands = (members.unionByName(queries).groupBy("_cluster", "_chunk")
             .applyInPandas(_cluster_scorer(float(threshold), int(k)), schema=_PAIR_SCHEMA))
    best = cands.groupBy("item_id", "neighbor_id").agg(F.max("score").alias("score"))
    return rank_neighbors(best, k)
