"""Judge documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over UTF-8 bytes.
Its counts are gathered from every trusted document; the orders are joined on
their contexts, spread over the cluster by n-gram.  Documents then meet the
finished table one shard of bounded size at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.shingles import slices
from reelrank.llm.storage import broadcast_if_small, stored

ORDER = 5
SHARD_ENTRIES = 2_000_000
MIN_HELD_OUT = 50
#: The perplexity of shorter texts scatters so much that their limit follows their length.
SHORT_BYTES = 40


def byte_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``ORDER`` bytes that end at each byte of the texts, packed into one number.

    Bytes before a text's start count as zero.
    """
    sizes = np.diff(offsets)
    place = np.arange(len(data)) + np.repeat(ORDER * np.arange(1, len(sizes) + 1), sizes)
    padded = np.zeros(len(data) + ORDER * len(sizes), dtype=np.uint64)
    padded[place] = data
    grams = padded.copy()
    for back in range(1, ORDER):
        grams[back:] |= padded[:-back] << np.uint64(8 * back)
    return grams[place]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Occurrences of every longest n-gram in ``texts(text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
            for _, data, offsets in slices(batch.column("text")):
                new, times = np.unique(byte_ngrams(data, offsets), return_counts=True)
                both, place = np.unique(np.concatenate((grams, new)), return_inverse=True)
                counts = np.bincount(place, np.concatenate((counts, times)), len(both)).astype(np.int64)
                grams = both
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)],
                                             ["gram", "times"])

    return (texts.mapInArrow(run, "gram long, times long")
            .groupBy("gram").agg(F.sum("times").alias("times")))


def discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, two, and three or more."""
    seen = {row["times"]: row["count"] for row in
            counts.where("times <= 4").groupBy("times").count().collect()}
    n1, n2, n3, n4 = (seen.get(times, 0) for times in (1, 2, 3, 4))
    if not n1 or not n2 or not n3:
        return [0.5, 0.5, 0.5]
    share = n1 / (n1 + 2 * n2)
    return [min(max(value, 0.0), times) for times, value in enumerate(
        (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3), start=1)]


def train(texts: DataFrame) -> DataFrame:
    """The model of ``texts(text)``: rows ``(order, gram, value)``.

    For an n-gram (``order`` 1 and up) the value is the log probability of its last
    byte after the others.  For a context, stored under minus its length, it is
    the log weight that goes to the shorter context.
    """
    counts = stored(count_ngrams(texts), "ngrams")
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].groupBy(
            F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")).agg(
            F.count("*").alias("times"))
    parts = []
    lower = None
    for order in range(1, ORDER + 1):
        level = stored(levels[order], "ngram-level") if order < ORDER else counts
        off = discounts(level)
        taken = F.when(F.col("times") == 1, off[0]).when(F.col("times") == 2, off[1]).otherwise(off[2])
        level = level.withColumn("context", F.shiftright("gram", 8))
        contexts = level.groupBy("context").agg(
            F.sum("times").alias("total"), F.sum(taken).alias("taken"))
        joined = level.join(contexts, "context")
        shorter = F.lit(1 / 256)
        if lower is not None:
            shorter = F.col("shorter")
            joined = joined.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)) \
                .join(lower.select(F.col("gram").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
        chance = ((F.col("times") - taken) + F.col("taken") * shorter) / F.col("total")
        lower = stored(joined.select("gram", chance.alias("chance")), "chances")
        parts.append(lower.select(F.lit(order).alias("order"), "gram", F.log("chance").alias("value")))
        parts.append(contexts.select(F.lit(1 - order).alias("order"), F.col("context").alias("gram"),
                                     F.log(F.col("taken") / F.col("total")).alias("value")))
    return stored(reduce(DataFrame.union, parts), "language-model")


class Lookup:
    """Values by 64-bit key, found through an index of the keys' hashed top bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(keys)).bit_length())
        hashed = self._hash(keys)
        order = np.argsort(hashed)
        self.hashed = np.append(hashed[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values = np.append(values[order], np.nan).astype(np.float32)
        buckets = 1 << (64 - int(self.shift))
        self.first = np.searchsorted(
            hashed[order] >> self.shift, np.arange(buckets, dtype=np.uint64)).astype(np.int32)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return (keys + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys; not a number where a key is unknown."""
        hashed = self._hash(keys)
        place = self.first[(hashed >> self.shift).astype(np.int64)]
        found = self.hashed[place]
        left = np.flatnonzero(found < hashed)
        while len(left):
            place[left] += 1
            found[left] = self.hashed[place[left]]
            left = left[found[left] < hashed[left]]
        return np.where(found == hashed, self.values[place], np.float32(np.nan))


def log_chances(grams: np.ndarray, model: dict[int, Lookup]) -> np.ndarray:
    """Log probability of each n-gram's last byte, from the longest known n-gram down."""
    result = np.zeros(len(grams), dtype=np.float32)
    left = np.arange(len(grams))
    for order in range(ORDER, 0, -1):
        cut = grams[left] & np.uint64((1 << 8 * order) - 1)
        value = model[order].get(cut)
        known = ~np.isnan(value)
        result[left[known]] += value[known]
        left, cut = left[~known], cut[~known]
        if not len(left):
            return result
        result[left] += np.nan_to_num(model[1 - order].get(cut >> np.uint64(8)))
    result[left] -= np.float32(math.log(256))
    return result


def packed(model: DataFrame) -> list[tuple[int, bytes, bytes]]:
    """A bounded part of the model as a few byte strings: order, n-grams and values."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema(
            [("order", pa.int32()), ("gram", pa.int64()), ("value", pa.float32())]))
        order, gram, value = (rows[name].to_numpy() for name in rows.column_names)
        for found in np.unique(order):
            yield pa.RecordBatch.from_pydict({
                "order": pa.array([found], pa.int32()), "grams": [gram[order == found].tobytes()],
                "values": [value[order == found].tobytes()]})

    rows = model.select(F.col("order").cast("int"), "gram", F.col("value").cast("float"))
    return [tuple(row) for row in rows.mapInArrow(pack, "order int, grams binary, values binary").collect()]


def lookups(parts: list[tuple[int, bytes, bytes]]) -> dict[int, Lookup]:
    """Tables of all orders, built where they are used."""
    return {order: Lookup(np.frombuffer(b"".join(grams for found, grams, _ in parts if found == order), np.uint64),
                          np.frombuffer(b"".join(values for found, _, values in parts if found == order), np.float32))
            for order in range(1 - ORDER, ORDER + 1)}


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``text_key``, ``perplexity`` (for each byte) and ``bytes`` of every different text.

    A byte is scored by the shard of the model that its preceding byte belongs to,
    so a table beyond ``SHARD_ENTRIES`` entries is met in several passes.
    """
    shards = math.ceil(max(model.count(), 1) / SHARD_ENTRIES)
    before = F.when(F.col("order") > 1, F.shiftright("gram", 8)).otherwise(F.col("gram"))
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")

    def partial(shard: int) -> DataFrame:
        rows = model.where((F.col("order").isin(0, 1))
                           | (F.pmod(before.bitwiseAND(255), F.lit(shards)) == shard))
        shared = docs.sparkSession.sparkContext.broadcast(packed(rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = lookups(shared.value)
            for batch in batches:
                for begin, data, offsets in slices(batch.column("text")):
                    grams = byte_ngrams(data, offsets)
                    mine = ((grams >> np.uint64(8)) & np.uint64(255)) % np.uint64(shards) == shard
                    logs = np.zeros(len(grams) + 1)
                    logs[1:][mine] = log_chances(grams[mine], table)
                    total = np.diff(np.cumsum(logs)[offsets])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_key").slice(begin, len(total)), pa.array(total),
                         pa.array(np.diff(offsets))], ["text_key", "log_chance", "bytes"])

        return texts.mapInArrow(run, "text_key long, log_chance double, bytes long").groupBy(
            "text_key").agg(F.first("log_chance").alias("log_chance"), F.first("bytes").alias("bytes"))

    parts = reduce(DataFrame.union, [partial(shard) for shard in range(shards)])
    return parts.groupBy("text_key").agg(
        F.exp(-F.sum("log_chance") / F.greatest(F.first("bytes"), F.lit(1))).alias("perplexity"),
        F.first("bytes").alias("bytes"))


def judge(docs: DataFrame, labels: DataFrame, quantile: float = 0.99,
          min_held_out: int = MIN_HELD_OUT) -> DataFrame:
    """Keep or reject documents by perplexity under the text labelled as good.

    Takes ``docs(doc_id, text, lang, ...)`` and ``labels(doc_id, quality, ...)``.  A
    language's limit is the ``quantile`` of the perplexity of its held-out documents:
    a tenth of the trusted ones, on which the model is not trained.  Languages with
    fewer than ``min_held_out`` of them, and a null language, use the limit of all;
    ``own_limit`` tells them apart.  The mean over few bytes scatters more, so texts
    shorter than ``SHORT_BYTES`` may exceed the usual perplexity by a factor that
    grows with the standard error.

    Returns one row per document row: ``doc_id``, ``lang``, ``text_key``, ``perplexity``,
    ``max_perplexity``, ``own_limit`` and ``keep``.  Null and empty texts have a perplexity
    of one and are kept; without held-out text all documents are.
    """
    trusted = stored(labels.where("quality = 1").select(
        "doc_id", (F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).alias("held_out")).distinct(), "trusted")
    learned = docs.select("doc_id", "text").join(
        broadcast_if_small(trusted.where("not held_out")), "doc_id", "left_semi")
    scores = stored(score(docs, train(learned)), "perplexity")
    rated = stored(docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"))
                   .join(scores, "text_key"), "rated")
    good = rated.join(broadcast_if_small(trusted.where("held_out")), "doc_id", "left_semi")

    limits = F.struct(F.percentile_approx("perplexity", quantile, 10_000).alias("highest"),
                      F.exp(F.avg(F.log("perplexity"))).alias("usual"), F.avg("bytes").alias("bytes"))
    by_language = good.groupBy("lang").agg(limits.alias("own"), F.count("*").alias("held_out")).where(
        (F.col("held_out") >= min_held_out) & F.col("lang").isNotNull()).drop("held_out")
    highest, usual, size = good.agg(limits.alias("all")).first()["all"]
    overall = F.struct(*(F.lit(value).cast("double").alias(name) for name, value in
                         (("highest", highest), ("usual", usual), ("bytes", size))))
    limited = rated.join(by_language, "lang", "left").withColumn("limit", F.coalesce("own", overall))
    scatter = F.sqrt(F.greatest(F.col("limit.bytes") / F.greatest("bytes", F.lit(1)), F.lit(1.0)))
    short = F.col("limit.usual") * F.pow(
        F.greatest(F.col("limit.highest") / F.col("limit.usual"), F.lit(1.0)), scatter)
    return limited.withColumn(
        "max_perplexity", F.when(F.col("bytes") < SHORT_BYTES, short).otherwise(F.col("limit.highest"))).select(
        "doc_id", "lang", "text_key", "perplexity", "max_perplexity", F.col("own").isNotNull().alias("own_limit"),
        F.coalesce((F.col("bytes") == 0) | (F.col("perplexity") <= F.col("max_perplexity")), F.lit(True)).alias("keep"))
