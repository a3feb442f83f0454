"""Find benchmark passages inside documents with a prefix-filtered containment join.

Every run of ``window`` words of a benchmark item is a set to be contained.  A
document can only contain it if it holds the run's rarest word, so only that
word (the prefix under a rarity order) is joined; its place in the run fixes
where the run would have to lie, and the words there are then compared.  All
steps are built-in SQL functions.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import BROADCAST_ROWS, broadcast_if_small, stored

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters and non-ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), WORD_BREAKS), "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct word runs of the items (``phrase``) with the ``items`` they come from.

    An item of fewer words, but not none, is one run.
    """
    listed = items.select(F.col("item_id").cast("string").alias("item_id"),
                          words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = listed.select("item_id", F.explode(F.transform(
        starts, lambda start: F.slice("words", start, window))).alias("phrase"))
    return runs.groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each run's rarest word over all documents and that word's ``offset``.

    Runs with a word that no document holds cannot occur and are dropped.
    """
    placed = windows.select("phrase", F.posexplode("phrase").alias("offset", "word"))
    vocabulary = broadcast_if_small(placed.select("word").distinct())
    counts = (docs.select(F.explode_outer(words(F.col("text"))).alias("word"))
              .join(vocabulary, "word").groupBy("word").count())
    rarest = (placed.join(counts, "word", "left").groupBy("phrase")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset"))
                   .alias("rarest"))
              .where("rarest.count > 0"))
    return windows.join(rarest, "phrase").select("phrase", "items", "rarest.word", "rarest.offset")


def occurrences(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Places where a run of ``prefixes`` occurs: document, ``start``, ``stop``, ``items``.

    ``prefixes`` must be small enough to broadcast; the exploded words then stay
    inside one stage and only confirmed places leave it.
    """
    exploded = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                           words(F.col("text")).alias("words")).select(
        "*", F.posexplode_outer("words").alias("position", "word"))
    start = F.col("position") - F.col("offset")
    length = F.size("phrase")
    return (exploded.join(F.broadcast(prefixes), "word")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase"))
            .select("doc_id", "text_key", start.alias("start"), (start + length).alias("stop"),
                    "items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie in any occurrence of a benchmark run.

    Takes ``docs(doc_id, text, ...)`` and ``items(item_id, text, ...)``; other
    columns are ignored.  Returns one row per document row with ``doc_id``,
    ``text_key``, ``n_words``, ``n_hit`` (words covered) and ``hit_items`` (sorted
    ids, as strings, of items with an occurring run).  A null or empty text has
    no words and no hits; an item without words matches nothing; an item without
    an id marks words but is not listed.  Repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text")
    prefixes = stored(rarest_words(docs, stored(item_windows(items, window), "windows")),
                      "prefixes")
    blocks = max(1, math.ceil(prefixes.count() / BROADCAST_ROWS))
    found = reduce(DataFrame.unionByName, [
        occurrences(docs, prefixes.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block))
        for block in range(blocks)])
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["total"] + F.greatest(
                span["stop"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("total"),
            F.greatest(done["end"], span["stop"]).alias("end")),
        lambda done: done["total"])
    hits = (found.groupBy("doc_id", "text_key")
            .agg(spans.alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("hit_items"))
            .select(F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_key"),
                    covered.alias("n_hit"), "hit_items"))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (sized.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc"))
                       & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "text_key", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items")))
