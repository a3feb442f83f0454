"""Find passages that recur, possibly with small edits, in different documents.

Two windows of a text and another are a passage when each holds nearly all shingles
of the other.  Ordered in any fixed way, the smallest shingle they share has fewer
smaller ones in either window than may differ, so it is among the few smallest of
both.  All windows that have a shingle among their smallest form a compact window,
and texts whose compact windows belong to the same shingle are compared: with one
of its holders at once, and where that leaves a question, with all others.  Rare
shingles come first in the order, so that a common phrase brings texts together only
where a window consists of little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.shingles import shingle_hashes, slices, text_shingles, word_hashes, word_spans
from reelrank.llm.storage import broadcast_if_small, stored

WORDS = 5
FILTER_BITS = 1 << 20
COUNTERS = 1 << 20
COUNTER_PARTS = 64
BLOCK_WINDOWS = 500
BUCKET_WINDOWS = 5000
#: Two different words look equal once in 2**40 comparisons.
WORD_BYTES = 5


def differing(span: int, percent: int) -> int:
    """How many of its ``span`` shingles a window may hold that the other one lacks."""
    return span - -(-2 * percent * span // (100 + percent))


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """Binary order of magnitude of how often shingles occur, by their lowest bits.

    Shingles with the same bits are counted together, which keeps the table at a fixed
    size; it only sets the order in which shingles are taken.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            found = [text_shingles(data, offsets, WORDS)[0] & np.uint64(COUNTERS - 1)
                     for _, data, offsets in slices(batch.column("text"))]
            if found:
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=COUNTERS)
        if counts.any():
            parts = np.split(np.minimum(counts, 0xFFFFFFFF).astype(np.uint32), COUNTER_PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int64()),
                                              pa.array([part.tobytes() for part in parts], pa.binary())],
                                             ["part", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(value, dtype=np.uint32).astype(np.int64) for value in part["counts"])
        levels = np.frexp(total.astype(np.float64))[1].astype(np.uint8)
        return pd.DataFrame({"part": [part["part"].iloc[0]], "levels": [levels.tobytes()]})

    levels = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), dtype=np.uint8)
    for row in (texts.select("text").mapInArrow(count, "part long, counts binary")
                .groupBy("part").applyInPandas(add, "part long, levels binary").collect()):
        levels[row["part"]] = np.frombuffer(row["levels"], dtype=np.uint8)
    return levels.reshape(-1)


def sliding_smallest(values: np.ndarray, width: int, rank: int) -> np.ndarray:
    """The ``rank``-th smallest of every ``width`` consecutive values."""
    def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sort(np.minimum(left, right[:, ::-1]), axis=1)

    lists = np.full((len(values), rank), np.iinfo(np.uint64).max, dtype=np.uint64)
    lists[:, 0] = values
    smallest, covered, reach = None, 0, 1
    while True:
        if width & reach:
            windows = len(values) - covered - reach + 1
            smallest = lists if smallest is None else merged(
                smallest[:windows], lists[covered:covered + windows])
            covered += reach
        if covered == width:
            return smallest[:, -1]
        lists = merged(lists[:-reach], lists[reach:])
        reach *= 2


def compact_windows(order: np.ndarray, bounds: np.ndarray, span: int,
                    rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each shingle is among the ``rank`` smallest of a window of ``span`` shingles.

    Returns the places of such shingles, their texts, and the first and last shingle of
    the windows, counted from the start of the text.
    """
    if len(order) < span:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    limit = sliding_smallest(order, span, rank)
    text = np.searchsorted(bounds, np.arange(len(order)), side="right") - 1
    inside = np.arange(len(limit)) + span <= bounds[text[:len(limit)] + 1]
    first, last = np.full(len(order), -1), np.full(len(order), -1)
    for step in range(span):
        window = np.flatnonzero((order[step:step + len(limit)] <= limit) & inside)
        first[window + step] = window
        last[window + step] = np.maximum(last[window + step], window)
    place = np.flatnonzero(first >= 0)
    text = text[place]
    return place, text, first[place] - bounds[text], last[place] + span - 1 - bounds[text]


def window_pairs(texts: DataFrame, span: int, percent: int) -> DataFrame:
    """Compact windows by shingle, each with a partner where its batch holds one.

    A batch pairs its own texts with its widest holder of a shingle and sends
    only that one to meet other batches, so a passage that many texts share
    reaches the shuffle as one row for each batch.  A text's windows with the same
    shingle count as one.  Returns ``(signature, key, first, last)`` and, for pairs
    found within a batch, the same of the ``other`` text.
    """
    rank = differing(span, percent) + 1
    levels = shingle_levels(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["signature", "key", "first", "last", "other_key", "other_first", "other_last"]
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            parts = []
            for begin, data, offsets in slices(batch.column("text")):
                shingles, bounds = text_shingles(data, offsets, WORDS)
                level = levels[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                place, text, first, last = compact_windows(
                    (level << np.uint64(58)) | (shingles >> np.uint64(6)), bounds, span, rank)
                parts.append((shingles[place].astype(np.int64), keys[begin + text], first, last))
            if not parts or not sum(len(part[0]) for part in parts):
                continue
            columns = [np.concatenate(column) for column in zip(*parts)]
            order = np.lexsort((columns[2], columns[1], columns[0]))
            signature, key, first, last = (column[order] for column in columns)
            own = np.ones(len(signature), dtype=bool)
            own[1:] = (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])
            own = np.flatnonzero(own)
            columns = [signature[own], key[own], first[own], np.maximum.reduceat(last, own)]
            order = np.lexsort((columns[1], columns[2] - columns[3], columns[0]))
            columns = [column[order] for column in columns]
            fresh = np.ones(len(own), dtype=bool)
            fresh[1:] = columns[0][1:] != columns[0][:-1]
            head = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            together = np.argsort(columns[1], kind="stable")  # repeats compress in the shuffle
            others = [pa.array(column[head][together], mask=fresh[together]) for column in columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column[together]) for column in columns), *others], names)

    return texts.mapInArrow(run, "signature long, key long, first long, last long, "
                                 "other_key long, other_first long, other_last long")


def first_partners(texts: DataFrame, span: int, percent: int) -> DataFrame:
    """Every compact window whose shingle another text holds in one, with a first partner."""
    found = window_pairs(texts, span, percent)
    alone = F.when(F.col("other_key").isNull(), F.lit(0)).otherwise(F.xxhash64("key", "first"))
    widest = F.min(F.struct((F.col("first") - F.col("last")).alias("width"), "key", "first", "last")).over(
        Window.partitionBy("signature", "alone"))
    return found.withColumn("alone", alone).withColumn("head", widest).select(
        "signature", "key", "first", "last",
        *[F.coalesce(f"other_{name}", f"head.{name}").alias(f"other_{name}")
          for name in ("key", "first", "last")]).where("key <> other_key")


def close_windows(own: np.ndarray, others: np.ndarray, owner: np.ndarray, count: int, span: int,
                  percent: int) -> np.ndarray:
    """Which ``span``-long runs of ``own`` each of ``count`` other texts nearly holds.

    ``others`` has the shingles of all other texts and ``owner`` the number of each one's text.
    """
    values, places = np.unique(own, return_inverse=True)
    found = np.minimum(np.searchsorted(values, others), len(values) - 1)
    shared = values[found] == others
    held = np.zeros((count, len(values)), dtype=bool)
    held[owner[shared], found[shared]] = True
    total = np.zeros((count, len(own) + 1), dtype=np.int64)
    np.cumsum(held[:, places], axis=1, out=total[:, 1:])
    return (total[:, span:] - total[:, :-span]) * (100 + percent) >= 2 * percent * span


def further_partners(linked: DataFrame, words: DataFrame, passages: DataFrame, span: int,
                     percent: int) -> DataFrame:
    """Partners that the comparison with the first one left out.

    A compact window is compared with all others of its shingle if no passage covers
    it whole, or if passages do not yet connect its text with the shingle's widest
    holder.  Many holders are cut into blocks, and every pair of blocks is compared on
    its own.  Of each block, partners are returned that together cover all that any
    of them does, and one of each set of connected texts.  Returns rows like ``first_partners``.
    """
    columns = ["signature", "key", "first", "last"]
    holders = stored(linked.select(columns).union(linked.select(
        "signature", "other_key", "other_first", "other_last")).distinct(), "passage-holders")
    widest = F.struct((F.col("last") - F.col("first")).alias("width"), -F.col("key"))
    sizes = stored(holders.groupBy("signature").agg(F.count("*").alias("held"), F.max_by("key", widest).alias("widest"))
                   .where("held > 2"), "passage-groups")
    connected = connected_components(passages.select(F.col("text_key").alias("node"), F.col("other_key").alias("parent")))
    connected = broadcast_if_small(connected.select(F.col("node").alias("key"), F.col("parent").alias("connected")))
    named = F.coalesce("connected", "key").alias("connected")
    sizes = sizes.join(connected.withColumnRenamed("key", "widest"), "widest", "left").select(
        "signature", "held", F.coalesce("connected", "widest").alias("usual"))
    holders = stored(holders.join(sizes, "signature").join(connected, "key", "left").select(
        *columns, "held", "usual", named), "passage-candidates")
    places = broadcast_if_small(stored(
        passages.select("text_key", "start_word", "stop_word").distinct(), "passage-places"))
    covered = ((F.col("key") == F.col("text_key")) & (F.col("start_word") <= F.col("first"))
               & (F.col("last") <= F.col("stop_word") - WORDS) & (F.col("connected") == F.col("usual")))
    asking = stored(holders.join(places, covered, "left_anti"), "passage-questions")
    asked = stored(asking.groupBy("signature").agg(F.count("*").alias("asked")), "passage-asked")
    buckets = max(1, asking.count() // BUCKET_WINDOWS)
    asked = broadcast_if_small(asked)

    def dealt(windows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asked", "held") if asks else ("held", "asked")
        small = (F.col("asked_parts") == 1) & (F.col("held_parts") == 1)
        return (windows.join(asked, "signature")
                .withColumn("asked_parts", F.ceil(F.col("asked") / BLOCK_WINDOWS).cast("long"))
                .withColumn("held_parts", F.ceil(F.col("held") / BLOCK_WINDOWS).cast("long"))
                .withColumn(own, F.pmod(F.xxhash64("key"), F.col(f"{own}_parts")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
                .select(*columns, "connected", F.lit(asks).alias("asks"), "asked", "held",
                        F.when(small, F.pmod("signature", F.lit(buckets))).otherwise(F.col("signature"))
                        .alias("bucket"))
                .join(words, "key").withColumn("words", part("words", "first", "last")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        group = group.sort_values(["signature", "key"])
        signature, asks = group["signature"].to_numpy(), group["asks"].to_numpy()
        places, connected = group[["key", "first", "last"]].to_numpy(), group["connected"].to_numpy()
        windows = [part_shingles(value) for value in group["words"]]
        starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        for start, stop in zip(starts, np.append(starts[1:], len(group))):
            own, others = (start + np.flatnonzero(asks[start:stop] == side) for side in (True, False))
            if not len(own) or not len(others):
                continue
            values = np.concatenate([windows[row] for row in others])
            owner = np.repeat(np.arange(len(others)), [len(windows[row]) for row in others])
            for row in own:
                close = close_windows(windows[row], values, owner, len(others), span, percent)
                close[places[others, 0] == places[row, 0]] = False
                near = np.flatnonzero(close.any(axis=1))
                if len(near):
                    chosen = np.union1d(close.argmax(axis=0)[close.any(axis=0)],
                                        near[np.unique(connected[others[near]], return_index=True)[1]])
                    rows += [(signature[start], *places[row], *places[others[partner]]) for partner in chosen]
        return pd.DataFrame(rows, columns=[*columns, "other_key", "other_first", "other_last"], dtype="int64")

    return dealt(asking, True).union(dealt(holders, False)).groupBy("bucket", "asked", "held").applyInPandas(
        compare, linked.schema)


def joined_windows(linked: DataFrame) -> DataFrame:
    """One row for each pair of texts, with the places that cover all their linked windows.

    ``first`` to ``last`` covers the windows in the text with the smaller key,
    ``other_first`` to ``other_last`` those in the other one.
    """
    names = ("key", "first", "last")
    ordered = F.col("key") < F.col("other_key")
    return linked.select(
        *[F.when(ordered, F.col(name)).otherwise(F.col(f"other_{name}")).alias(name) for name in names],
        *[F.when(ordered, F.col(f"other_{name}")).otherwise(F.col(name)).alias(f"other_{name}") for name in names],
    ).groupBy("key", "other_key").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("other_first").alias("other_first"), F.max("other_last").alias("other_last"))


def part(name: str, first: str, last: str) -> Column:
    """The words of shingles ``first`` to ``last``, of a column made by ``worded_texts``."""
    return F.expr(f"substring({name}, int({first} * {WORD_BYTES} + 1), "
                  f"int(({last} - {first} + {WORDS}) * {WORD_BYTES}))")


def packed_words(words: np.ndarray) -> bytes:
    """The upper ``WORD_BYTES`` bytes of each word's hash."""
    return words.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()


def part_shingles(value: bytes) -> np.ndarray:
    """The shingle hashes of words packed by ``packed_words``."""
    words = np.zeros((len(value) // WORD_BYTES, 8), dtype=np.uint8)
    words[:, :WORD_BYTES] = np.frombuffer(value, dtype=np.uint8).reshape(-1, WORD_BYTES)
    return shingle_hashes(words.view(">u8").ravel().astype(np.uint64), np.array([0, len(words)]), WORDS)[0]


def worded_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Word hashes, as bytes in text order, of the texts in ``wanted(key)``.

    Shingles are made of them again where texts are compared: a shingle's hash needs more
    bytes than a word's, and these rows are most of what is stored and shuffled.
    A bit filter of fixed size keeps most other texts from being read by word; the
    join after it is exact.
    """
    bits = np.zeros(FILTER_BITS, dtype=bool)
    bits[wanted.select(F.col("key").bitwiseAND(FILTER_BITS - 1).alias("bit")).distinct()
         .toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    packed = np.packbits(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(packed).astype(bool)
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            _, chosen = np.unique(keys, return_index=True)
            chosen = np.sort(chosen[keep[keys[chosen] & (FILTER_BITS - 1)]])
            keys = keys[chosen]
            for begin, data, offsets in slices(batch.column("text").take(pa.array(chosen))):
                starts, ends, bounds = word_spans(data, offsets)
                words = word_hashes(data, starts, ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[begin:begin + len(offsets) - 1]),
                    pa.array([packed_words(words[low:high]) for low, high in zip(bounds, bounds[1:])],
                             pa.binary())], ["key", "words"])

    return (texts.mapInArrow(run, "key long, words binary")
            .join(broadcast_if_small(wanted), "key").dropDuplicates(["key"]))


def repeated_spans(own: np.ndarray, other: np.ndarray, span: int,
                   percent: int) -> list[tuple[int, int]]:
    """Ranges of shingles made of ``span``-long runs that the other text nearly holds.

    A run counts where so many of its shingles occur in the other text that two
    sets of that size have a Jaccard similarity of ``percent`` or more.
    """
    if len(own) < span:
        return []
    shared = np.concatenate(([0], np.cumsum(np.isin(own, other))))
    close = (shared[span:] - shared[:-span]) * (100 + percent) >= 2 * percent * span
    edges = np.flatnonzero(np.diff(np.concatenate(([False], close, [False])).astype(np.int8)))
    spans: list[tuple[int, int]] = []
    for start, stop in zip(edges[::2].tolist(), (edges[1::2] + span - 1).tolist()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], stop)
        else:
            spans.append((start, stop))
    return spans


def shared_passages(pairs: DataFrame, words: DataFrame, span: int, percent: int) -> DataFrame:
    """Passages that the texts of each pair share within its places, in both directions."""
    placed = (pairs.join(words, "key")
              .withColumn("own", part("words", "first", "last")).drop("words")
              .join(words.withColumnRenamed("key", "other_key"), "other_key")
              .withColumn("other", part("words", "other_first", "other_last"))
              .select("key", "other_key", "first", "other_first", "own", "other"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                own, other = map(part_shingles, (row.own, row.other))
                rows += [(row.key, row.other_key, row.first + start, row.first + stop + WORDS - 1)
                         for start, stop in repeated_spans(own, other, span, percent)]
                rows += [(row.other_key, row.key, row.other_first + start,
                          row.other_first + stop + WORDS - 1)
                         for start, stop in repeated_spans(other, own, span, percent)]
            yield pd.DataFrame(rows, columns=["text_key", "other_key", "start_word", "stop_word"],
                               dtype="int64")

    return placed.mapInPandas(
        verify, "text_key long, other_key long, start_word long, stop_word long")


def joined_passages(found: DataFrame) -> DataFrame:
    """One row for each stretch of a text that passages cover, with the text that holds most of it."""
    before = Window.partitionBy("text_key").orderBy("start_word", "stop_word", "other_key")
    apart = F.col("start_word") > F.max("stop_word").over(before.rowsBetween(Window.unboundedPreceding, -1))
    held = F.struct((F.col("stop_word") - F.col("start_word")).alias("words"), (-F.col("other_key")).alias("order"))
    return (found.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("apart").over(before)).groupBy("text_key", "stretch")
            .agg(F.max_by("other_key", held).alias("other_key"), F.min("start_word").alias("start_word"),
                 F.max("stop_word").alias("stop_word")))


def find_passages(docs: DataFrame, shortest: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``shortest`` words that recur in other documents.

    Takes ``docs(doc_id, text, ...)``; other columns are ignored.  Returns rows
    ``(doc_id, partner_id, start_word, stop_word, component_id)``: words of the document from
    ``start_word`` up to ``stop_word`` recur.  Passages that overlap are one, and the
    partner is the document that holds most of it.  ``component_id`` is the smallest id
    that shared passages lead to, so documents with a common passage have the same.
    Copies of a text have one row for the whole text, with the one of the smallest id as
    partner, or for that one the one of the largest.  Documents
    without a recurring passage, with fewer words or with a null text have no row.
    """
    span = shortest - WORDS + 1
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    linked = stored(first_partners(texts, span, percent), "passage-windows")
    pairs = stored(joined_windows(linked), "passage-pairs")
    wanted = stored(pairs.select("key").union(pairs.select("other_key")).distinct(), "passage-texts")
    held = stored(worded_texts(texts, wanted), "passage-words")
    found = stored(shared_passages(pairs, held, span, percent), "passages")
    further = stored(further_partners(linked, held, found, span, percent), "further-windows")
    verified = stored(found.union(shared_passages(joined_windows(further), held, span, percent)).distinct(),
                      "all-passages")
    connected = connected_components(verified.select(F.col("text_key").alias("node"), F.col("other_key").alias("parent")))
    words = F.size(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+"))
    known = stored(docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), words.cast("long").alias("words")), "known")
    first = known.groupBy("text_key").agg(F.min("doc_id").alias("partner_id"),
                                          F.max("doc_id").alias("last_id"),
                                          F.count("*").alias("copies"))
    whole = stored(known.where(F.col("words") >= shortest).join(first.where("copies > 1"), "text_key"), "copied-texts")
    near = (joined_passages(verified.join(whole.select("text_key").distinct(), "text_key", "left_anti"))
            .join(known.select("doc_id", "text_key"), "text_key")
            .join(first.select(F.col("text_key").alias("other_key"), "partner_id"), "other_key"))
    copies = (whole.withColumn("partner_id", F.when(F.col("doc_id") == F.col("partner_id"), F.col("last_id"))
                          .otherwise(F.col("partner_id")))
              .withColumn("start_word", F.lit(0).cast("long")).withColumnRenamed("words", "stop_word"))
    columns = ["doc_id", "partner_id", "start_word", "stop_word"]
    rows = stored(near.select("text_key", *columns).union(copies.select("text_key", *columns)), "passage-rows")
    texts_of = (rows.select("text_key").distinct().join(first, "text_key")
                .join(connected, F.col("text_key") == F.col("node"), "left")
                .select("text_key", "partner_id", F.coalesce("parent", "text_key").alias("component")))
    texts_of = stored(texts_of, "passage-components")
    lowest = texts_of.groupBy("component").agg(F.min("partner_id").alias("component_id"))
    return rows.join(texts_of.join(lowest, "component").select("text_key", "component_id"), "text_key").select(
        *columns, "component_id")
