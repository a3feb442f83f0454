"""Near copies by SimHash, found with covering bit masks.

A fingerprint has one bit for each bit position of its shingles' hashes: the
value that most of them have.  Every position gets one of the ``2**(radius + 1) - 1``
nonzero vectors of ``radius + 1`` bits, and every such vector makes a mask of the
positions whose vectors have an odd overlap with it.  Up to ``radius`` differing
positions leave a vector that overlaps evenly with all of theirs, so every linked
pair agrees under at least one mask; none is left to chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import EDGE_SCHEMA, connected_components, star_forest
from reelrank.llm.storage import broadcast_if_small, stored

BITS = 64
HASH_SEED = 42
SLICE_SHINGLES = 1 << 17
#: Fingerprints that agree under a mask are compared in one task up to this number.
BUCKET_PRINTS = 1 << 15
#: Fingerprints that a comparing task gets, apart from its last bucket.
TASK_PRINTS = 50_000


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` bit positions or fewer."""
    vectors = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if (chosen & bit % vectors + 1).bit_count() % 2)
            for chosen in range(1, vectors + 1)]


def text_hashes(text: str | None, width: int) -> list[int]:
    """Hashes of all runs of ``width`` words, repeats included, of one text."""
    words = (text or "").encode().lower().split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-width].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[start:stop], HASH_SEED)
            for start, stop in zip(starts, (ends[width - 1:] - 1).tolist())]


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each run of hashes between ``bounds``, the bits set in over half of them."""
    sizes = np.diff(bounds)
    prints = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts = np.add.reduceat(bits, bounds[filled], axis=0, dtype=np.int64)
        prints[filled] = np.packbits(2 * counts > sizes[filled, None], axis=1).view(">u8").ravel()
    return prints


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row of ``docs(doc_id, text, ...)``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hashes, bounds = [], [], [0]
            for text in batch.column("text"):
                hashes += text_hashes(text.as_py(), width)
                bounds.append(len(hashes))
                if len(hashes) >= SLICE_SHINGLES:
                    found.append(majority_bits(np.array(hashes, dtype=np.uint64), np.array(bounds)))
                    hashes, bounds = [], [0]
            found.append(majority_bits(np.array(hashes, dtype=np.uint64), np.array(bounds)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(found).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_prints(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all prints of a bucket within ``radius`` bits; ``buckets`` are sorted."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(np.append(starts, len(buckets)))
    after = np.repeat(starts + sizes, sizes) - np.arange(len(buckets)) - 1
    left, right = [], []
    row = np.flatnonzero(after)
    step = 1
    while len(row):
        near = row[np.bitwise_count(prints[row] ^ prints[row + step]) <= radius]
        left.append(prints[near])
        right.append(prints[near + step])
        step += 1
        row = row[after[row] >= step]
        if sum(map(len, left)) > 1 << 20:
            child, parent = star_forest(np.concatenate(left), np.concatenate(right))
            left, right = [child], [parent]
    if not left:
        return prints[:0], prints[:0]
    return star_forest(np.concatenate(left), np.concatenate(right))


def bucket_edges(crowded: DataFrame, radius: int) -> DataFrame:
    """Links within buckets of bounded size, many buckets to a task."""
    tasks = max(1, crowded.count() // TASK_PRINTS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        bucket = group.groupby(["mask", "bucket"]).ngroup().to_numpy()
        order = np.argsort(bucket, kind="stable")
        prints = group["fingerprint"].to_numpy().view(np.uint64)
        child, parent = near_prints(prints[order], bucket[order], radius)
        return pd.DataFrame({"node": child.view(np.int64), "parent": parent.view(np.int64)})

    return crowded.groupBy(F.pmod(F.xxhash64("mask", "bucket"), F.lit(tasks))).applyInPandas(
        compare, EDGE_SCHEMA)


def midpoint_edges(prints: DataFrame, radius: int) -> DataFrame:
    """Links among any number of prints, in work that grows with their number only.

    Two prints are within ``radius`` bits where some value is within half of it of both.
    """
    near = np.array([sum(1 << bit for bit in bits) for size in range(radius // 2 + 1)
                     for bits in combinations(range(BITS), size)], dtype=np.uint64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for first in range(0, len(own), 256):
                part = own[first:first + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part, len(near))),
                     pa.array((part.view(np.uint64)[:, None] ^ near).ravel().view(np.int64))],
                    ["node", "midpoint"])

    spread_out = prints.select("fingerprint").mapInArrow(spread, "node long, midpoint long")
    return spread_out.select("node", F.min("node").over(Window.partitionBy("midpoint")).alias("parent")).where(
        "node <> parent")


def link_prints(prints: DataFrame, radius: int = 4, bucket_prints: int = BUCKET_PRINTS) -> DataFrame:
    """Map distinct ``prints(fingerprint)`` to the smallest print that links lead to.

    Returns ``(node, parent)`` for all but the smallest print of each component.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64))))
                      for mask in covering_masks(radius)])
    dealt = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bucket"))
    crowded = stored(dealt.withColumn("members", F.count("*").over(Window.partitionBy("mask", "bucket")))
                     .where("members > 1"), "crowded-buckets")
    edges = bucket_edges(crowded.where(F.col("members") <= bucket_prints), radius)
    large = crowded.where(F.col("members") > bucket_prints).select("fingerprint").distinct()
    if not large.isEmpty():
        edges = edges.union(midpoint_edges(large, radius))
    return connected_components(edges)


def link_documents(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in ``radius`` bits or fewer, directly or by steps.

    Takes ``docs(doc_id, text, ...)``; other columns are ignored.  Returns one row for
    each row: ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest
    id that links lead to (null where all ids are).  Null, empty and wordless texts have
    fingerprint zero and are linked like any other; repeated rows are linked.
    """
    printed = stored(fingerprints(docs, width), "fingerprints")
    prints = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct-prints")
    linked = link_prints(prints, radius)
    rooted = stored(prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "lowest", F.coalesce("parent", "fingerprint").alias("root")), "rooted-prints")
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"), "named-prints")
    return printed.join(broadcast_if_small(named), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
