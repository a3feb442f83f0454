"""Remove lines that recur across documents, looked up in a sharded hash index.

Distinct line hashes are counted once and indexed by shard: a minimal perfect
hash gives every line of a shard its own place in two compact arrays, one of
fingerprints and one of document counts.  Documents send line hashes to the
shards and get back those to drop; line texts are never joined.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.shingles import mix
from reelrank.llm.storage import broadcast_if_small, stored

BLANKS = " \t\n\x0b\f\r"
SHARD_LINES = 250_000
GROUP_PROBES = 1_000_000
FREQUENT_SHARE = 1000

INDEX_SCHEMA = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z lower-cased."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def line_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line's key; null where the key is shorter than ``min_chars``."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class PerfectHash:
    """A minimal perfect hash: distinct 64-bit keys to places 0 to n - 1.

    Every level is a bit array in which the keys that meet no other key there
    own a bit; the rest go to the next level.  A key's place is the number of
    bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes = sizes
        self.bits = bits
        self.rank = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
                % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 7
            slot = cls._slot(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[slot]]
        return cls(np.array(sizes, dtype=np.int64),
                   np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or -1 for some of the keys that were not indexed."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.sizes):
            slot = offset + self._slot(keys[left], level, int(size))
            owned = self.bits[slot]
            found[left[owned]] = self.rank[slot[owned]]
            left = left[~owned]
            offset += int(size)
        return found


def index_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One index row for a shard's distinct line hashes and their counts."""
    keys = lines["line"].to_numpy().astype(np.uint64)
    counts = lines["documents"].to_numpy().astype(np.uint64)
    table = PerfectHash.build(keys)
    place = table.places(keys)
    fingerprints = np.zeros(len(keys), dtype=np.uint32)
    fingerprints[place] = (mix(keys) >> np.uint64(32)).astype(np.uint32)
    ordered = np.zeros(len(keys), dtype=np.min_scalar_type(int(counts.max())))
    ordered[place] = counts
    return pd.DataFrame({
        "shard": [lines["shard"].iloc[0]], "sizes": [table.sizes],
        "bits": [np.packbits(table.bits).tobytes()], "fingerprints": [fingerprints.tobytes()],
        "counts": [ordered.tobytes()]})


def indexed_counts(keys: np.ndarray, row: pd.Series) -> np.ndarray:
    """Document counts that a shard's index row holds for line hashes; 0 for unknown ones."""
    sizes = np.asarray(row["sizes"], dtype=np.int64)
    bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), count=int(sizes.sum()))
    fingerprints = np.frombuffer(row["fingerprints"], dtype=np.uint32)
    width = len(row["counts"]) // len(fingerprints)
    counts = np.frombuffer(row["counts"], dtype=f"u{width}")
    place = PerfectHash(sizes, bits.astype(bool)).places(keys)
    known = (place >= 0) & (fingerprints[place] == (mix(keys) >> np.uint64(32)).astype(np.uint32))
    return np.where(known, counts[place].astype(np.int64), 0)


def count_lines(docs: DataFrame, min_chars: int, groups: DataFrame | None = None) -> DataFrame:
    """Number of documents, or of groups of them, that hold each line hash."""
    hashes = F.array_distinct(F.transform(split_lines(F.col("text")),
                                          lambda line: line_hash(line, min_chars)))
    if groups is None:
        lines = docs.select(F.explode(hashes).alias("line")).where(F.col("line").isNotNull())
    else:
        texts = docs.select(F.xxhash64("text").alias("text_key"), hashes.alias("lines"))
        named = texts.join(broadcast_if_small(groups), "text_key", "left")
        lines = (named.select(F.coalesce("group_id", "text_key").alias("group"),
                              F.explode("lines").alias("line"))
                 .where(F.col("line").isNotNull()).distinct())
    return lines.groupBy("line").agg(F.count("*").alias("documents"))


def build_index(counts: DataFrame, shards: int) -> DataFrame:
    """Index rows, one for each shard of about ``SHARD_LINES`` distinct lines."""
    return (counts.withColumn("shard", F.pmod("line", F.lit(shards)).cast("long"))
            .groupBy("shard").applyInPandas(index_shard, INDEX_SCHEMA))


def probe(lines: DataFrame, counts: DataFrame, index: DataFrame, shards: int,
          min_documents: int) -> DataFrame:
    """Line hashes to drop for each text, found in the shards' arrays.

    A shard that many lines ask for is asked in several groups, each with its
    own copy of the arrays.
    """
    parts = counts.groupBy(F.pmod("line", F.lit(shards)).cast("long").alias("shard")).agg(
        F.ceil(F.sum("documents") / GROUP_PROBES).cast("long").alias("parts"))
    asked = (lines.withColumn("shard", F.pmod("line", F.lit(shards)).cast("long"))
             .join(parts, "shard").withColumn("part", F.pmod("text_key", F.col("parts")))
             .select("shard", "part", "text_key", "line"))
    arrays = index.join(parts, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def frequent(questions: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or rows.empty:
            return questions[["text_key", "line"]].iloc[:0]
        keys = questions["line"].to_numpy().astype(np.uint64)
        counted = indexed_counts(keys, rows.iloc[0])
        return questions.loc[counted >= min_documents, ["text_key", "line"]]

    dropped = asked.groupBy("shard", "part").cogroup(
        arrays.groupBy("shard", "part")).applyInPandas(frequent, "text_key long, line long")
    return dropped.groupBy("text_key").agg(F.collect_set("line").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        groups: DataFrame | None = None) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Takes ``docs(text, ...)`` and returns all its columns with ``text`` rebuilt
    from the kept lines, plus ``n_lines`` and ``n_dropped``.  Lines compare
    without blanks at their ends and with A-Z lower-cased; keys shorter than
    ``min_chars`` always stay.  A null or empty text is one empty line and comes
    back empty.  With ``groups(text_key, group_id)``, one row for each text hash, the
    texts of a group count as one document, as do equal texts without a group; so a
    document's copies alone do not remove its lines.

    Lines with more than a thousandth of all occurrences, of which there can be
    at most a thousand, are settled without a lookup; so no shard meets a line
    that a large part of the documents hold.
    """
    counts = stored(count_lines(docs, min_chars, groups), "line-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("documents"), F.lit(0))).first()
    heavy = counts.where(F.col("documents") > total / FREQUENT_SHARE).collect()
    settled = [row["line"] for row in heavy]
    frequent = [row["line"] for row in heavy if row["documents"] >= min_documents]
    shards = max(1, math.ceil(distinct / SHARD_LINES))
    index = stored(build_index(counts, shards), "line-index")

    text_key = F.xxhash64("text")
    hashes = F.array_distinct(F.transform(split_lines(F.col("text")),
                                          lambda line: line_hash(line, min_chars)))
    lines = (docs.select(text_key.alias("text_key"), F.explode(hashes).alias("line"))
             .where(F.col("line").isNotNull() & ~F.col("line").isin(settled)))
    found = stored(probe(lines, counts, index, shards, min_documents), "dropped-lines")
    found = broadcast_if_small(found).select(F.col("text_key").alias("_text_key"),
                                             F.col("dropped").alias("_dropped"))

    def hashed(line: Column) -> Column:
        return F.struct(line.alias("line"), line_hash(line, min_chars).alias("hash"))

    def stays(line: Column) -> Column:
        known = F.coalesce(F.array_contains("_dropped", F.coalesce(line["hash"], F.lit(0))), F.lit(False))
        return line["hash"].isNull() | ~(line["hash"].isin(frequent) | known)

    joined = docs.join(found, text_key == F.col("_text_key"), "left")
    kept = joined.withColumn("_lines", split_lines(F.col("text"))).withColumn(
        "_kept", F.filter(F.transform("_lines", hashed), stays)["line"])
    return kept.select(
        *[F.array_join("_kept", "\n").alias("text") if name == "text" else F.col(f"`{name}`")
          for name in docs.columns if name not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"))
