"""Split documents into shards of nearly equal bytes with sampled splitters.

Records are ordered by a key that keeps equal texts together.  Boundaries are
quantiles of a key sample drawn in proportion to record size; ranges that turn
out too full are sampled again and subdivided.  Exact totals of the ranges then
place every record on one line of bytes, which is cut into equal shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import stored

SAMPLE_KEYS = 20_000
RANGES = 500
REFINEMENTS = 3


def sized_records(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and the ``order_key`` of each document.

    The key sorts by text first, then by a hash of the id; its last ten bits
    spread rows that repeat an id, so that no run of equal rows is indivisible.
    """
    payload = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    spread = (F.shiftleft(F.xxhash64("doc_id").bitwiseAND(0x1FFFFF), 10)
              + F.monotonically_increasing_id().bitwiseAND(0x3FF))
    return (docs.select("doc_id", (F.octet_length(payload) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(payload).alias("text_crc32"), spread.alias("spread"))
            .select("doc_id", "size", "text_crc32",
                    (F.shiftleft("text_crc32", 31) + F.col("spread")).alias("order_key")))


def weighted_keys(records: DataFrame, total: int, keys: int) -> np.ndarray:
    """Sorted keys of a sample in which a record's chance grows with its size.

    About ``keys`` keys are drawn whatever the number of records, which bounds
    what the driver receives.
    """
    chance = F.col("size") * F.lit(keys / max(total, 1))
    drawn = records.where(F.rand(seed=7) < chance).select("order_key").toPandas()
    return np.sort(drawn["order_key"].to_numpy(dtype=np.int64))


def quantile_bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Distinct keys that cut a sorted sample into about ``parts`` equal parts."""
    if not len(keys):
        return keys
    return np.unique(keys[(np.arange(1, parts) * len(keys)) // parts])


def in_ranges(records: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Add the number of the range that each record's key falls into."""
    @F.pandas_udf("int")
    def number(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    return records.withColumn("range", number("order_key"))


def split_ranges(records: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Range-partition the records; returns them with the exact totals of each range."""
    total = records.agg(F.sum("size")).first()[0] or 0
    bounds = quantile_bounds(weighted_keys(records, total, SAMPLE_KEYS), RANGES)
    for attempt in range(REFINEMENTS + 1):
        ranged = in_ranges(records, bounds)
        totals = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"),
                                              F.count("*").alias("rows"))
                  .toPandas().sort_values("range"))
        overfull = totals.loc[(totals["bytes"] > 3 * total / RANGES) & (totals["rows"] > 1)]
        if attempt == REFINEMENTS or overfull.empty:
            return ranged, totals
        numbers = [int(number) for number in overfull["range"]]
        within = ranged.where(F.col("range").isin(numbers))
        weight = int(overfull["bytes"].sum())
        parts = 2 * max(1, round(RANGES * weight / total))
        more = quantile_bounds(weighted_keys(within, weight, SAMPLE_KEYS), parts)
        bounds = np.union1d(bounds, more)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Takes ``docs(doc_id, text, ...)``; other columns are ignored.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus one; a null text has none),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 within the shard).
    Shard sizes differ by less than two of the largest documents.  Equal texts
    are neighbours, so they share a shard unless a boundary falls among them.
    Repeated rows each get a slot; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ranged, totals = split_ranges(stored(sized_records(docs), "sized"))
    before = totals.assign(bytes_before=totals["bytes"].cumsum() - totals["bytes"],
                           rows_before=totals["rows"].cumsum() - totals["rows"])
    offsets = spark.createDataFrame(
        [tuple(map(int, row)) for row in
         before[["range", "bytes_before", "rows_before"]].itertuples(index=False)],
        "range int, bytes_before long, rows_before long")
    inside = Window.partitionBy("range").orderBy("order_key", "doc_id")
    total = max(int(totals["bytes"].sum()), 1)
    start = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = stored(
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("start", start)
        .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
        .select("doc_id", "size", "text_crc32", "row",
                F.floor(F.col("start") / F.lit(total / shards)).cast("int").alias("shard"))
        .withColumn("shard", F.least("shard", F.lit(shards - 1))), "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
