"""Ranking helpers shared by every top-k style operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

# Scores are compared after rounding to this many decimals, so that equal
# scores computed along different paths tie and fall back to the id order.
SCORE_DECIMALS = 9


def rank_key(score: Column | str) -> Column:
    """Descending sort key on a score rounded for comparison."""
    score = F.col(score) if isinstance(score, str) else score
    return F.round(score, SCORE_DECIMALS).desc()


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Number the rows of each key group by ``order`` and keep the first ``k``.

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial
    group limit before the shuffle, so a hot key sends at most ``k`` rows per
    input partition to its reducer.  ``k=None`` numbers every row.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(int(k)))
    return ranked


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows from 1 by ``order``, sorting in as many tasks as the rows need.

    Each task numbers its own range; the ranges' sizes, one row a task, give the offsets.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part, first = F.shiftright("_place", 33), Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(first), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", part).join(offsets, "_part")
            .withColumn(rank_col, F.col("_before") + within + 1).drop("_part", "_place", "_before"))


def half_star_bucket(score: Column | str) -> Column:
    """Half-star bucket ``round(score / 0.5)`` with halves rounded up."""
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score / F.lit(0.5) + F.lit(0.5)).cast("int")
