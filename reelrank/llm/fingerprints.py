"""Scaled sketches of documents for containment between texts of unequal length.

A sketch keeps every five-word shingle whose hash lies below a fixed share of
the hash range, and in any case the ``FLOOR`` smallest hashes, so short texts
are kept whole.  The union of two sketches, cut by the same rule, is the sketch
of the joined texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from reelrank.llm.shingles import SHINGLE_BITS, distinct_shingles, slices

WORDS = 5
SHARE = 16
FLOOR = 32
LIMIT = (1 << 32) // SHARE


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Apply the rule to sorted distinct 32-bit hashes."""
    return hashes[:max(FLOOR, int(np.searchsorted(hashes, LIMIT)))]


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together, from their sketches."""
    return sketch(np.union1d(left, right))


def pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def covered(hashes: np.ndarray) -> int:
    """Below this bound a sketch holds every hash of its text."""
    if len(hashes) < FLOOR:
        return 1 << 32
    return max(LIMIT, int(hashes[-1]) + 1)


def containment(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other one holds.

    Compares the part of the hash range that both sketches cover.  Two texts
    without words contain each other; one without words contains nothing else.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    bound = min(covered(left), covered(right))
    left, right = left[left < bound], right[right < bound]
    smaller = min(len(left), len(right))
    return len(np.intersect1d(left, right, assume_unique=True)) / smaller if smaller else 0.0


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The packed sketch of each whole text; empty for a null or wordless text."""
    packed = []
    for _, data, offsets in slices(text):
        hashes, bounds = distinct_shingles(data, offsets, WORDS)
        short = (hashes >> np.uint64(SHINGLE_BITS - 32)).astype(np.uint32)
        packed += [pack(sketch(np.unique(short[low:high]))) for low, high in zip(bounds, bounds[1:])]
    return pa.array(packed, pa.string())


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Containment between packed sketches; null where either is null."""
    return pd.Series([None if a is None or b is None else containment(unpack(a), unpack(b))
                      for a, b in zip(left, right)], dtype="float64")
