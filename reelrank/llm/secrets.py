"""Find credentials in texts: fixed patterns, and strings that look random.

Two first-order Markov models over characters, one of secrets and one of
ordinary identifiers, are counted from labelled samples.  A long token whose
log-likelihood ratio favours the secrets is reported next to the pattern hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.shingles import slices
from reelrank.llm.storage import stored

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ["assign", "access", "hex", "random"]
MIN_TOKEN = 20
MIN_RATIO = 10.0

SCAN_COLUMNS = ("spans array<struct<start:long,rank:int,stop:long,value:string>>, "
                "tokens array<struct<start:long,stop:long,value:string>>, word string")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

_TOKEN_BYTE = np.zeros(256, dtype=bool)
_TOKEN_BYTE[list(ALPHABET.encode())] = True


def _runs(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of long runs of token characters, cut at text borders."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _TOKEN_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    across = np.searchsorted(offsets, starts, side="right") != np.searchsorted(offsets, stops)
    pieces = [(starts[~across], stops[~across])]
    for start, stop in zip(starts[across], stops[across]):
        cuts = np.concatenate(([start], offsets[(offsets > start) & (offsets < stop)], [stop]))
        pieces.append((cuts[:-1], cuts[1:]))
    starts, stops = (np.concatenate(column) for column in zip(*pieces))
    long = stops - starts >= shortest
    return starts[long], stops[long]


def _scan_text(text: str, tokens: list[tuple[int, int, str]]) -> list[dict]:
    """Pattern hits of one text, given its long tokens."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(match.start(), 0, match.end(), match[2]) for match in ASSIGN.finditer(text)
                  if len(match[2]) >= 6]
    for start, _, value in tokens:
        for rank, pattern, shortest in ((1, ACCESS, 20), (2, HEX, 24)):
            spans += [(start + match.start(), rank, start + match.end(), match[0])
                      for match in pattern.finditer(value) if match.end() - match.start() >= shortest]
    return [dict(zip(("start", "rank", "stop", "value"), span)) for span in sorted(spans)]


def scan(docs: DataFrame) -> DataFrame:
    """Pattern hits, other long tokens and one ordinary word of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()),
                                          ("stop", pa.int64()), ("value", pa.string())]))),
            ("tokens", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()),
                                           ("value", pa.string())]))), ("word", pa.string())])
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                size = len(offsets) - 1
                spans, tokens, words = [[] for _ in range(size)], [[] for _ in range(size)], [None] * size
                continued = np.concatenate(([0], np.cumsum((data & 0xC0) == 0x80)))
                starts, stops = _runs(data, offsets, 1)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                lengths = np.where(stops - starts < MIN_TOKEN, stops - starts, 0)
                best = np.lexsort((-lengths, owner))
                best = best[np.unique(owner[best], return_index=True)[1]]
                for place in best:
                    words[owner[place]] = data[starts[place]:stops[place]].tobytes().decode()
                found: dict[int, list] = {}
                for place in np.flatnonzero(stops - starts >= MIN_TOKEN):
                    text, begin, end = int(owner[place]), int(starts[place]), int(stops[place])
                    at = begin - int(offsets[text]) - int(continued[begin] - continued[offsets[text]])
                    found.setdefault(text, []).append(
                        (at, at + end - begin, data[begin:end].tobytes().decode()))
                marks = np.flatnonzero((data == ord("=")) | (data == ord(":")))
                marked = np.searchsorted(offsets, marks, side="right") - 1
                for text in {*found, *marked.tolist()}:
                    whole = data[offsets[text]:offsets[text + 1]].tobytes().decode()
                    spans[text] = _scan_text(whole, found.get(text, []))
                    tokens[text] = [dict(zip(("start", "stop", "value"), token))
                                    for token in found.get(text, [])
                                    if not any(span["start"] < token[1] and token[0] < span["stop"]
                                               for span in spans[text])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, size),
                     *(pa.array(values, kind.type)
                       for values, kind in zip((spans, tokens, words), types))],
                    ["doc_id", *types.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCAN_COLUMNS}")


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character transitions from ``samples(value, secret)``.

    Counts every transition of every sample; one is added to each count, so a
    model without samples is that of uniformly random strings.  The first row
    belongs to the start of a token.
    """
    pairs = samples.select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length("value"), F.lit(1))),
        lambda place: F.substring(F.concat(F.lit("^"), "value"), place, F.lit(2)))).alias("pair"))
    counts = np.ones((2, len(ALPHABET) + 1, len(ALPHABET)))
    place = {char: number + 1 for number, char in enumerate(ALPHABET)} | {"^": 0}
    for row in pairs.groupBy("secret", "pair").count().where(
            F.col("pair").rlike(r"^[\^A-Za-z0-9+/_-][A-Za-z0-9+/_-]$")).collect():
        counts[int(row["secret"]), place[row["pair"][0]], place[row["pair"][1]] - 1] += row["count"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chances[1] - chances[0]


def ratio(token: str, ratios: np.ndarray) -> float:
    """Log-likelihood ratio of a token; positive where it looks like a secret."""
    place = np.array([ALPHABET.index(char) for char in token])
    return float(ratios[np.concatenate(([0], place[:-1] + 1)), place].sum())


def find_secrets(scanned: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Spans of each scanned document: pattern hits plus tokens that look random.

    Returns ``doc_id`` and ``spans``, sorted by start and then by the order of
    ``KINDS``.  Offsets count code points and ends are exclusive.
    """
    @F.pandas_udf("array<struct<start:long,rank:int,stop:long,value:string>>")
    def random_tokens(tokens: pd.Series) -> pd.Series:
        return pd.Series([[{"start": token["start"], "rank": 3, "stop": token["stop"],
                            "value": token["value"]} for token in row
                           if ratio(token["value"], ratios) >= min_ratio] for row in tokens])

    return scanned.select("doc_id", F.array_sort(F.concat("spans", random_tokens("tokens")))
                          .alias("spans"))


def labelled_samples(scanned: DataFrame) -> DataFrame:
    """Samples labelled by the patterns: their hits, and one ordinary word a document."""
    hits = scanned.select(F.explode("spans.value").alias("value"), F.lit(True).alias("secret"))
    return hits.union(scanned.where("word is not null").select("word", F.lit(False)))


def detect(docs: DataFrame) -> DataFrame:
    """Scan whole documents and train on the pattern hits among them.

    Takes ``docs(doc_id, text, ...)``; other columns are ignored.  Returns one row
    per document row; a null or empty text has no spans.
    """
    scanned = stored(scan(docs), "scanned")
    return find_secrets(scanned, train(labelled_samples(scanned)))
