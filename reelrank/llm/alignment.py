"""Align the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a group closes; tokens link where their
bytes overlap.  A very long text is cut into ranges that different tasks take.  The
tokens near the edge of a range depend on what lies beyond it, so a range yields a
fragment: an open prefix, the closed groups, and an open suffix.  Fragments compose
associatively (a suffix and the prefix after it close together), and a tree of such
compositions over the cluster gives the groups of the whole text.

Both tokenizers end a token before a single space between two words.  These are the
cuts at which fragments close.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored
from reelrank.llm.tokenizer import byte_characters

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = re.compile(r"(?<=\S) (?=\S)")
SLICE_CHARS = 1 << 20
#: Texts are cut into ranges of this many characters.
RANGE_CHARS = 1 << 16
#: Fragments that one composition of the tree takes.
BRANCHES = 8
#: Token pairs, the most widespread first, whose counts every task gets.
COMMON_PAIRS = 200_000

ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<struct<a:int,b:int,times:int>>"
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


class Aligner:
    """A byte-level BPE vocabulary (JSON) beside a SentencePiece model that adds a space in front."""

    def __init__(self, definition: str, model: bytes):
        parsed, as_byte = json.loads(definition), byte_characters()
        special = {token["content"] for token in parsed["added_tokens"]}
        ranks = {bytes(as_byte[char] for char in token): number
                 for token, number in parsed["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.second.get_piece_size())
        pieces = [self.second.id_to_piece(number) for number in numbers]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces that reach over a space")
        spelt = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()
                 for number, piece in zip(numbers, pieces)]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes_b = np.array([len(piece) for piece in spelt])
        self.spelt = pa.array(spelt, pa.binary())
        self.written = pa.array([f"{number}{mark}" for number in range(len(self.sizes_a)) for mark in ",|"]
                                + [f"{number}{mark}" for number in numbers for mark in (",", ";", "")], pa.binary())

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for every text; none where either spells anything but a space and the text."""
        a = [self.first.encode_ordinary(" " + text) if text else [] for text in texts]
        b = self.second.encode(texts, num_threads=1)
        spelt = self.spelt.take(pa.array(list(chain.from_iterable(b)), pa.int32()))
        wanted = [(" " + text).encode() if text else b"" for text in texts]
        if b"".join(spelt.to_pylist()) != b"".join(wanted):
            for place, ids in enumerate(b):
                if b"".join(self.spelt.take(pa.array(ids, pa.int32())).to_pylist()) != wanted[place]:
                    a[place] = b[place] = []
        return a, b

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """The aligned tokens of texts that each start and end at a cut."""
        listed_a, listed_b = self.tokens(texts)
        counts_a, counts_b = (np.array([len(ids) for ids in listed], dtype=np.int64) for listed in (listed_a, listed_b))
        a, b = (np.array(list(chain.from_iterable(listed)), dtype=np.int64) for listed in (listed_a, listed_b))
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        over = np.searchsorted(ends_b, ends_a)
        closes_a = ends_b[over] == ends_a
        closes_b = np.zeros(len(b), dtype=bool)
        closes_b[over[closes_a]] = True
        inner = np.flatnonzero(~closes_b)
        text_a = np.repeat(np.arange(len(texts)), counts_a)
        link_a = np.concatenate((np.arange(len(a)), np.searchsorted(ends_a, ends_b[inner])))
        link_b = np.concatenate((over, inner))
        size_a, size_b = len(self.sizes_a), len(self.sizes_b)
        pairs, times = np.unique((text_a[link_a] * size_a + a[link_a]) * size_b + b[link_b], return_counts=True)
        texts_of_pairs = pairs // (size_a * size_b)

        after_a = np.flatnonzero(closes_a) + 1
        before_b = np.append(0, np.flatnonzero(closes_b) + 1)
        order = np.empty(len(a) + len(b), dtype=np.int32)
        order[np.arange(len(a)) + before_b[closes_a.cumsum() - closes_a]] = 2 * a + closes_a
        mark = closes_b.astype(np.int64)
        mark[counts_b.cumsum()[counts_b > 0] - 1] = 2
        order[np.arange(len(b)) + after_a[closes_b.cumsum() - closes_b]] = 2 * size_a + 3 * b + mark
        written = self.written.take(pa.array(order))
        offsets = np.frombuffer(written.buffers()[1], dtype=np.int32)
        offsets = offsets[np.append(0, (counts_a + counts_b).cumsum())] if len(order) else np.zeros(
            len(texts) + 1, dtype=np.int32)
        groups = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), written.buffers()[2]])
        bounds = np.searchsorted(texts_of_pairs, np.arange(len(texts) + 1)).astype(np.int32)
        listed = pa.StructArray.from_arrays(
            [pa.array((pairs // size_b % size_a).astype(np.int32)), pa.array((pairs % size_b).astype(np.int32)),
             pa.array(times.astype(np.int32))], fields=list(_PAIR))
        return pa.RecordBatch.from_arrays(
            [pa.array(counts_a), pa.array(counts_b), pa.array(np.bincount(text_a[closes_a], minlength=len(texts))),
             groups, pa.ListArray.from_arrays(pa.array(bounds), listed)],
            ["n_a", "n_b", "n_groups", "groups", "pairs"])

    def fragment(self, text: str) -> dict:
        """What a range of a text yields by itself."""
        cuts = [found.start() for found in CUT.finditer(text)]
        if not cuts:
            return {"prefix": text, "closed": None, "suffix": None}
        middle = text[cuts[0] + 1:cuts[-1]]
        return {"prefix": text[:cuts[0]], "suffix": text[cuts[-1] + 1:],
                "closed": self.align([middle]).to_pylist() if middle else []}

    def compose(self, left: dict, right: dict) -> dict:
        """The fragment of two neighbouring ranges."""
        if left["closed"] is None:
            return right | {"prefix": left["prefix"] + right["prefix"]}
        if right["closed"] is None:
            return left | {"suffix": left["suffix"] + right["prefix"]}
        between = self.align([left["suffix"] + right["prefix"]]).to_pylist()
        return {"prefix": left["prefix"], "suffix": right["suffix"],
                "closed": [join_aligned([*left["closed"], *between, *right["closed"]])]}

    def close(self, fragment: dict) -> dict:
        """The aligned tokens of a whole text."""
        ends = [fragment["prefix"]] + ([] if fragment["closed"] is None else [fragment["suffix"]])
        first, *last = self.align(ends).to_pylist()
        return join_aligned([first, *(fragment["closed"] or []), *last])


def join_aligned(parts: list[dict]) -> dict:
    """Parts of one text in order, as one; a part without tokens leaves the whole without any."""
    if not all(part["n_a"] for part in parts):
        return {"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "pairs": []}
    pairs = pd.DataFrame([pair for part in parts for pair in part["pairs"]]).groupby(["a", "b"])["times"].sum()
    return {name: sum(part[name] for part in parts) for name in ("n_a", "n_b", "n_groups")} | {
        "groups": ";".join(part["groups"] for part in parts),
        "pairs": [{"a": a, "b": b, "times": times} for (a, b), times in pairs.items()]}


@cache
def aligner(definition: str, model: bytes) -> Aligner:
    """The two tokenizers, kept by a worker for its later tasks."""
    return Aligner(definition, model)


def _align_short(docs: DataFrame, definition: str, model: bytes, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size = [], 0
            for row, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= SLICE_CHARS or row == batch.num_rows:
                    aligned = aligner(definition, model).align(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(row - len(texts), len(texts)), *aligned.columns],
                        ["doc_id", *aligned.schema.names])
                    texts, size = [], 0

    return docs.mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def _align_long(docs: DataFrame, definition: str, model: bytes, kind: str, range_chars: int) -> DataFrame:
    """Cut texts into ranges, align them in any task, and compose the fragments as a tree."""
    aligned = f"closed array<struct<{ALIGNED.replace(' long', ':long').replace(' string', ':string').replace('pairs ', 'pairs:')}>>"
    schema = f"row long, part long, prefix string, suffix string, {aligned}"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                starts = range(0, len(text), range_chars)
                for first in range(0, len(starts), BRANCHES):
                    some = starts[first:first + BRANCHES]
                    yield pd.DataFrame({"row": row, "part": range(first, first + len(some)),
                                        "text": [text[start:start + range_chars] for start in some]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [aligner(definition, model).fragment(text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["prefix", "suffix", "closed"]).assign(
                row=batch["row"], part=batch["part"])[["row", "part", "prefix", "suffix", "closed"]]

    def as_dicts(closed) -> list[dict] | None:
        return None if closed is None else [
            dict(part) | {"pairs": [dict(pair) for pair in part["pairs"]]} for part in closed]

    def compose(group: pd.DataFrame) -> pd.DataFrame:
        first, *rest = ({"prefix": part.prefix, "suffix": part.suffix, "closed": as_dicts(part.closed)}
                        for part in group.sort_values("part").itertuples())
        for part in rest:
            first = aligner(definition, model).compose(first, part)
        return pd.DataFrame([first | {"row": group["row"].iloc[0], "part": group["part"].iloc[0] // BRANCHES}],
                            columns=["row", "part", "prefix", "suffix", "closed"])

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                whole = aligner(definition, model).close(
                    {"prefix": part.prefix, "suffix": part.suffix, "closed": as_dicts(part.closed)})
                yield pd.DataFrame([{"doc_id": part.doc_id} | whole])

    named = stored(docs.withColumn("row", F.monotonically_increasing_id()), "long-texts")
    ranges = named.select("row", "text").mapInPandas(cut, "row long, part long, text string")
    parts = stored(ranges.repartition("row", "part").mapInPandas(read, schema), "fragments")
    while parts.agg(F.max("part")).first()[0]:
        parts = stored(parts.groupBy("row", F.floor(F.col("part") / BRANCHES)).applyInPandas(compose, schema),
                       "fragments")
    return named.select("row", "doc_id").join(parts, "row").select(
        "doc_id", "prefix", "suffix", "closed").mapInPandas(close, f"doc_id {kind}, {ALIGNED}")


def align(docs: DataFrame, definition: str, model: bytes, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Align the tokens of every text of ``docs(doc_id, text, ...)`` under two tokenizers.

    ``definition`` is the JSON of a byte-level BPE vocabulary, which reads a space and the
    text; ``model`` is a SentencePiece model that adds the space itself.  Special tokens
    written out in a text are plain text.  Returns one row for each row: ``doc_id``, the
    numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, the ``groups`` as text
    (``a1,a2|b1;a3|b2``) and the distinct linked ``pairs`` of ids with how often each
    occurs.  A null or empty text has no tokens, nor has one that a tokenizer does not
    spell back byte for byte.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > range_chars, F.lit(False))
    short, long = docs.where(~is_long), docs.where(is_long)
    aligned = _align_short(short, definition, model, kind)
    return aligned if long.isEmpty() else aligned.union(_align_long(long, definition, model, kind, range_chars))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids, how many rows of ``aligned`` hold it, and whether it is ``a``'s best."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(
        F.count("*").alias("documents")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return stored(counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most"))
                                                .alias("best")), "token-pairs")


def score_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Judge each text's links by how many texts share them.

    Takes stored ``aligned(row, pairs, ...)`` with a distinct ``row`` in every row.  Returns it
    without ``pairs`` and with ``n_links``, ``n_best`` (links whose pair is the most widespread
    of its first id, ties included) and ``count_sum`` (texts that hold the pair, summed over
    links).  Counts of the most widespread pairs, ``common_pairs`` at most, go to every task;
    the others, which few texts hold, are joined.
    """
    counts = pair_counts(aligned)
    level = F.floor(F.log2("documents"))
    left, lowest = common_pairs, 64
    for found in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= found["count"]
        if left < 0:
            break
        lowest = found["level"]
    common, rare = counts.where(level >= lowest), counts.where(level < lowest)
    links = aligned.select("row", F.explode("pairs").alias("pair")).select("row", "pair.*")

    def summed(joined: DataFrame) -> DataFrame:
        return joined.groupBy("row").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"))

    sums = summed(links.join(F.broadcast(common), ["a", "b"]))
    if not rare.isEmpty():
        others = links.join(F.broadcast(common), ["a", "b"], "left_anti")
        sums = sums.union(summed(others.join(rare, ["a", "b"]))).groupBy("row").agg(
            *[F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")])
    scored = aligned.drop("pairs").join(sums, "row", "left")
    return scored.fillna(0, ["n_links", "n_best", "count_sum"])
