"""Spelling variants: words one edit apart, led back to their most frequent form.

The vocabulary is a minimal acceptor.  Composing it with a transducer that makes
one edit and with the acceptor again accepts exactly the pairs of near words.  The
composition is cut by the state that the shared part of a pair leads to: two near
words agree in their first or their last half, so each half seen is an initial
state of its own, and any task can take it.  Inside a task all automata are arrays,
and all product states of one depth advance together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.shingles import mix
from reelrank.llm.storage import stored

#: Words that share an initial state are composed in one task up to this number.
STATE_WORDS = 200_000
#: Words that a composing task gets, apart from its last initial state.
TASK_WORDS = 100_000
SLICE_WORDS = 1 << 17
_END = np.uint64(0x9E3779B97F4A7C15)
_NEAR_SCHEMA = "word string, near long, best_n long, best string"


def document_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Distinct words of every row of ``docs(doc_id, text, ...)`` as ``doc_id, word, n``.

    A word is a run of Latin letters up to U+00FF with A-Z lower-cased; ``n`` counts its
    occurrences in the text.  Shorter words than ``min_length`` are left out.  Null and
    empty texts have none.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, counts = [], [], []
            for row, text in enumerate(batch.column("text"), 1):
                found = Counter(pattern.findall((text.as_py() or "").encode().lower().decode()))
                rows += [row - 1] * len(found)
                words += found.keys()
                counts += found.values()
                if len(words) >= SLICE_WORDS or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows, pa.int32())),
                         pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "word", "n"])
                    rows, words, counts = [], [], []

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, n long")


class Acceptor:
    """Minimal automata of many sets of words, as arrays.

    ``start`` tells the sets apart.  Rows are sorted, so the words that a trie node
    accepts are consecutive; nodes that accept the same endings are one state.
    """

    def __init__(self, start: np.ndarray, words: np.ndarray):
        width = max(words.dtype.itemsize // 4, 1)
        codes = np.ascontiguousarray(words.astype(f"U{width}")).view(np.uint32).reshape(len(words), width)
        self.order = np.lexsort((*codes.T[::-1], start))
        codes, start = codes[self.order], start[self.order]
        length = (codes > 0).sum(axis=1)
        fresh = np.append(True, start[1:] != start[:-1])
        endings = np.full((len(codes), width + 1), _END)
        for depth in range(width - 1, -1, -1):
            longer = mix(endings[:, depth + 1] * np.uint64(31) + codes[:, depth])
            endings[:, depth] = np.where(length > depth, longer, _END)
        accepted, first, final, parent, char = [], [], [], [], []
        count, above = 0, np.full(len(codes), -1)
        for depth in range(width + 1):
            if depth:
                fresh = fresh | np.append(True, codes[1:, depth - 1] != codes[:-1, depth - 1])
            bounds = np.flatnonzero(fresh)
            reached = length[bounds] >= depth
            rows = bounds[reached]
            accepted.append(np.add.reduceat(mix(endings[:, depth]), bounds)[reached])
            first.append(rows)
            final.append(length[rows] == depth)
            parent.append(above[rows])
            char.append(codes[rows, depth - 1].astype(np.int64) if depth else np.zeros(len(rows), np.int64))
            number = np.zeros(len(bounds), dtype=np.int64)
            number[reached] = count + np.arange(len(rows))
            above = number[np.cumsum(fresh) - 1]
            count += len(rows)
        self.first = np.concatenate(first)
        _, example, state = np.unique(np.concatenate(accepted), return_index=True, return_inverse=True)
        self.final = np.concatenate(final)[example]
        self.nodes = np.argsort(state, kind="stable")
        self.node_counts = np.bincount(state)
        self.node_starts = np.cumsum(self.node_counts) - self.node_counts
        parent, char = np.concatenate(parent), np.concatenate(char)
        child = np.flatnonzero((parent >= 0) & (example[state[parent]] == parent))
        child = child[np.lexsort((char[child], state[parent[child]]))]
        self.source, self.char, self.target = state[parent[child]], char[child], state[child]
        self.rank = self.first[child] - self.first[parent[child]]
        self.arcs = np.bincount(self.source, minlength=len(example))
        self.arc_starts = np.cumsum(self.arcs) - self.arcs

    def _edits(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Product states right after an edit: origin, both states, both ranks, and what was left out."""
        arc = np.arange(len(self.source))
        yield self.source, self.target, self.source, self.rank, np.zeros_like(arc), self.char
        left = self.arc_starts[self.source] + self.arcs[self.source] - arc - 1
        step = 1
        while len(arc := arc[left[arc] >= step]):
            other = arc + step
            yield (self.source[arc], self.target[arc], self.target[other], self.rank[arc],
                   self.rank[other], np.zeros_like(arc))
            step += 1

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of all accepted pairs, each once, the longer word first.

        The third array has the character that the longer word ends in more, or 0.
        """
        keys = self.source << 32 | self.char
        for state in self._edits():
            while len(state[0]):
                origin, a, b, rank_a, rank_b, left_out = state
                both = np.flatnonzero(self.final[a] & self.final[b])
                copies = self.node_counts[origin[both]]
                each = np.repeat(both, copies)
                inner = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
                row = self.first[self.nodes[self.node_starts[origin[each]] + inner]]
                yield self.order[row + rank_a[each]], self.order[row + rank_b[each]], left_out[each]
                ways = self.arcs[a]
                each = np.repeat(np.arange(len(a)), ways)
                arc = np.repeat(self.arc_starts[a] - np.cumsum(ways) + ways, ways) + np.arange(len(each))
                wanted = b[each] << 32 | self.char[arc]
                other = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                go = (keys[other] == wanted) & (self.char[arc] != left_out[each])
                each, arc, other = each[go], arc[go], other[go]
                state = (origin[each], self.target[arc], self.target[other], rank_a[each] + self.rank[arc],
                         rank_b[each] + self.rank[other], np.zeros_like(each))


def compose(group: pd.DataFrame) -> pd.DataFrame:
    """For each word of some initial states: its near words there, and the most frequent of them."""
    found = []
    for size, rows in group.groupby("size"):
        acceptor = Acceptor(rows.groupby("state").ngroup().to_numpy(), rows["part"].to_numpy().astype(str))
        length = rows["word"].str.len().to_numpy()
        follows = np.array([ord(char) if char else -1 for char in rows["follows"]])
        for longer, shorter, left_out in acceptor.near_pairs():
            # Else the pair differs further on, or is found among words of its own size.
            keep = (left_out != follows[longer]) & (np.maximum(length[longer], length[shorter]) == size)
            places = rows.index.to_numpy()
            found.append((places[longer[keep]], places[shorter[keep]]))
    left, right = (np.concatenate(side) if found else np.zeros(0, dtype=np.int64)
                   for side in (zip(*found) if found else ((), ())))
    left, right = np.concatenate((left, right)), np.concatenate((right, left))
    words, n = group["word"].to_numpy(), group["n"].to_numpy()
    pairs = pd.DataFrame({"word": words[left], "best": words[right], "best_n": n[right]})
    pairs = pairs.sort_values("best").sort_values("best_n", ascending=False, kind="stable")
    return pairs.groupby("word", sort=False).agg(
        near=("best", "size"), best_n=("best_n", "first"), best=("best", "first")).reset_index()


def _cut(words: DataFrame, first: Column, stop: Column) -> DataFrame:
    """Take the characters from ``first`` to ``stop`` out of each word; what is left names the state.

    Positions are those of a word of ``size`` letters; one that is a letter shorter has
    that letter less between them.
    """
    stop = stop - (F.col("size") - F.length("word"))
    after = F.substring("word", stop + 1, F.length("word"))
    return words.select("word", "n", "size", first.alias("first"), F.substring("word", F.lit(1), first).alias("before"),
                        F.substring("word", first + 1, stop - first).alias("part"), after.alias("after"))


def near_words(words: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """Near words of distinct ``words(word, n)``: ``word, near`` (their number), ``best_n, best``.

    Words without any are left out.  ``best`` is the near word of the largest ``n``, the
    first in code-point order among equals.  An initial state with more than
    ``state_words`` words is divided by the place of the edit, which leaves states of at
    most one word for each letter.
    """
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    halves = _cut(sized, F.lit(0), half).union(_cut(sized, half, F.col("size")))
    state = ["size", "first", "before", "after"]
    crowded = stored(halves.groupBy(*state).count().where(F.col("count") > state_words).drop("count"),
                     "crowded-states")
    if not crowded.isEmpty():
        place = F.explode(F.sequence("first", F.when(F.col("first") == 0, half).otherwise(F.col("size")) - 1))
        placed = halves.join(crowded, state).select("word", "n", "size", place.alias("place"))
        halves = halves.join(crowded, state, "left_anti").select(*halves.columns).union(
            _cut(placed, F.col("place"), F.col("place") + 1))
    tasks = max(1, words.count() * 4 // TASK_WORDS)
    dealt = halves.select("word", "n", "size", "part", F.xxhash64(*state).alias("state"),
                          F.substring("after", 1, 1).alias("follows"))
    partial = dealt.groupBy(F.pmod("state", F.lit(tasks))).applyInPandas(compose, _NEAR_SCHEMA)
    return partial.groupBy("word").agg(
        F.sum("near").alias("near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("best")).select(
        "word", "near", (-F.col("best.n")).alias("best_n"), "best.best")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms(word, form)`` to the end: ``word, root``.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Group rare spellings under the frequent word one edit away.

    Takes ``words(word, n, ...)``; a word may have many rows, whose ``n`` add up.  Words of
    fewer than ``min_length`` code points or ``min_count`` occurrences are left out, as is
    a null word.  Returns one row for each word: ``word``, ``form`` (its most frequent near
    word, if that has ``factor`` times its occurrences or more; ties to the first in
    code-point order), ``root`` (the last form that forms lead to; without a form the word
    itself), ``n``, ``n_near`` and ``form_n``.
    """
    counted = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= min_count), "words")
    has_form = F.col("best_n") >= factor * F.col("n")
    placed = stored(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(has_form, F.col("best")).alias("form"), "n",
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best_n")).alias("form_n")), "near-words")
    roots = last_forms(placed.where("form is not null"))
    return placed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
