"""Encode and decode whole texts with a byte-level BPE vocabulary.

A task collects the distinct words of its texts and walks their trie depth
first (in sorted order, where neighbours share their path).  Every trie node
keeps only the last token of its prefix's encoding: the encoding of a longer
prefix ends in the one vocabulary token that may follow the encoding of what is
left before it.  Shared prefixes are thus computed once.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: White space as the vocabulary's own splitter sees it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + BLANK + r"\p{L}\p{N}]+"
                      r"|[" + BLANK + r"]+(?![^" + BLANK + r"])|[" + BLANK + r"]+")
#: A space inside a run of white space: such texts cannot be cut at every space.
BLANK_RUN = re.compile(r"\s (?:\s|$)")
SLICE_CHARS = 1 << 20
KNOWN_PIECES = 200_000


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return ({chr(byte): byte for byte in printable}
            | {chr(256 + place): byte for place, byte in enumerate(hidden)})


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        as_byte = byte_characters()
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.special = special
        self.special_split = (regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
                              if special else None)
        self.ids = {bytes(as_byte[char] for char in token): number
                    for token, number in parsed["model"]["vocab"].items() if token not in special}
        self.tokens = {number: token for token, number in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.tokens |= {number: text.encode() for text, number in special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right = (bytes(as_byte[char] for char in part) for part in (left, right))
            pair, joined = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.merges[pair] = joined
            self.parts.setdefault(joined, pair)
            self.rank.setdefault(joined, rank)
        self.by_id = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.large_binary())
        self.packed = {number: np.int32(number).tobytes() for number in self.tokens}
        self.follows: dict[int, dict[int, bool]] = defaultdict(dict)
        self.known: dict[str, bytes] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging would leave two tokens as they are side by side."""
        self.follows[left][right] = answer = self._may_follow(left, right)
        return answer

    def _may_follow(self, left: int, right: int) -> bool:
        """Take both apart, the later merge first, and look for an earlier one across."""
        never = len(self.rank) + 1
        undone = never
        while True:
            joined = self.merges.get((left, right))
            if joined is not None and self.rank[joined] < undone:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                undone, left = left_rank, self.parts[left][1]
            else:
                undone, right = right_rank + 1, self.parts[right][0]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of distinct words, each trie node of their prefixes visited once."""
        token_of, tokens, follows, packed = self.ids.get, self.tokens, self.follows, self.packed
        encoded = {}
        longest = self.longest
        path, after = [-1], [{}]
        previous = b""
        for text in sorted(words):
            word = text.encode()
            size = len(word)
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:], after[shared + 1:]
            for end in range(shared + 1, size + 1):
                token = token_of(word[:end]) if end <= longest else None
                if token is None:
                    for start in range(end - 1, 0, -1):
                        token = token_of(word[start:end])
                        if token is not None:
                            fits = after[start].get(token)
                            if fits or fits is None and self.may_follow(path[start], token):
                                break
                path.append(token)
                after.append(follows[token])
            backwards, end = [], size
            while end:
                token = path[end]
                backwards.append(packed[token])
                end -= len(tokens[token])
            encoded[text] = b"".join(reversed(backwards))
            previous = word
        return encoded

    def pieces(self, text: str) -> list[str]:
        """Cut a text where its encoding can be cut: at most single spaces, else every word."""
        if self.special_split and any(name in text for name in self.special):
            return [piece for part in self.special_split.split(text) if part
                    for piece in ([part] if part in self.special else SPLIT.findall(part))]
        if BLANK_RUN.search(text):
            return SPLIT.findall(text)
        first, *rest = text.split(" ")
        return ([first] if first else []) + [" " + piece for piece in rest]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed 32-bit ids of pieces, and of the words they hold."""
        plain, split = set(), {}
        for piece in pieces - self.special.keys():
            if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                plain.add(piece)
            elif piece[-1] in ",." and piece[1:-1].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                split[piece] = [piece[:-1], piece[-1]]
            else:
                split[piece] = SPLIT.findall(piece)
        parts = {part for parts in split.values() for part in parts}
        encoded = self.encode_words(plain | parts - self.known.keys())
        encoded |= {part: self.known[part] for part in parts & self.known.keys()}
        encoded |= {piece: b"".join(map(encoded.__getitem__, parts)) for piece, parts in split.items()}
        return encoded | {name: self.packed[self.special[name]] for name in pieces & self.special.keys()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts.

        Pieces stay known for later texts; when there are too many, those that
        the texts at hand do not use are forgotten.
        """
        cut = [self.pieces(text) for text in texts]
        used = set().union(*cut)
        new = used - self.known.keys()
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known = {piece: self.known[piece] for piece in used - new}
        self.known.update(self.encode_pieces(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@cache
def vocabulary(definition: str) -> Vocabulary:
    """The parsed vocabulary, kept by a worker for its later tasks."""
    return Vocabulary(definition)


def _slices(column: pa.Array) -> Iterator[list[str]]:
    """The column's texts, null as empty, in lists of bounded size."""
    part: list[str] = []
    size = 0
    for text in column:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``tokens``, the ids of each whole text, to ``docs(text, ...)``.

    ``definition`` is the JSON of a byte-level BPE vocabulary.  All columns stay;
    one named ``tokens`` is replaced.  A null or empty text has no tokens.  Special
    tokens written out in a text get their own ids.
    """
    docs = docs.drop("tokens")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in _slices(batch.column("text")):
                packed = vocabulary(definition).encode(texts)
                ends = np.cumsum([0, *map(len, packed)]) // 4
                tokens = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, tokens], [*names, "tokens"])
                first += len(texts)

    schema = StructType([*docs.schema.fields, StructField("tokens", ArrayType(IntegerType()))])
    return docs.mapInArrow(run, schema)


def join_tokens(column: pa.ListArray, tokens: pa.LargeBinaryArray) -> pa.Array:
    """The text of each list of ids: the looked-up tokens already lie end to end in memory."""
    joined = tokens.take(column.flatten())
    ends = np.cumsum(np.concatenate(([0], pc.list_value_length(column).fill_null(0).to_numpy())))
    places = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:][ends]
    whole = pa.Array.from_buffers(pa.large_binary(), len(column),
                                  [None, pa.py_buffer(places), joined.buffers()[2]])
    try:
        texts = whole.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array((value.as_py().decode("utf-8", "replace") for value in whole), pa.string())
    return pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.string()))


def decode(tokens: Column, definition: str) -> Column:
    """The text that token ids stand for; broken UTF-8 becomes replacement characters.

    Null stays null.  An id between others that the vocabulary leaves out stands for nothing.
    """
    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return join_tokens(column, vocabulary(definition).by_id)

    return text(tokens)
