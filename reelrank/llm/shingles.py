"""Word and shingle hashes of whole texts, computed for many texts at a time.

The functions work on the value buffer of an Arrow string column, so no Python
string is made.  Words are runs of bytes other than ASCII white space, with A-Z
lower-cased.  Texts are taken in slices of bounded size (one long text may
exceed it), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_TEXTS = 1 << 10
#: Distinct shingles are told apart by this many bits.
SHINGLE_BITS = 54
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def _power_table(base: np.uint64, name: str, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``size`` of them."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES * 2), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= SLICE_BYTES * 2:
            _powers[name] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, text offsets)`` for slices of the column.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        yield (first, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and where each text's words begin."""
    letter = np.zeros(len(data) + 2, dtype=bool)
    letter[1:-1] = ~_SPACE[data]
    starts = letter[1:] & ~letter[:-1]
    ends = letter[:-1] & ~letter[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    joined = inner[letter[inner] & letter[inner + 1]]
    starts[joined] = True
    ends[joined] = True
    starts = np.flatnonzero(starts)
    ends = np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal lower-cased words anywhere."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * _power_table(_BASE, "up", len(data)), out=sums[1:])
    inverse = _power_table(_BASE_INVERSE, "down", len(data) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words that lies within one text.

    ``bounds`` says where each text's words begin (with the end appended).  A
    text with fewer words, but not none, has its whole sequence as one shingle.
    Returns the hashes in text order and the bounds of each text's shingles.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    shingle_bounds = np.concatenate(([0], np.cumsum(sizes)))
    first_word = (np.arange(shingle_bounds[-1])
                  + np.repeat(bounds[:-1] - shingle_bounds[:-1], sizes))
    used = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    total = np.zeros(len(first_word), dtype=np.uint64)
    for step in range(width):
        term = padded[first_word + step]
        if (used <= step).any():
            term = np.where(used > step, term, np.uint64(0))
        total = total * _BASE + term
    return mix(total), shingle_bounds


def text_shingles(data: np.ndarray, offsets: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice of texts, repeats kept, with each text's bounds."""
    starts, ends, bounds = word_spans(data, offsets)
    return shingle_hashes(word_hashes(data, starts, ends), bounds, width)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray,
                      width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted numbers below ``2**SHINGLE_BITS``.

    Returns them in text order with the bounds of each text's shingles.
    """
    hashes, bounds = text_shingles(data, offsets, width)
    bits = np.uint64(SHINGLE_BITS)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(bounds))
    keyed = np.sort((text << bits) | (hashes >> np.uint64(64 - SHINGLE_BITS)))
    keep = np.ones(len(keyed), dtype=bool)
    keep[1:] = keyed[1:] != keyed[:-1]
    keyed = keyed[keep]
    starts = np.arange(len(offsets) - 1, dtype=np.uint64) << bits
    return (keyed & np.uint64((1 << SHINGLE_BITS) - 1),
            np.append(np.searchsorted(keyed, starts), len(keyed)))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id for each text's set of shingles, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes))))
    return mix(np.diff(sums[bounds]) + np.diff(bounds).astype(np.uint64) * _BASE)
