"""SimHash groups against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelrank.llm import simhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def print_of(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [words[at:at + 4] for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def lowest_linked(prints: list[int], ids: list[int | None], radius: int) -> list[int | None]:
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            group = [group[a] if name == group[b] else name for name in group]
    return [min((ids[n] for n in range(len(ids)) if group[n] == name and ids[n] is not None), default=None)
            for name in group]


@pytest.mark.parametrize("radius", [2, 4, 6])
def test_some_mask_hides_every_small_difference(radius):
    rng = random.Random(radius)
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(5000):
        difference = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius)))
        assert any(mask & difference == 0 for mask in masks)


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Éa b\x0bc  d e", " ".join(rng.choices(words, k=30_000))]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(5, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("\n".join(base).title())
    rows = [(number, text, "kept", 1) for number, text in enumerate(texts)]
    rows += [rows[9], (None, texts[10], None, 2), (None, "nobody else has this text", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, bucket int").repartition(3)
    prints = [print_of(row[1]) for row in rows]
    expected = zip([row[0] for row in rows], prints, lowest_linked(prints, [row[0] for row in rows], 4))
    found = [(row.doc_id, row.fingerprint % 2 ** 64, row.component_id)
             for row in simhash.link_documents(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert len({row[2] for row in found}) < len(set(prints))
    assert simhash.link_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [1 << 15, 5])
def test_large_buckets_are_linked_too(spark, limit):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for start in list(prints)[:3]:
        for _ in range(40):
            start ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(start)
    prints = sorted(np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist())
    linked = simhash.link_prints(spark.createDataFrame([(value,) for value in prints], "fingerprint long"),
                                 bucket_prints=limit)
    found = {row.node: row.parent for row in linked.collect()}
    assert [found.get(value, value) for value in prints] == lowest_linked(
        [value % 2 ** 64 for value in prints], prints, 4)
    with pytest.raises(ValueError):
        simhash.link_prints(linked.select("node"), radius=3)
