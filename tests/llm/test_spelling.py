"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

from __future__ import annotations

import random

import pytest

from reelrank.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and a[same + 1:] == b[same + (len(a) == len(b)):]


def grouped(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-other, name) for name, other in counts.items() if one_edit(word, name))
        good = near and -near[0][0] >= 10 * n
        forms[word] = near[0][1] if good else None
        rows[word] = (n, len(near), -near[0][0] if good else None)
    found = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, *rows[word]))
    return found


def made_up_counts() -> dict[str, int]:
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 10))) for _ in range(500)}
    words |= {"a" * size for size in range(7, 14)} | {"ab" * size for size in range(4, 9)}
    words |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "ÿ×÷ÀÀÀÀ", "ÿ×÷ÀÀÀ×"}
    return {word: rng.choice([2, 3, 25, 30, 300, 4000]) for word in sorted(words)}


def test_variants_match_all_pairs(spark):
    counts = made_up_counts()
    rows = [(word, n - 1, "kept") for word, n in counts.items()] + [(word, 1, None) for word in counts]
    rows += [(None, 9, "x"), ("short", 50, "x"), ("oncealone", 1, "x")]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    expected = grouped(counts)
    assert {tuple(row) for row in spelling.group_variants(words).collect()} == expected
    assert len({row[2] for row in expected}) < len(expected)
    assert any(row[1] != row[2] for row in expected if row[1])
    assert spelling.group_variants(words.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [200_000, 3])
def test_crowded_states_are_divided(spark, limit):
    counts = {word: n for word, n in made_up_counts().items() if len(word) < 20}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {(row.word, row.near, row.best_n, row.best) for row in spelling.near_words(words, limit).collect()}
    expected = set()
    for word in counts:
        near = sorted((-n, name) for name, n in counts.items() if one_edit(word, name))
        if near:
            expected.add((word, len(near), -near[0][0], near[0][1]))
    assert found == expected


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Élan élan ÉLAN, don't\nx9Garden garden"), (2, None), (3, ""), (None, "garden")],
                                 "doc_id long, text string")
    found = {tuple(row) for row in spelling.document_words(docs, 2).collect()}
    assert found == {(1, "Élan", 2), (1, "élan", 1), (1, "don", 1), (1, "garden", 2), (None, "garden", 1)}
