"""Aligned tokens against the tokenizers' own output, on texts made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import alignment
from reelrank.llm.tokenizer import byte_characters

FOLDER = Path(os.environ["TOKENIZER_DIR"])
DEFINITION, MODEL = (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def expected():
    first = Tokenizer.from_str(DEFINITION)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    as_byte = byte_characters()

    def spans(pieces):
        ends, end = [], 0
        for piece in pieces:
            ends.append((end, end + len(piece)))
            end += len(piece)
        return ends

    def groups(text):
        if not text:
            return "", Counter()
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        spelt_a = [bytes(as_byte[char] for char in token) for token in a.tokens]
        spelt_b = [bytes([int(second.id_to_piece(n)[1:-1], 16)]) if second.is_byte(n)
                   else second.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            return "", Counter()
        a, b = list(zip(a.ids, spans(spelt_a))), list(zip(b, spans(spelt_b)))
        links = Counter((x, y) for x, (s, e) in a for y, (t, f) in b if s < f and t < e)
        written, shared = [], sorted({e for _, (_, e) in a} & {e for _, (_, e) in b})
        for low, high in zip([0, *shared], shared):
            written.append("|".join(",".join(str(n) for n, (s, e) in side if low <= s and e <= high) for side in (a, b)))
        return ";".join(written), links

    return groups


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    parts = [*"  \n\t\x85　aest09½.,!é日🙂", "'s", " the", "<|endoftext|>", "ing", "<s>", " word", " naïve", "\r\n", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return [None, "", " ", "a", "under▁score", " lead", "x" * 700, " " * 700, *texts]


def test_fragments_compose_in_any_order(expected):
    aligner = alignment.aligner(DEFINITION, MODEL)
    rng = random.Random(3)
    for text in filter(None, made_up_texts()):
        whole = aligner.close(aligner.fragment(text))
        assert whole["groups"] == expected(text)[0]
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text), 4)))
        parts = [aligner.fragment(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [aligner.compose(*parts[at:at + 2])]
        assert aligner.close(parts[0]) == whole


@pytest.mark.parametrize("range_chars", [alignment.RANGE_CHARS, 9])
def test_alignment_matches_the_tokenizers(spark, expected, range_chars):
    texts = made_up_texts()[:120]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string").repartition(3)
    aligned = alignment.align(docs, DEFINITION, MODEL, range_chars)
    found = Counter((row.doc_id, row.groups, frozenset((pair.a, pair.b, pair.times) for pair in row.pairs))
                    for row in aligned.collect())
    wanted = Counter((number, expected(text)[0], frozenset((*pair, n) for pair, n in expected(text)[1].items()))
                     for number, text in rows)
    assert found == wanted
    assert alignment.align(docs.limit(0), DEFINITION, MODEL).count() == 0


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 20, 0])
def test_links_are_judged_by_all_texts(spark, expected, common):
    texts = [text for text in made_up_texts()[:100] if text]
    links = [expected(text)[1] for text in texts]
    documents = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), count in documents.items():
        best[a] = max(best.get(a, 0), count)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = alignment.align(docs, DEFINITION, MODEL).withColumn("row", F.col("doc_id"))
    scored = alignment.score_links(aligned, common).collect()
    assert {row.doc_id: (row.n_links, row.n_best, row.count_sum) for row in scored} == {
        number: (sum(found.values()), sum(n for pair, n in found.items() if documents[pair] == best[pair[0]]),
                 sum(n * documents[pair] for pair, n in found.items())) for number, found in enumerate(links)}
