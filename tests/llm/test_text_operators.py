"""Text operators against brute force, on rows made up for these tests."""

from __future__ import annotations

import collections
import os
import random
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from reelrank.llm import (components, decontamination, fingerprints, jaccard_join, line_dedup,
                          passages, quality, secrets, sharding, tokenizer, urls)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, dropped string, n_lines long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines, nulls, empty texts, repeated rows and one long text."""
    rng = random.Random(3)
    base = sentence(rng, 120)
    words = base.split(" ")
    texts = [base, base, " ".join(words[:60] + ["new"] + words[61:]), base.upper(), None, "", " \n\t",
             "x", "Über ÉTÉ x", sentence(rng, 5000), "a  b\n\n c \n"]
    texts += [f"Shared LINE \n{sentence(rng, 30)}\n  shared line" for _ in range(12)]
    texts += [sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    table = [(number, text, "en", "kept", 7) for number, text in enumerate(texts)]
    return table + [table[0], (None, "no id here", None, None, None), (3, "same id, other text", "en", "", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(values):
    return collections.Counter(map(tuple, values))


def test_shards_are_even_gapless_and_complete(docs, no_docs, rows):
    placed = sharding.assign_shards(docs, shards=4).collect()
    assert counted((row.doc_id, row.size) for row in placed) == counted(
        (row[0], len((row[1] or "").encode()) + 1) for row in rows)
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for row in placed:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    largest = max(row.size for row in placed)
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + largest
    assert sharding.assign_shards(no_docs).count() == 0


def test_repeated_lines_go_and_other_columns_stay(docs, no_docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    lines = [(row[1] or "").split("\n") for row in rows]
    held = collections.Counter(found for own in lines for found in {key(line) for line in own})
    expected = [(row[0], "\n".join(line for line in own if not key(line) or held[key(line)] < 10), row[3],
                 len(own)) for row, own in zip(rows, lines)]
    result = line_dedup.drop_repeated_lines(docs, min_documents=10).collect()
    assert counted((row.doc_id, row.text, row.dropped, row.n_lines) for row in result) == counted(expected)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    places = line_dedup.PerfectHash.build(keys).places(keys)
    assert sorted(places) == list(range(len(keys)))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_links_match_all_pairs(docs, rows, width, percent):
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate(LOWER))
        sets.append({tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))}
                    if words else set())
    links = [sum(100 * len(a & b) >= percent * len(a | b) for j, b in enumerate(sets) if i != j and a and b)
             for i, a in enumerate(sets)]
    result = jaccard_join.link_documents(docs, width, percent).collect()
    assert counted((row.doc_id, row.n_shingles, row.n_links) for row in result) == counted(
        (row[0], len(found), count) for row, found, count in zip(rows, sets, links))
    assert {row.component_id for row in result if row.doc_id in (0, 1, 2)} == {0}


def test_one_of_each_group_stays(docs, no_docs):
    kept = [row.doc_id for row in jaccard_join.drop_near_copies(docs).collect()]
    assert kept.count(0) == 1 and not {1, 2} & set(kept) and {4, 5, 6, 7} <= set(kept)
    assert jaccard_join.drop_near_copies(no_docs).count() == 0


@pytest.mark.parametrize("gather", [1_000_000, 0])
def test_components_of_chains_stars_and_pairs(spark, gather):
    edges = ([(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 130)] + [(-5, 900), (7, 7)])
    found = components.connected_components(
        spark.createDataFrame(edges, "node long, parent long").repartition(4), gather_edges=gather)
    expected = {n: 0 for n in range(1, 31)} | {n: 100 for n in range(101, 130)} | {900: -5}
    assert {row.node: row.parent for row in found.collect()} == expected


def test_many_edges_among_few_nodes_need_no_star_rounds(spark, monkeypatch):
    def star(edges):
        raise AssertionError("the edges fit one task once they are contracted")

    monkeypatch.setattr(components, "_large_star", star)
    edges = spark.range(0, 8000, 1, 40).selectExpr("id % 40 AS node", "(id + 1) % 40 AS parent")
    found = components.connected_components(edges, gather_edges=100).collect()
    assert {row.node: row.parent for row in found} == {n: 0 for n in range(1, 40)}


def test_benchmark_runs_match_a_search(spark, docs, no_docs, rows):
    words = rows[0][1].split(" ")
    items = [("a", " ".join(words[20:45])), ("b", "X!"), ("c", None), ("d", "..."), (None, "no id here"),
             ("e", " ".join(words[20:45]) + " more words")]
    table = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for row in rows:
        own = pattern.findall((row[1] or "").translate(LOWER))
        hit, found = set(), set()
        for name, text in items:
            item = pattern.findall((text or "").translate(LOWER))
            for at in range(max(1, len(item) - 9) if item else 0):
                run = item[at:at + 10]
                for start in range(len(own) - len(run) + 1):
                    if own[start:start + len(run)] == run:
                        hit |= set(range(start, start + len(run)))
                        found |= {name} - {None}
        expected.append((row[0], len(own), len(hit), tuple(sorted(found))))
    result = decontamination.benchmark_hits(docs, table).collect()
    assert counted((row.doc_id, row.n_words, row.n_hit, tuple(row.hit_items)) for row in result) == counted(expected)
    assert decontamination.benchmark_hits(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(no_docs, table).count() == 0


def test_passages_link_copies_near_copies_and_shared_parts(spark, no_docs):
    rng = random.Random(5)
    shared = sentence(rng, 70)
    edited = shared.split(" ")
    edited[35] = "changed"
    texts = [f"{sentence(rng, 90)} {shared} {sentence(rng, 20)}", f"{shared} {sentence(rng, 200)}",
             f"{sentence(rng, 40)} {' '.join(edited)}", sentence(rng, 300), None, "", shared[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = passages.find_passages(docs).collect()
    assert {row.doc_id for row in found} == {0, 1, 2}
    assert any(row.start_word <= 95 and row.stop_word >= 155 for row in found if row.doc_id == 0)
    assert passages.find_passages(no_docs).count() == 0


def test_passages_are_found_among_common_phrases(spark):
    # All texts are made up: mostly phrases from a small stock, so that many texts share short runs.
    rng = random.Random(11)
    stock = [sentence(rng, 9) for _ in range(60)]

    def prose(words):
        text = []
        while len(text) < words:
            text += rng.choice(stock).split(" ") if rng.random() < 0.5 else sentence(rng, 5).split(" ")
        return " ".join(text[:words])

    texts = [prose(120) for _ in range(600)]
    for n in range(0, 400, 2):
        passage = prose(52)
        texts[n], texts[n + 1] = f"{prose(40)} {passage} {prose(40)}", f"{prose(60)} {passage} {prose(20)}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {row.doc_id for row in passages.find_passages(docs).collect()}
    assert set(range(400)) <= found


def test_no_passage_at_the_limit_is_left_out(spark):
    # All texts are made up: 500 passages of fifty words, each in three texts with another word changed.
    rng = random.Random(21)
    texts = []
    for _ in range(500):
        passage = sentence(rng, 50).split(" ")
        for place in (None, rng.randrange(50), rng.randrange(50)):
            edited = [f"edit{place}" if n == place else word for n, word in enumerate(passage)]
            texts.append(" ".join([sentence(rng, 30), *edited, sentence(rng, 10)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = passages.find_passages(docs).collect()
    assert {row.doc_id for row in found if row.start_word <= 30 and row.stop_word >= 80} == set(range(1500))
    assert all(row.component_id == row.doc_id - row.doc_id % 3 for row in found)


def test_words_of_compared_texts_are_stored_in_few_bytes(spark):
    text = " ".join(f"word{number % 37}" for number in range(300))
    docs = spark.createDataFrame([(1, text)], "text_key long, text string")
    held = passages.worded_texts(docs, docs.select(F.col("text_key").alias("key"))).first()["words"]
    assert len(held) == 300 * passages.WORD_BYTES < 300 * 8
    shingles = passages.part_shingles(bytes(held))
    assert len(shingles) == 296 and len(set(shingles.tolist())) == 37
    assert (shingles[37:] == shingles[:-37]).all()


def test_passages_connect_all_texts_that_share_one(spark):
    # Made-up texts: the first two share one passage, the next two another, and all four a third one.
    rng = random.Random(22)
    pairs, common = [sentence(rng, 60), sentence(rng, 60)], sentence(rng, 55)
    texts = [f"{pairs[n // 2]} {sentence(rng, 20)} {common} {sentence(rng, n + 1)}" for n in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = passages.find_passages(docs).collect()
    assert {(row.doc_id, row.component_id) for row in found} == {(n, 0) for n in range(4)}


def test_tokens_round_trip_and_equal_the_library(docs, no_docs, rows):
    library = pytest.importorskip("tokenizers")
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition, expected = path.read_text(), library.Tokenizer.from_file(str(path))
    encoded = tokenizer.encode(docs, definition)
    result = encoded.select("text", "tokens", tokenizer.decode(encoded["tokens"], definition).alias("back"))
    for row in result.collect():
        assert row.tokens == expected.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    rng = random.Random(2)
    parts = [*"  \n\t\x1c\x85　aest09½.,!é日🙂", "'s", " the", "<|endoftext|>", "ing"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts.append("".join(rng.choice("etaoinshr") for _ in range(200_000)))
    for text, packed in zip(texts, tokenizer.vocabulary(definition).encode(texts)):
        assert np.frombuffer(packed, np.int32).tolist() == expected.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode(no_docs, definition).count() == 0


def test_secrets_by_pattern_and_by_character_model(spark, no_docs):
    # Credentials below are made up for this test.
    rng = random.Random(4)
    made_up = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32)) for _ in range(200)]
    texts = [f"éé {name} password={value}" for name, value in
             zip(("customerAddressBook", "orderHistoryService") * 100, made_up)]
    texts += [f"key {made_up[0][::-1]} end", "AKIA" + "Z9" * 10, "f" * 24, "token: abc", None, ""]
    found = {row.doc_id: [(span.start, span.rank, span.stop) for span in row.spans] for row in
             secrets.detect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0] == [(23, 0, 64)]
    assert found[200] == [(4, 3, 36)]
    assert found[201] == [(0, 1, 24)] and found[202] == [(0, 2, 24)]
    assert found[203] == found[204] == found[205] == []
    assert secrets.detect(no_docs).count() == 0


def test_url_model_learns_from_labelled_urls(spark):
    rng = random.Random(6)
    pages = [(n, f"http://{rng.choice(['casino-win', 'cheap-pills'])}{n}.biz/{'promo' if n % 3 else 'x'}" if n % 2
              else f"https://library{n}.edu/article/{n}") for n in range(200)]
    pages += [(900, None), (901, "no scheme"), (902, "HTTP://Sub.Site.NET/a?b#c"), (903, "ftp://site.net")]
    placed = spark.createDataFrame(pages, "page_id long, url string").select(
        "page_id", urls.host(urls.F.col("url")).alias("host"), urls.path(urls.F.col("url")).alias("path"))
    ruled = {row.page_id: row for row in urls.with_rules(placed, {"net/": "block", "site.net/a": "allow"}).collect()}
    assert (ruled[902].host, ruled[902].path, ruled[902].rule, ruled[902].ruling) == (
        "sub.site.net", "/a", "site.net/a", "allow")
    assert ruled[903].rule is None and (ruled[900].host, ruled[901].path) == ("", "")
    labelled = placed.where("page_id < 100").withColumn(
        "verdict", urls.F.when(urls.F.col("page_id") % 2 == 1, "block").otherwise("allow"))
    judged = urls.judge(placed.where("page_id between 100 and 199"), labelled).collect()
    assert np.mean([(row.predicted == "block") == (row.page_id % 2 == 1) for row in judged]) > 0.95
    assert {row.predicted for row in urls.judge(placed, labelled.limit(0)).collect()} == {"allow"}


def test_urls_without_a_rule_are_judged_by_their_words(spark):
    # Hosts are made up for this test; none is among the labelled ones.
    unwanted = ["royal-casino-777", "pokerstars-bonus", "buy-viagra-now", "pills4less", "livesexcams",
                "megaslots", "sports-betting-tips", "payday-loans-fast", "xxx-adult-videos", "roulette-royale"]
    ordinary = ["townlibrary", "history-of-art", "weatherwatch", "schoolgarden", "museum-friends", "ththed",
                "mountain-travel", "python-notes", "river-recipes", "chess-stories"]
    names = [(host, kind) for kind, hosts in (("block", unwanted), ("allow", ordinary)) for host in hosts]
    labelled = {host for host, _, _ in urls.labelled_urls()}
    pages, expected = [], []
    for name, kind in names:
        for end in ("com/en/12", "org/de/7.html", "example.com/fr/3/", "example.org/es/9"):
            assert f"{name}.{end.split('/')[0]}" not in labelled
            pages.append((len(pages), f"https://{name}.{end}"))
            expected.append(kind)
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                             {"net/": "block", "shop.net/en/": "allow"}).collect()
    assert all(row.rule is None for row in judged)
    right = {kind: np.mean([row.verdict == kind for row in judged if expected[row.page_id] == kind])
             for kind in ("block", "allow")}
    assert min(right.values()) >= 0.9, right


def test_quality_rejects_noise_and_keeps_held_out_prose(spark, no_docs):
    rng = random.Random(8)
    good = [" ".join(rng.choice("the old river runs slowly past green fields and quiet houses".split())
                     for _ in range(60)) for _ in range(200)]
    noise = ["".join(rng.choice("#$%&@{}|~^") for _ in range(200)) for _ in range(20)]
    docs = spark.createDataFrame([(n, text, "en") for n, text in enumerate([*good, *noise, None, "", "the river", "#%@~ ^&|{}"])],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, 1) for n in range(120)], "doc_id long, quality int")
    judged = quality.judge(docs, labels).collect()
    kept = {row.doc_id: row.keep for row in judged}
    assert judged[0].max_perplexity <= max(row.perplexity for row in judged if row.doc_id < 120)
    assert not any(kept[n] for n in range(200, 220)) and all(kept[n] for n in (220, 221, 222))
    assert not kept[223] and not any(row.own_limit for row in judged)
    assert all(row.own_limit for row in quality.judge(docs, labels, min_held_out=5).collect())
    assert np.mean([kept[n] for n in range(120, 200)]) > 0.95
    assert all(row.keep for row in quality.judge(docs, labels.limit(0)).collect())
    assert quality.judge(no_docs, labels).count() == 0


def test_byte_model_chances_add_up_to_one(spark):
    texts = spark.createDataFrame([("abracadabra abracadabra",), ("banana bandana",)], "text string")
    table = quality.train(texts).toPandas()
    model = {order: quality.Lookup(part["gram"].to_numpy(np.uint64), part["value"].to_numpy())
             for order in range(1 - quality.ORDER, quality.ORDER + 1)
             for part in [table[table["order"] == order]]}
    context = int.from_bytes(b"abra", "big") << 8
    chances = quality.log_chances(np.arange(256, dtype=np.uint64) + np.uint64(context), model)
    assert abs(np.exp(chances).sum() - 1) < 1e-3


def test_fingerprints_estimate_containment_and_merge(spark):
    rng = random.Random(9)
    long, short = sentence(rng, 4000), sentence(rng, 600)
    table = spark.createDataFrame([(f"{long} {short}", short), (long, short), ("x", "x"), (None, ""), (long, "")],
                                  "a string, b string")
    prints = table.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    near = [row[0] for row in prints.select(fingerprints.likeness("a", "b")).collect()]
    assert near[0] > 0.9 and near[1] < 0.1 and near[2:] == [1.0, 1.0, 0.0]
    rows = prints.collect()
    joined = fingerprints.merge(fingerprints.unpack(rows[1].a), fingerprints.unpack(rows[1].b))
    assert fingerprints.containment(joined, fingerprints.unpack(rows[0].a)) > 0.97


def test_joined_tokens_keep_nulls_and_replace_broken_text():
    tokens = pa.array([b"caf", b"\xc3", b"\xa9", None, b" x"], pa.large_binary())
    ids = pa.array([[4], [0, 1, 2, 4], None, [], [1, 0], [3, 0]], pa.list_(pa.int32()))
    assert tokenizer.join_tokens(ids, tokens).to_pylist() == [" x", "café x", None, "", "�caf", "caf"]
    assert tokenizer.join_tokens(ids.slice(1, 3), tokens).to_pylist() == ["café x", None, ""]
    assert tokenizer.join_tokens(ids.slice(0, 0), tokens).to_pylist() == []


def test_large_clusters_are_divided_without_losing_links(spark, monkeypatch):
    # Texts are made up: families of near copies that all share a few phrases.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 5)
    monkeypatch.setattr(jaccard_join, "BLOCK_SKETCHES", 40)
    rng = random.Random(21)
    stock = [sentence(rng, 6) for _ in range(3)]
    texts = []
    for _ in range(40):
        words = " ".join(part for _ in range(rng.randint(1, 12)) for part in
                         (rng.choice(stock), sentence(rng, rng.randint(1, 12)))).split(" ")
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = [{tuple(words[at:at + 3]) for at in range(max(1, len(words) - 2))} for words in map(str.split, texts)]
    links = {n: sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for n, a in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {row.doc_id: row.n_links for row in jaccard_join.link_documents(docs, 3, 80).collect()} == links


def test_short_sets_with_empty_parts_share_a_signature():
    rng = np.random.default_rng(3)
    bands = jaccard_join.size_bands(80)
    for _ in range(3000):
        own = rng.integers(0, 1 << 54, rng.integers(5, 18)).astype(np.uint64)
        other = own[rng.integers(0, 2):]
        if rng.integers(0, 2):
            other = np.append(other, rng.integers(0, 1 << 50, 1).astype(np.uint64))
        if 100 * len(np.intersect1d(own, other)) < 80 * len(np.union1d(own, other)):
            continue
        found, owner = jaccard_join.signatures(np.concatenate((own, other)),
                                               np.array([0, len(own), len(own) + len(other)]), 80, bands)
        assert np.intersect1d(found[owner == 0], found[owner == 1]).size
