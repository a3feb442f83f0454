"""The text operators applied to a folder of tables.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document or page unless it says otherwise.  Digests stand for long
values: ``*_sha256`` is the lower-case hex digest of the UTF-8 string described.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (alignment, decontamination, jaccard_join, line_dedup, passages, quality, secrets,
                          sharding, simhash, tokenizer, urls)
from reelrank.llm.storage import read_documents, stored

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}


def _digest(value: Column) -> Column:
    return F.sha2(F.encode(value, "UTF-8"), 256)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents, with each row's slot."""
    placed = sharding.assign_shards(read_documents(spark, data_dir), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in ten documents or more are dropped everywhere; digests of what stays."""
    kept = line_dedup.drop_repeated_lines(read_documents(spark, data_dir), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of documents that lie in runs of ten words shared with a benchmark item."""
    hits = decontamination.benchmark_hits(
        read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                       _digest(F.array_join("hit_items", ",")).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by three-word shingle sets with a Jaccard similarity of 0.9 or more."""
    linked = jaccard_join.link_documents(read_documents(spark, data_dir), width=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans with random strings."""
    found = secrets.detect(read_documents(spark, data_dir))

    kinds = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", F.get(kinds, span["rank"]), span["start"], span["stop"])), ",")

    counts = [F.size(F.array_compact(F.transform(
        "spans", lambda span: F.when(F.get(kinds, span["rank"]) == kind, 1))))
        .cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts[:3],
                        _digest(listed(F.filter("spans", lambda span: span["rank"] < 3)))
                        .alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[3])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by the site rules, or by a model where none fits."""
    return urls.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests.

    The vocabulary is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoded = tokenizer.encode(read_documents(spark, data_dir).select("doc_id", "text"), definition)
    encoded = stored(encoded.drop("text"), "tokens")
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("tokens").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(tokenizer.decode(F.col("tokens"), definition)).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that recur in other documents, exactly or nearly."""
    return passages.find_passages(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under trusted text, its language's limit and the verdict."""
    return quality.judge(read_documents(spark, data_dir),
                         spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints over four-word shingles, and groups of documents within four bits."""
    linked = simhash.link_documents(read_documents(spark, data_dir), width=4, radius=4)
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR`` names.
    """
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned = alignment.align(read_documents(spark, data_dir), (folder / "byte_bpe_50k.json").read_text(),
                              (folder / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("n_a") > 0, _digest(F.col("groups"))).otherwise("")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
                                    digest.alias("groups_sha256"), "pairs"), "aligned")
    return alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                                                 "count_sum", "groups_sha256")
