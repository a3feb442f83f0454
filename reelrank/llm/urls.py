"""Judge URLs by rules and, where none fits, by a model of their characters.

The model is a logistic regression on hashed character n-grams of host and
path, trained from the labelled URLs in ``url_labels``.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.url_labels import labelled_urls

LABELLED_ROWS = 20_000
FEATURES = 1 << 15
NGRAM_SIZES = (2, 3, 4)


def host(url: Column) -> Column:
    """Lower-cased (A-Z) host after the first ``://``; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``rule`` and ``ruling`` of the longest rule that fits ``host`` and ``path``.

    ``rules`` maps ``host/path`` prefixes to verdicts; a rule holds for its host
    and all subdomains.  Both columns are null where none fits.
    """
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = (((F.col("host") == name) | F.endswith("host", F.lit(f".{name}")))
                & F.startswith("path", F.lit(slash + rest)))
        best = F.when(fits, F.lit(rule)).otherwise(best)
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruling = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruling)
    return pages.withColumn("rule", best).withColumn("ruling", ruling)


def ngrams(text: Column, size: int) -> Column:
    """All runs of ``size`` characters of a text that has at least as many."""
    return F.transform(F.sequence(F.lit(1), F.char_length(text) - size + 1),
                       lambda place: F.substring(text, place, F.lit(size)))


def with_features(pages: DataFrame) -> DataFrame:
    """Add hashed character n-grams; padding marks both ends and the host's end."""
    text = F.concat(F.lit("^^"), "host", F.lit("|"), "path", F.lit("$$"))
    grams = F.flatten(F.array(*[ngrams(text, size) for size in NGRAM_SIZES]))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES,
                     binary=True).transform(pages.withColumn("grams", grams)).drop("grams")


def judge(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``predicted`` (allow or block) from a model trained on ``labelled``.

    Takes ``pages(host, path, ...)`` and ``labelled(host, path, verdict)``, of
    which at most ``LABELLED_ROWS`` rows, chosen by hash, are used.  With fewer
    than two kinds of label every page gets the only one, or ``allow``.
    """
    sample = (labelled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(LABELLED_ROWS)
              .withColumn("label", (F.col("verdict") == "block").cast("double")))
    kinds = [row["verdict"] for row in sample.select("verdict").distinct().collect()]
    if len(kinds) < 2:
        return pages.withColumn("predicted", F.lit(kinds[0] if kinds else "allow"))
    model = LogisticRegression(maxIter=30, regParam=0.001).fit(
        with_features(sample).select("label", "features"))
    predicted = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(with_features(pages)).select(*pages.columns, predicted.alias("predicted"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdicts for ``pages(page_id, url, ...)``: the rules', or the model's where none fits.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  A null URL, or one
    without ``://``, has an empty host and path and is left to the model.
    """
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = with_rules(placed, rules)
    labelled = pages.sparkSession.createDataFrame(
        labelled_urls(), "host string, path string, verdict string")
    return judge(ruled, labelled).select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "predicted").alias("verdict"))
