"""Parsing uploaded text lines of the catalogue, rating and tag files.

Every parser returns a typed table of accepted lines and never raises on
bad input; ``rejected_lines`` gives the complement for quarantine.  The
checks are regular expressions plus ``try_cast`` inside the JVM, so a bad
line costs the same as a good one and a whole upload is one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import trim_spaces
from reelrank.schemas import MOVIE_TEXT_FIELDS

# Integer and decimal number literals, written without spaces.
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(value: str, separator: str) -> Column:
    return F.split(F.col(value), separator, -1)


def _is_long(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER) & text.try_cast("long").isNotNull(), F.lit(False))


def _is_double(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL) & text.try_cast("double").isNotNull(), F.lit(False))


def movie_line_ok(value: str = "value") -> Column:
    """A catalogue line has at least 10 caret-separated fields and an integer first field."""
    parts = _fields(value, r"\^")
    return F.coalesce((F.size(parts) >= 10) & _is_long(trim_spaces(F.get(parts, 0))),
                      F.lit(False))


def rating_line_ok(value: str = "value") -> Column:
    """A rating line has at least 4 comma fields: integer, integer, decimal, integer."""
    parts = _fields(value, ",")
    return F.coalesce((F.size(parts) >= 4) & _is_long(F.get(parts, 0)) & _is_long(F.get(parts, 1))
                      & _is_double(F.get(parts, 2)) & _is_long(F.get(parts, 3)), F.lit(False))


def tag_line_ok(value: str = "value") -> Column:
    """A tag line has at least 4 comma fields with integers first, second and fourth."""
    parts = _fields(value, ",")
    return F.coalesce((F.size(parts) >= 4) & _is_long(F.get(parts, 0)) & _is_long(F.get(parts, 1))
                      & _is_long(F.get(parts, 3)), F.lit(False))


def parse_movie_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted catalogue lines as ``line_id, item_id`` and nine trimmed text fields."""
    parts = _fields(value, r"\^")
    text = [trim_spaces(F.get(parts, i + 1)).alias(name)
            for i, name in enumerate(MOVIE_TEXT_FIELDS)]
    return (lines.filter(movie_line_ok(value))
            .select("line_id", trim_spaces(F.get(parts, 0)).cast("long").alias("item_id"), *text))


def parse_rating_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted rating lines as ``line_id, user_id, item_id, score, ts``."""
    parts = _fields(value, ",")
    return (lines.filter(rating_line_ok(value))
            .select("line_id", F.get(parts, 0).cast("long").alias("user_id"),
                    F.get(parts, 1).cast("long").alias("item_id"),
                    F.get(parts, 2).cast("double").alias("score"),
                    F.get(parts, 3).cast("long").alias("ts")))


def parse_tag_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted tag lines as ``line_id, user_id, item_id, tag, ts``; the tag is trimmed."""
    parts = _fields(value, ",")
    return (lines.filter(tag_line_ok(value))
            .select("line_id", F.get(parts, 0).cast("long").alias("user_id"),
                    F.get(parts, 1).cast("long").alias("item_id"),
                    trim_spaces(F.get(parts, 2)).alias("tag"),
                    F.get(parts, 3).cast("long").alias("ts")))


LINE_CHECKS = {"movies": movie_line_ok, "ratings": rating_line_ok, "tags": tag_line_ok}


def line_status(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each line with ``accepted``: whether its source's parser takes it."""
    ok = F.lit(False)
    for source, check in LINE_CHECKS.items():
        ok = F.when(F.col("source") == source, check(value)).otherwise(ok)
    return lines.withColumn("accepted", F.coalesce(ok, F.lit(False)))


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines no parser accepts, as ``line_id, source, value`` for quarantine."""
    return (line_status(lines, value).filter(~F.col("accepted"))
            .select("line_id", "source", value))


def upload_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted and rejected line counts per source present; repeats count each time."""
    return (line_status(lines, value).groupBy("source")
            .agg(F.count_if(F.col("accepted")).alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected")))


def _read_lines(spark, path: str) -> DataFrame:
    """Text lines of one or more files, numbered in file order within each file split."""
    return (spark.read.text(path)
            .withColumn("line_id", F.monotonically_increasing_id())
            .withColumn("source", F.lit(None).cast("string")))


def _load(spark, path: str, check, parser, on_error: str) -> DataFrame:
    lines = _read_lines(spark, path)
    if on_error == "fail":
        bad = lines.filter(~check("value")).limit(1).collect()
        if bad:
            raise ValueError(f"malformed line in {path}: {bad[0]['value']!r}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return parser(lines).drop("line_id")


def load_items(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Read a caret-separated catalogue file (no header, no quoting) into typed movies."""
    return _load(spark, path, movie_line_ok, parse_movie_lines, on_error)


def load_ratings(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Read a comma-separated ratings file ``user,item,score,ts`` into typed ratings."""
    return _load(spark, path, rating_line_ok, parse_rating_lines, on_error)


def load_tags(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Read a comma-separated tags file ``user,item,tag,ts`` into typed tags (tag trimmed)."""
    return _load(spark, path, tag_line_ok, parse_tag_lines, on_error)
