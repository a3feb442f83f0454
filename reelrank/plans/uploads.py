"""Loading uploaded text files: parse, type, quarantine and count."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import scratch_location
from reelrank.sources import text_lines
from reelrank.sources.tables import load, read_table, write_table


def _lines(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    lines = load(spark, data_dir, "raw_lines", ["line_id", "source", "value"])
    return lines if source is None else lines.filter(F.col("source") == source)


def _parse_and_quarantine(spark, data_dir, source, parser, out_dir):
    lines = _lines(spark, data_dir, source)
    out_dir = out_dir or scratch_location(spark, f"upload-{source}")
    write_table(text_lines.rejected_lines(lines), os.path.join(out_dir, "rejected"),
                cluster_by=["line_id"])
    location = write_table(parser(lines), os.path.join(out_dir, source), cluster_by=["line_id"])
    return read_table(spark, location)


def parse_movie_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed catalogue rows from uploaded caret-separated lines; bad lines are quarantined."""
    return _parse_and_quarantine(spark, data_dir, "movies", text_lines.parse_movie_lines, out_dir)


def parse_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rating rows from uploaded comma-separated lines; bad lines are quarantined."""
    return _parse_and_quarantine(spark, data_dir, "ratings", text_lines.parse_rating_lines, out_dir)


def parse_tag_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tag rows from uploaded comma-separated lines; bad lines are quarantined."""
    return _parse_and_quarantine(spark, data_dir, "tags", text_lines.parse_tag_lines, out_dir)


def load_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all uploaded lines into three typed tables plus quarantine; count per source."""
    out_dir = out_dir or scratch_location(spark, "uploads")
    lines = _lines(spark, data_dir)
    for source, parser in (("movies", text_lines.parse_movie_lines),
                           ("ratings", text_lines.parse_rating_lines),
                           ("tags", text_lines.parse_tag_lines)):
        write_table(parser(lines.filter(F.col("source") == source)),
                    os.path.join(out_dir, source), cluster_by=["line_id"])
    write_table(text_lines.rejected_lines(lines), os.path.join(out_dir, "rejected"),
                cluster_by=["line_id"])
    counts = write_table(text_lines.upload_counts(lines), os.path.join(out_dir, "counts"))
    return read_table(spark, counts)


_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_CTRL = "chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' '"


def _int_ok(x: str) -> str:
    return f"(regexp_matches({x}, {_INT}) AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


PARSE_MOVIE_LINES_SQL = f"""
WITH p AS (SELECT line_id, string_split(value, '^') AS f FROM raw_lines WHERE source = 'movies'),
ok AS (SELECT line_id, f, trim(f[1], {_CTRL}) AS id FROM p WHERE len(f) >= 10)
SELECT line_id, CAST(id AS BIGINT) AS item_id,
       trim(f[2], {_CTRL}) AS name, trim(f[3], {_CTRL}) AS description,
       trim(f[4], {_CTRL}) AS duration, trim(f[5], {_CTRL}) AS release,
       trim(f[6], {_CTRL}) AS shoot, trim(f[7], {_CTRL}) AS language,
       trim(f[8], {_CTRL}) AS genres, trim(f[9], {_CTRL}) AS actors,
       trim(f[10], {_CTRL}) AS directors
FROM ok WHERE {_int_ok('id')}
"""

PARSE_RATING_LINES_SQL = f"""
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM raw_lines WHERE source = 'ratings')
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS score, CAST(f[4] AS BIGINT) AS ts
FROM p WHERE len(f) >= 4 AND {_int_ok('f[1]')} AND {_int_ok('f[2]')} AND {_int_ok('f[4]')}
  AND regexp_matches(f[3], {_DEC}) AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL
"""

PARSE_TAG_LINES_SQL = f"""
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM raw_lines WHERE source = 'tags')
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       trim(f[3], {_CTRL}) AS tag, CAST(f[4] AS BIGINT) AS ts
FROM p WHERE len(f) >= 4 AND {_int_ok('f[1]')} AND {_int_ok('f[2]')} AND {_int_ok('f[4]')}
"""

LOAD_UPLOADS_SQL = f"""
WITH acc AS (
  SELECT line_id FROM ({PARSE_MOVIE_LINES_SQL})
  UNION ALL SELECT line_id FROM ({PARSE_RATING_LINES_SQL})
  UNION ALL SELECT line_id FROM ({PARSE_TAG_LINES_SQL})
)
SELECT source, count(*) FILTER (WHERE line_id IN (SELECT line_id FROM acc)) AS accepted,
       count(*) FILTER (WHERE line_id NOT IN (SELECT line_id FROM acc)) AS rejected
FROM raw_lines GROUP BY source
"""
