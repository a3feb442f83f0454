"""Merging uploads into the stored tables, the search documents and the search index.

The tables live under a root folder as releases (``sources.releases``).  Until a root has
a table of its own, the one in the data folder is taken over where it lies.  Each job
publishes all that it changes together, and repeating it changes nothing more.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import joins, maintenance, search
from reelrank.plans.search import BUILD_POSTINGS_SQL, FIELDS_CTE
from reelrank.plans.uploads import PARSE_MOVIE_LINES_SQL, PARSE_RATING_LINES_SQL, PARSE_TAG_LINES_SQL
from reelrank.schemas import MOVIE_TEXT_FIELDS
from reelrank.session import materialize, scratch_location
from reelrank.sources import releases, text_lines
from reelrank.sources.tables import load, table_path

KEYS = {"movies": ["item_id"], "ratings": ["user_id", "item_id"], "tags": ["item_id"]}


class Upload(NamedTuple):
    """What the uploaded lines change: the last line of each movie, and new ratings and tags."""

    movies: DataFrame
    ratings: DataFrame
    tags: DataFrame


def stored_tables(spark: SparkSession, data_dir: str, root: str) -> dict[str, dict]:
    """The current tables under ``root``, completed from the data folder."""
    return {name: releases.adopt(load(spark, data_dir, name), table_path(data_dir, name), key)
            for name, key in KEYS.items()} | releases.current_release(spark, root)


def read_upload(lines: DataFrame, stored: dict[str, dict]) -> Upload:
    """Parse uploaded ``lines(line_id, source, value)`` and leave out what is stored already."""
    spark = lines.sparkSession
    movies = (text_lines.parse_movie_lines(lines.where("source = 'movies'")).groupBy("item_id")
              .agg(F.max(F.struct("line_id", *MOVIE_TEXT_FIELDS)).alias("last"))
              .select("item_id", *[f"last.{name}" for name in MOVIE_TEXT_FIELDS]))
    ratings = text_lines.parse_rating_lines(lines.where("source = 'ratings'")).drop("line_id")
    tags = text_lines.parse_tag_lines(lines.where("source = 'tags'")).drop("line_id")
    return Upload(materialize(movies),
                  materialize(maintenance.missing_rows(releases.read(spark, stored["ratings"]), ratings)),
                  materialize(maintenance.missing_rows(releases.read(spark, stored["tags"]), tags)))


def _write_merged(spark: SparkSession, root: str, stored: dict[str, dict], upload: Upload) -> dict[str, dict]:
    def replaced(rows: DataFrame) -> DataFrame:
        return rows.join(upload.movies, "item_id", "left_anti").unionByName(upload.movies.select(*rows.columns))

    return {"movies": releases.write_changed(spark, root, "movies", stored["movies"], upload.movies, replaced),
            "ratings": releases.write_added(upload.ratings, root, "ratings", stored["ratings"]),
            "tags": releases.write_added(upload.tags, root, "tags", stored["tags"])}


def _write_documents(spark: SparkSession, root: str, merged: dict[str, dict], touched: DataFrame) -> dict:
    """Search documents of the merged tables; where some are stored, only the touched movies' are made."""
    movies, tags = releases.read(spark, merged["movies"]), releases.read(spark, merged["tags"])
    if "search_documents" not in merged:
        return releases.write_whole(joins.items_with_tags(movies, tags), root, "search_documents", ["item_id"])
    made = joins.items_with_tags(movies.join(touched, "item_id", "left_semi"), tags)
    return releases.write_changed(
        spark, root, "search_documents", merged["search_documents"], touched,
        lambda rows: maintenance.replace_by_key(rows, made, touched, key="item_id"))


def _write_index(spark: SparkSession, root: str, stored: dict[str, dict], merged: dict[str, dict],
                 touched: DataFrame) -> tuple[dict[str, dict], DataFrame]:
    """Bring the stored postings and their counts up to the merged tables; returns the changes too."""
    movies, tags = releases.read(spark, merged["movies"]), releases.read(spark, merged["tags"])
    made = materialize(search.build_postings(movies.join(touched, "item_id", "left_semi"),
                                             tags.join(touched, "item_id", "left_semi")))
    old = releases.read(spark, stored["postings"]).join(touched, "item_id", "left_semi")
    changes = materialize(search.posting_changes(old, made))
    changed = changes.select("item_id").distinct()
    moved = F.when(F.col("change") == "added", 1).when(F.col("change") == "removed", -1).otherwise(0)
    moves = materialize(changes.groupBy("field", "term").agg(F.sum(moved).alias("moved")).where("moved <> 0"))

    def recounted(rows: DataFrame) -> DataFrame:
        return rows.join(moves, ["field", "term"], "full_outer").select(
            "field", "term", (F.coalesce("df", F.lit(0)) + F.coalesce("moved", F.lit(0))).alias("df")).where("df > 0")

    lengths = [rows.select("field", "item_id", (sign * F.col("length")).alias("length"), F.lit(sign).alias("movies"))
               .distinct() for rows, sign in ((old, -1), (made, 1))]
    totals = (lengths[0].unionByName(lengths[1]).select("field", "movies", "length")
              .unionByName(releases.read(spark, stored["field_totals"])).groupBy("field")
              .agg(F.sum("movies").alias("movies"), F.sum("length").alias("length")))
    return {
        "postings": releases.write_changed(
            spark, root, "postings", stored["postings"], changed,
            lambda rows: maintenance.replace_by_key(rows, made.join(changed, "item_id", "left_semi"), changed,
                                                    key="item_id")),
        "term_counts": releases.write_changed(spark, root, "term_counts", stored["term_counts"], moves, recounted),
        "field_totals": releases.write_whole(totals, root, "field_totals", ["field"], buckets=1)}, changes


def store_search_index(spark: SparkSession, data_dir: str, root: str) -> dict[str, dict]:
    """Build and publish the whole index: postings, movies per field and term, movies and tokens per field."""
    stored = stored_tables(spark, data_dir, root)
    postings = releases.write_whole(search.build_postings(
        releases.read(spark, stored["movies"]), releases.read(spark, stored["tags"])), root, "postings", ["item_id"])
    rows = releases.read(spark, postings)
    counts = rows.groupBy("field", "term").agg(F.count("*").alias("df"))
    totals = (rows.select("field", "item_id", "length").distinct().groupBy("field")
              .agg(F.count("*").alias("movies"), F.sum("length").alias("length")))
    index = {"postings": postings, "term_counts": releases.write_whole(counts, root, "term_counts", ["term"]),
             "field_totals": releases.write_whole(totals, root, "field_totals", ["field"], buckets=1)}
    releases.publish(spark, root, index)
    return stored | index


def _touched(upload: Upload) -> DataFrame:
    return materialize(upload.movies.select("item_id").union(upload.tags.select("item_id")).distinct())


def merge_uploads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge uploaded movies, ratings and tags into the stored tables and report the row counts.

    A movie line replaces the movie with its id or adds one; ratings and tags are added
    unless an equal row is stored.  The search documents, the index if there is one, and
    the rejected lines are published together with the tables.
    """
    root = root or scratch_location(spark, "site")
    stored = stored_tables(spark, data_dir, root)
    lines = load(spark, data_dir, "raw_lines", ["line_id", "source", "value"])
    upload = read_upload(lines, stored)
    merged = stored | _write_merged(spark, root, stored, upload)
    touched = _touched(upload)
    merged["search_documents"] = _write_documents(spark, root, merged, touched)
    if "postings" in stored:
        merged |= _write_index(spark, root, stored, merged, touched)[0]
    merged["rejected_lines"] = releases.write_whole(text_lines.rejected_lines(lines), root, "rejected_lines", ["line_id"])
    releases.publish(spark, root, merged)
    replaced = releases.read(spark, stored["movies"]).join(upload.movies, "item_id", "left_semi")
    counts = []
    for name in KEYS:
        before, after = (releases.read(spark, tables[name]).count() for tables in (stored, merged))
        counts.append((name, before, after - before, replaced.count() if name == "movies" else 0, after))
    return spark.createDataFrame(counts, "source string, before long, added long, replaced long, after long")


_UPLOADED = f"""
uploaded AS (SELECT * EXCLUDE (line_id) FROM ({PARSE_MOVIE_LINES_SQL})
             QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1)
"""

MERGE_UPLOADS_SQL = f"""
WITH {_UPLOADED},
added AS (
  SELECT 'movies' AS source, count(*) AS n FROM uploaded WHERE item_id NOT IN (SELECT item_id FROM movies)
  UNION ALL SELECT 'ratings', count(*) FROM (SELECT user_id, item_id, score, ts FROM ({PARSE_RATING_LINES_SQL})
                                             EXCEPT SELECT user_id, item_id, score, ts FROM ratings)
  UNION ALL SELECT 'tags', count(*) FROM (SELECT user_id, item_id, tag, ts FROM ({PARSE_TAG_LINES_SQL})
                                          EXCEPT SELECT user_id, item_id, tag, ts FROM tags)
),
stored AS (
  SELECT 'movies' AS source, count(*) AS n, count(*) FILTER (item_id IN (SELECT item_id FROM uploaded)) AS replaced
  FROM movies
  UNION ALL SELECT 'ratings', count(*), 0 FROM ratings
  UNION ALL SELECT 'tags', count(*), 0 FROM tags
)
SELECT source, s.n AS before, a.n AS added, replaced, s.n + a.n AS after FROM stored s JOIN added a USING (source)
"""


def update_search_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Make uploaded movies and tags searchable by changing only the postings they affect.

    Builds the index under ``root`` first if there is none.  Returns the changed postings,
    each with ``df``, the number of movies whose field has the term from now on.
    """
    root = root or scratch_location(spark, "site")
    stored = stored_tables(spark, data_dir, root)
    if "postings" not in stored:
        stored = store_search_index(spark, data_dir, root)
    upload = read_upload(load(spark, data_dir, "raw_lines", ["line_id", "source", "value"]), stored)
    merged = stored | _write_merged(spark, root, stored, upload)
    index, changes = _write_index(spark, root, stored, merged, _touched(upload))
    releases.publish(spark, root, merged | index)
    counts = releases.read(spark, index["term_counts"])
    return changes.join(counts, ["field", "term"], "left").select(
        "field", "term", "item_id", "change", "tf", "length", F.coalesce("df", F.lit(0)).cast("long").alias("df"))


UPDATE_SEARCH_INDEX_SQL = f"""
WITH {_UPLOADED},
old AS ({BUILD_POSTINGS_SQL}),
new AS (
  WITH movies AS (SELECT * FROM main.movies WHERE item_id NOT IN (SELECT item_id FROM uploaded)
                  UNION ALL BY NAME SELECT * FROM uploaded),
  tags AS (SELECT item_id, tag FROM main.tags UNION ALL SELECT item_id, tag FROM ({PARSE_TAG_LINES_SQL})),
  {FIELDS_CTE}
  SELECT field, term, item_id, tf, length FROM postings
),
dfs AS (SELECT field, term, count(*) AS df FROM new GROUP BY ALL)
SELECT field, term, item_id,
       CASE WHEN old.tf IS NULL THEN 'added' WHEN new.tf IS NULL THEN 'removed' ELSE 'changed' END AS change,
       new.tf, new.length, coalesce(df, 0) AS df
FROM old FULL JOIN new USING (field, term, item_id) LEFT JOIN dfs USING (field, term)
WHERE old.tf IS DISTINCT FROM new.tf OR old.length IS DISTINCT FROM new.length
"""
