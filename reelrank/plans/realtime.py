"""The real-time recommender's batch jobs: log lines, histories, candidates and priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import ranking, realtime, similarity
from reelrank.plans.content import CONTENT_SIMILARITY_EXACT_SQL
from reelrank.session import materialize
from reelrank.sources.tables import load


def format_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rating events rendered as the server's marked log lines."""
    events = load(spark, data_dir, "rating_events")
    return realtime.format_rating_log(events).select("seq", "value")


FORMAT_RATING_LOG_SQL = """
SELECT seq, 'MOVIE_RATING_PREFIX:' || CAST(user_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR)
       || '|' || CAST(score AS VARCHAR) || '|' || CAST(ts AS VARCHAR) AS value
FROM rating_events
"""


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log lines turned into typed events; lines that do not parse are dropped."""
    return realtime.rating_events_from_log(load(spark, data_dir, "log_lines"))


_PAYLOAD_CTE = """
marked AS (
  SELECT "offset", trim(split_part(value, 'MOVIE_RATING_PREFIX:', 2), ' ') AS payload
  FROM log_lines WHERE value IS NOT NULL AND contains(value, 'MOVIE_RATING_PREFIX:')
)
"""

PARSE_RATING_EVENTS_SQL = f"""
WITH {_PAYLOAD_CTE},
p AS (SELECT "offset", string_split(payload, '|') AS f FROM marked WHERE payload <> '')
SELECT "offset" AS seq, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS DOUBLE) AS score, TRY_CAST(f[4] AS BIGINT) AS ts
FROM p
WHERE len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+\\.[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

RATING_LOG_FILTER_SQL = f"""
WITH {_PAYLOAD_CTE}
SELECT "offset", payload FROM marked WHERE payload <> ''
"""


def recent_ratings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each user's ``k`` newest live ratings by arrival order."""
    return ranking.recent_ratings(load(spark, data_dir, "rating_events"), k=k)


RECENT_RATINGS_SQL = """
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, score, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS position
  FROM rating_events) WHERE position <= 20
"""


def _content_pairs(spark: SparkSession, data_dir: str):
    movies = load(spark, data_dir, "movies", ["item_id", "genres"])
    pairs, members = similarity.content_vector_pairs(movies, None, 0.6)
    return pairs, members


def _seen(ratings: DataFrame, events: DataFrame) -> DataFrame:
    return ratings.select("user_id", "item_id").unionByName(events.select("user_id", "item_id"))


def online_candidates(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each user's latest rated movie's most similar unseen movies."""
    events = load(spark, data_dir, "rating_events")
    ratings = load(spark, data_dir, "ratings", ["user_id", "item_id"])
    pairs, members = _content_pairs(spark, data_dir)
    triggers = realtime.latest_event_per_user(events)
    seen = _seen(ratings, events)
    edges = similarity.expand_vector_pairs(pairs, members, left_ids=realtime.trigger_reach(triggers, seen, n))
    return realtime.online_candidates(triggers, edges, seen, n=n)


def _candidates_cte(events: str) -> str:
    return f"""
sim AS ({CONTENT_SIMILARITY_EXACT_SQL}),
trig AS (SELECT user_id, arg_max(item_id, seq) AS trigger FROM {events} GROUP BY user_id),
seen AS (SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM {events}),
cand AS (
  SELECT t.user_id, s.neighbor_id AS item_id, s.score FROM trig t JOIN sim s ON s.item_id = t.trigger
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = t.user_id AND x.item_id = s.neighbor_id)
),
ranked AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)
         AS rank, item_id, score FROM cand
),
top AS (SELECT * FROM ranked WHERE rank <= 20)
"""


_CANDIDATES_CTE = _candidates_cte("rating_events")

ONLINE_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM top
"""


def online_recommendations_batch(spark: SparkSession, data_dir: str, n: int = 20,
                                 k: int = 20) -> DataFrame:
    """Batch real-time lists: candidates scored against each user's recent ratings.

    Similarity edges are expanded only where they matter — the start of the
    triggers' lists, then the pairs of candidates and rated movies — instead of
    materialising all pairs.
    """
    events = load(spark, data_dir, "rating_events")
    ratings = load(spark, data_dir, "ratings", ["user_id", "item_id"])
    pairs, members = _content_pairs(spark, data_dir)
    triggers = realtime.latest_event_per_user(events)
    seen = _seen(ratings, events)
    edges = similarity.expand_vector_pairs(pairs, members, left_ids=realtime.trigger_reach(triggers, seen, n))
    cands = materialize(realtime.online_candidates(triggers, edges, seen, n=n))
    history = ranking.recent_ratings(events, k=k)
    cand_edges = similarity.expand_asked_pairs(pairs, members, realtime.compared_movies(cands, history))
    return realtime.online_priority(cands, history, cand_edges)


def online_recommendations_sql(events: str = "rating_events", prefix: str = "") -> str:
    """Batch real-time lists over an events relation; ``prefix`` adds leading CTEs."""
    return f"""
WITH {prefix}{_candidates_cte(events)},
hist AS (
  SELECT user_id, item_id AS h, score AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS pos FROM {events})
  WHERE pos <= 20
),
hs AS (
  SELECT c.user_id, c.item_id, s.score AS sim, h.r FROM top c JOIN hist h USING (user_id)
  JOIN sim s ON s.item_id = c.item_id AND s.neighbor_id = h.h WHERE round(s.score, 9) > 0.7
),
pr AS (
  SELECT user_id, item_id, avg(sim * r) + ln(1 + count_if(r > 3)) - ln(1 + count_if(r <= 3)) AS score
  FROM hs GROUP BY user_id, item_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)
       AS INTEGER) AS rank, item_id, score FROM pr
"""


ONLINE_RECOMMENDATIONS_BATCH_SQL = online_recommendations_sql()
