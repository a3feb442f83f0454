"""Declared schemas of the site's tables and of the shapes the jobs store."""

from pyspark.sql import types as T

MOVIE_TEXT_FIELDS = ["name", "description", "duration", "release", "shoot",
                     "language", "genres", "actors", "directors"]

MOVIES = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in MOVIE_TEXT_FIELDS])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("is_first", T.BooleanType()),
    T.StructField("ts", T.LongType()),
    T.StructField("pref_genres", T.ArrayType(T.StringType())),
])

RATING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

LOG_LINES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RECOMMENDATION_ENTRY = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

RANKED_LIST = T.ArrayType(RECOMMENDATION_ENTRY)

SIMILARITY = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])
