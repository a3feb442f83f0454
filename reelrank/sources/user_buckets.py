"""Ratings stored in folders by a hash of their user.

A micro-batch concerns few users; it then reads their folders only, however
large the table is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.streaming.versioned import path_exists

BUCKET = "user_bucket"


def user_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("user_id").cast("long")), F.lit(buckets)).cast("int")


def store_by_user(ratings: DataFrame, location: str, buckets: int) -> DataFrame:
    """Store ``ratings`` under ``location`` unless a finished copy is there; returns the stored rows.

    Choose many more buckets than a micro-batch has users.  Ranges over bucket, user
    and movie cut the rows for writing, so one heavy user is spread over tasks.  A
    write that failed midway is repeated beside its leftovers; readers of ratings
    take repeated rows as one.
    """
    spark = ratings.sparkSession
    if not path_exists(spark, os.path.join(location, "_SUCCESS")):
        (ratings.withColumn(BUCKET, user_bucket(buckets))
         .repartitionByRange(BUCKET, "user_id", "item_id")
         .write.mode("append").partitionBy(BUCKET).parquet(location))
    return spark.read.parquet(location)


def ratings_of(ratings: DataFrame, users: DataFrame, buckets: int | None) -> DataFrame:
    """Rows of the folders that ``users(user_id)`` fall into; all rows if not stored by user.

    Other users' rows may be among them.  At most ``buckets`` numbers reach the driver.
    """
    if buckets is None:
        return ratings
    touched = users.select(user_bucket(buckets).alias(BUCKET)).distinct().collect()
    return ratings.where(F.col(BUCKET).isin([row[BUCKET] for row in touched])).drop(BUCKET)
