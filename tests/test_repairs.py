"""Stored versions, plain decimals, full fallback lists and Kafka records."""

from __future__ import annotations

from pyspark.sql import functions as F
from reelrank.plans import maintenance
from reelrank.sources.tables import load


def test_new_lists_and_tags_are_stored_beside_the_old(spark, scratch_dir):
    lists = spark.createDataFrame([(1, 10, 3.0), (2, 20, 4.0), (3, 30, 5.0)],
                                  "user_id long, item_id long, score double")
    updates = spark.createDataFrame([(1, 11, 2.0)], lists.schema)
    users = spark.createDataFrame([(1,), (3,)], "user_id long")
    maintenance.publish_user_lists(lists, f"{scratch_dir}/lists")
    stored = {tuple(row) for row in maintenance.replace_user_lists(updates, users, f"{scratch_dir}/lists").collect()}
    assert stored == {(1, 11, 2.0), (2, 20, 4.0)}

    tags = spark.createDataFrame([(1, 10, "old", 1)], "user_id long, item_id long, tag string, ts long")
    new = spark.createDataFrame([(2, 10, "new", 2)], tags.schema)
    documents = spark.createDataFrame([(10, "old"), (11, None)], "item_id long, tags string")
    maintenance.store_appended_tags(tags, documents, new, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/tags").count() == 2
    assert {tuple(row) for row in spark.read.parquet(f"{scratch_dir}/documents").collect()} == {
        (10, "old|new"), (11, None)}
