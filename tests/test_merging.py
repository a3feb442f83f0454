"""Uploads merged into stored tables: repeats, replacements and the index kept with them."""

from __future__ import annotations

import pytest

from reelrank.operators import maintenance
from reelrank.plans import merging
from reelrank.sources import releases
from tests.test_streaming import as_set

INDEX = ["field", "term", "item_id", "tf", "length"]


def test_an_updated_index_equals_a_new_one(spark, sf_small, scratch_dir):
    merging.store_search_index(spark, sf_small, scratch_dir)
    before = releases.current_release(spark, scratch_dir)
    assert merging.update_search_index(spark, sf_small, scratch_dir).count() > 0
    assert merging.update_search_index(spark, sf_small, scratch_dir).count() == 0
    kept = {name: releases.read_current(spark, scratch_dir, name) for name in ("postings", "term_counts", "field_totals")}
    whole = merging.store_search_index(spark, sf_small, scratch_dir)
    for name, rows in kept.items():
        assert as_set(rows, rows.columns) == as_set(releases.read(spark, whole[name]), rows.columns)
    assert releases.read(spark, before["postings"]).count() > 0


def test_missing_rows_compare_all_values(spark):
    schema = "user_id long, item_id long, tag string, ts long"
    stored = spark.createDataFrame([(1, 1, "a", 5), (1, 1, "a", 5), (1, None, "b", 5)], schema)
    rows = spark.createDataFrame([(1, 1, "a", 5), (1, 1, "A", 5), (1, 1, "A", 5), (1, None, "b", 5), (1, None, "c", 5)],
                                 schema)
    assert {tuple(row) for row in maintenance.missing_rows(stored, rows).collect()} == {(1, 1, "A", 5), (1, None, "c", 5)}
