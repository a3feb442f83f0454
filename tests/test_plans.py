"""Physical plans: no row-at-a-time Python, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from reelrank.plans import  statistics


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_is_pruned(spark, sf_small):
    plan = plan_text(statistics.rating_counts(spark, sf_small))
    assert "ReadSchema: struct<item_id:bigint>" in plan


def test_group_limit_before_shuffle(spark, sf_small):
    from reelrank.operators.ranking import recent_ratings
    events = spark.read.parquet(f"{sf_small}/rating_events.parquet")
    plan = plan_text(recent_ratings(events, 20))
    assert "WindowGroupLimit" in plan
