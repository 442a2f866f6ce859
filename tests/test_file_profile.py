"""The profile of export files moves digests of the rows, not the rows."""

from __future__ import annotations

from larder import jobs


def test_texts_are_not_shuffled(spark, sf001):
    plan = jobs.feed_file_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("user_phone" in line for line in moved)
