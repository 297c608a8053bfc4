"""Browsing sessions are summed up in tasks that stay small as views grow."""

from __future__ import annotations

from loyaltylens.operators.reports import view_session_summary
from tests.builders import raw


def test_more_input_is_spread_over_more_tasks(spark):
    views = raw(spark, "raw_product_views", [{"view_id": f"V{i}", "session_id": f"S{i % 7}"} for i in range(50)])
    sessions = view_session_summary(views.repartition(12))
    assert sessions.rdd.getNumPartitions() >= 8 * 12
    assert sorted(r.views for r in sessions.collect()) == [7] * 6 + [8]
