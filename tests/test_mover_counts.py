"""Test that products are ranked only when a query selects their movement category."""

from __future__ import annotations

from tests.support import executed_plan
from tillhouse.plans.models import rpt_slow_fast_movers


def test_movers_count_skips_product_ranking(spark, hostile_feeds):
    report = rpt_slow_fast_movers(spark, hostile_feeds)
    plan = executed_plan(report.groupBy().count())
    assert "Window" not in plan and "inventory_value" not in plan
    assert report.count() == len(report.collect()) > 0
