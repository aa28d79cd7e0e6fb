"""Test that the inventory fact is written to monthly partitions without a partition sort."""

from __future__ import annotations

from tests.support import executed_plans
from tillhouse.plans.loads import inventory_fact_backfill
from tillhouse.plans.warehouse import Warehouse


def assert_written_unsorted(plans: list[str], times: int) -> None:
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "_partition" in plan
    ]
    assert len(write_plans) == times
    assert not any("Sort [_partition" in plan for plan in write_plans)


def test_build_writes_fact_without_partition_sort(spark, hostile_feeds):
    warehouse = Warehouse(spark, hostile_feeds)
    with executed_plans(spark) as plans:
        warehouse.build("fact_inventory")
    assert len(warehouse.table("fact_inventory").partitions()) > 1
    assert_written_unsorted(plans, times=1)


def test_backfill_writes_fact_and_restated_month_without_partition_sort(
    spark, hostile_feeds
):
    with executed_plans(spark) as plans:
        assert not inventory_fact_backfill(spark, hostile_feeds).isEmpty()
    assert_written_unsorted(plans, times=2)
