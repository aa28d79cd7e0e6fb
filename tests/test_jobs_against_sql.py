"""Compare every model and job that has an exact expected result with its reference SQL query."""

from __future__ import annotations

import json

import pytest

from tests.support import assert_same_table, only_distributed_steps, rows, run_sql
from tillhouse.analytics import customers
from tillhouse.crosscheck import library_queries, standalone_sql
from tillhouse.plans import erasure, loads, models
from tillhouse.quality import fields, freshness, monitors, records

TABLES = [
    name for name in library_queries() if name.startswith(("silver_", "dim_", "fact_"))
]

FEED_JOBS = [
    *(getattr(models, name) for name in TABLES if name != "dim_date"),
    models.rpt_roi_by_campaign_type,
    models.rpt_supply_timeliness,
    loads.bronze_load,
    loads.snapshot_histories,
    loads.products_history_incremental,
    loads.products_history_schema_sync,
    loads.order_items_incremental_merge,
    loads.inventory_fact_backfill,
    erasure.customer_data_erasure,
    freshness.source_freshness,
    monitors.feed_schema_drift,
    monitors.feed_volume_anomalies,
    customers.orders_customer_as_of,
]


def run_reference_query(source_dir: str, name: str):
    return run_sql(source_dir, standalone_sql(name))


@pytest.mark.parametrize("job", FEED_JOBS)
def test_job_on_raw_feeds_matches_reference_sql(spark, hostile_feeds, job):
    with only_distributed_steps(spark):
        assert_same_table(
            job(spark, hostile_feeds), run_reference_query(hostile_feeds, job.__name__)
        )
