"""Tests for model business rules, using examples small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.support import make_log_row, frame, rows, write_logs
from tillhouse.analytics.sales import product_abc_classes
from tillhouse.analytics.stock import inventory_aging
from tillhouse.gold.dimensions import date_dimension
from tillhouse.plans import models
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.checks import unique_key_checks, foreign_key_checks, run_checks
from tillhouse.schedule import REPORTING_CALENDAR, Calendar
from tillhouse.silver.orders import clean_orders
from tillhouse.sources.feeds import ORDERS


def make_single_file_log(feed: str, *records: dict) -> list[dict]:
    return [make_log_row(feed, list(records), "all.json", "2024-09-01")]


def order(
    order_id: str, day: str, quantity: object = 1, price: object = 10, **fields
) -> dict:
    item = {
        "product_id": "P",
        "quantity": quantity,
        "unit_price": price,
        "cost_price": 4,
    }
    return {"order_id": order_id, "order_date": day, "order_items": [item], **fields}


def test_duplicate_order_counts_both_item_lists_unless_latest_items_only(
    spark, tmp_path
):
    resent = order("O", "2024-05-02", 3, discount_amount=0.1, shipping_cost="$2.00")
    source = write_logs(
        tmp_path,
        orders=make_single_file_log("orders", resent, order("O", "2024-05-01", 2)),
    )
    bronze = Warehouse(spark, source).bronze(ORDERS)
    today = date(2024, 10, 1)
    columns = ["order_date", "total_quantity", "profit_amount"]
    assert rows(clean_orders(bronze, today), *columns) == [
        (date(2024, 5, 2), 5, 45 - 20 - 2)
    ]
    latest_only = clean_orders(bronze, today, latest_items_only=True)
    assert rows(latest_only, *columns) == [(date(2024, 5, 2), 3, 27 - 12 - 2)]


def test_overflow_nulls_totals_only_for_affected_order(spark, tmp_path):
    overflow_order = order(
        "BAD", "2024-05-01", 9 * 10**18, "9" * 16, discount_amount="9" * 12
    )
    records = [overflow_order] * 20 + [order("OK", "2024-05-01")]
    orders = models.silver_orders(
        spark, write_logs(tmp_path, orders=make_single_file_log("orders", *records))
    )
    assert rows(
        orders, "order_id", "total_quantity", "total_amount", "profit_amount"
    ) == [
        ("BAD", None, None, None),
        ("OK", 1, 10, 6),
    ]


def test_abc_classification_handles_extreme_revenue(spark, tmp_path):
    large_order = order(
        "O", "2024-05-01", 9 * 10**18, "9" * 16, order_status="Completed"
    )
    source = write_logs(tmp_path, orders=make_single_file_log("orders", large_order))
    assert rows(product_abc_classes(spark, source), "product_id", "abc_class") == [
        ("P", "A")
    ]


def test_inventory_infers_purchases_and_snapshot_gaps(spark, tmp_path):
    stock_by_file = {
        "2024-05-01": 10,
        "2024-05-02": 6,
        "2024-05-09": 1,
        "undated": None,
    }
    snapshots = [
        make_log_row(
            "products",
            [{"product_id": "P", "stock_quantity": stock}],
            name,
            "2024-06-01",
        )
        for name, stock in stock_by_file.items()
    ]
    orders = make_single_file_log(
        "orders",
        order("SOLD", "2024-05-02", 4, store_id="S", order_status="COMPLETED"),
        order("RETURNED", "2024-05-09", 5, store_id="S", order_status="Returned"),
    )
    source = write_logs(tmp_path, products=snapshots, orders=orders)
    inventory = models.silver_inventory(spark, source)
    measures = ["purchased_quantity", "stock_turnover_ratio", "snapshot_gap_days"]
    assert rows(inventory, "inventory_date", *measures) == [
        (None, -1, 0.0, None),
        (date(2024, 5, 1), 10, 0.0, 0),
        (date(2024, 5, 2), 0, 0.5, 1),
        (date(2024, 5, 9), -5, 0.0, 7),
    ]


def test_marketing_fact_distinguishes_new_and_returning_customers(spark, tmp_path):
    date_range = {"start_date": "2024-09-25", "end_date": "9999-12-31"}
    campaign = {"campaign_id": "C", "budget": 20, **date_range}
    orders = make_single_file_log(
        "orders",
        order("1", "2024-01-01", customer_id="OLD"),
        order("2", "2024-09-25", customer_id="OLD", campaign_id="C"),
        order("3", "2024-09-25", customer_id="NEW", campaign_id="C"),
        order("4", "2024-09-25", campaign_id="C"),
        order("5", "2024-09-27", campaign_id="C"),
        order("6", "2024-09-29", customer_id="LATER", campaign_id="C"),
    )
    source = write_logs(
        tmp_path, campaigns=make_single_file_log("campaigns", campaign), orders=orders
    )
    measures = [
        "total_sales_influenced",
        "new_customers_acquired",
        "repeat_purchase_rate",
        "roi",
    ]
    assert rows(
        models.fact_marketing_performance(spark, source), "date_key", *measures
    ) == [
        (20240925, Decimal(30), 2, 25.0, 50.0),
        (20240926, Decimal(0), 0, 25.0, -100.0),
        (20240927, Decimal(10), 1, 25.0, -50.0),
    ]


def test_date_dimension_attributes(spark):
    holidays = date_dimension(spark, REPORTING_CALENDAR).filter("holiday_flag")
    assert rows(holidays, "date_key", "day_name", "season") == [
        (20240527, "Mon", "Spring"),
        (20240619, "Wed", "Summer"),
        (20240704, "Thu", "Summer"),
        (20240902, "Mon", "Fall"),
    ]
    year_end = date_dimension(spark, Calendar(date(2024, 12, 29), date(2024, 12, 30)))
    assert rows(year_end, "day_of_week", "week", "holiday_flag", "season") == [
        (0, 52, False, "Winter"),
        (1, 1, False, "Winter"),
    ]


def test_each_quality_check_type_detects_violations(spark):
    facts = [
        (1, "a"),
        (1, "x"),
        (1, "x"),
        (2, None),
        (2, "b"),
        (None, "b"),
        (None, "A"),
    ]
    tables = {
        "fact": frame(spark, facts, "id int, shop string"),
        "shops": frame(
            spark, [("a",), ("a",), ("b",), ("unused",), (None,)], "shop string"
        ),
    }
    checks = [
        *unique_key_checks("fact", "id"),
        *foreign_key_checks("fact", shop="shops"),
    ]
    assert rows(
        run_checks(tables, checks), "column_name", "rule", "failures", "status"
    ) == [
        ("id", "not_null", 2, "fail"),
        ("id", "unique", 2, "fail"),
        ("shop", "not_null", 1, "fail"),
        ("shop", "relationships", 3, "fail"),
    ]


def test_profit_is_exact_near_decimal_limit(spark, tmp_path):
    large_order = order(
        "O", "2024-05-01", 10**15, 9 * 10**14, discount_amount=0.5, tax_amount=0.01
    )
    source = write_logs(tmp_path, orders=make_single_file_log("orders", large_order))
    expected_profit = Decimal(f"{45 * 10**28 - 4 * 10**15 - 1}.99")
    assert rows(models.silver_orders(spark, source), "profit_amount") == [
        (expected_profit,)
    ]


def test_inventory_aging_allocates_ending_stock_to_latest_receipts(spark, tmp_path):
    """Inferred receipts are 10, none, 5 - 0 + 4 sold, and 12 - 5. FIFO leaves the last 12 units."""
    snapshots = {1: (10, 1), 3: (-2, 2), 5: (5, 3), 9: (12, None)}
    products = [
        make_log_row(
            "products",
            [{"product_id": "P", "stock_quantity": stock, "cost_price": cost}],
            f"2024-05-0{day}.json",
            "2024-06-01",
        )
        for day, (stock, cost) in snapshots.items()
    ]
    sales = [
        order(
            str(day), f"2024-05-{day:02}", units, store_id="S", order_status="Completed"
        )
        for day, units in {1: 50, 4: 1, 5: 3, 7: -6, 10: 50}.items()
    ]
    source = write_logs(
        tmp_path, products=products, orders=make_single_file_log("orders", *sales)
    )
    assert rows(inventory_aging(spark, source)) == [
        ("P", date(2024, 5, 5), 3, 5, 15, 4),
        ("P", date(2024, 5, 9), None, 7, None, 0),
    ]
