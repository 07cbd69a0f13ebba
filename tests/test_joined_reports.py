"""Reports over joined tables on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from martkit.plans import order_reports, sales_load, segments, shop_summaries, warehouse
from martkit.sources.tables import SCHEMAS, Tables

DAY, LATER, TYPO = dt.date(2024, 1, 5), dt.date(2025, 1, 1), dt.date(2052, 1, 1)
TABLES = {
    "store_customers": [(1, "Ann", None, None, None, "TH", "North", None), (2, "Bob", None, None, None, "TH", "South", None),
                        (7, "Cy", None, None, None, None, None, None)],
    "employees": [(1, "Eve", None, None), (2, "Fay", 1, None), (3, "Gus", 99, None)],
    "shippers": [(1, "Fast"), (2, "Slow")],
    "products": [(1, "P1", "Lamp", "Home", None, None), (2, "P2", "Desk", "Office", None, None)],
    # order, customer, product, employee, shipper, date, quantity, amount; customer 9 and shipper 0 do not exist
    "store_orders": [(10, 1, 1, 1, 1, DAY, 1, Decimal(5)), (11, 1, 2, 2, None, DAY, 1, Decimal(7)),
                     (12, 2, 1, None, 0, LATER, 1, Decimal(2)), (13, 9, 1, 1, 1, DAY, 1, Decimal(1)),
                     (15, 1, 1, 1, None, DAY, 1, Decimal(4)), (16, 2, 2, 1, 1, TYPO, 1, Decimal(3))],
    "stg_customers": [(1, 1, "Ann", None, None, None, "TH", None, None, None), (2, 1, "Ann B", None, None, None, "TH", None, None, None)],
    "stg_orders": [(1, DAY, 1, "Lamp", 2, Decimal(3)), (2, DAY, 1, None, 1, Decimal(1)), (3, DAY, 1, "Lamp", 1, Decimal("0.01")),
                   (4, DAY, 5, "Lamp", 1, Decimal("0.01"))],
    "staging_sales": [(1, "ann", "lamp", 2, Decimal(3), DAY, 10, 1, dt.datetime(2024, 1, 6)),
                      (2, "bob", "desk", 1, Decimal(4), DAY, 10, 2, dt.datetime(2024, 1, 6)),
                      (1, "ann", "lamp", 1, Decimal(5), DAY, 10, 3, dt.datetime(2024, 1, 6))],
}
BY_CATEGORY = {("North", "Home", 9, 1), ("North", "Office", 7, 1), ("South", "Home", 2, 1), ("South", "Office", 3, 1)}
CASES = [
    (order_reports.orders_customer_shipper_inner, {(10, 5, "Fast", "Ann"), (16, 3, "Fast", "Bob")}),
    (order_reports.orders_with_shipper_left, {(10, 5, "Fast", "Ann"), (11, 7, None, "Ann"), (12, 2, None, "Bob"),
                                              (13, 1, "Fast", None), (15, 4, None, "Ann"), (16, 3, "Fast", "Bob")}),
    (order_reports.shippers_with_orders_right, {(1, 10, 5, "Fast", "Ann"), (1, 13, 1, "Fast", None), (1, 16, 3, "Fast", "Bob"),
                                                (2, None, None, "Slow", None)}),
    (order_reports.employee_manager_pairs, {(1, "Eve", None), (2, "Fay", "Eve"), (3, "Gus", None)}),
    (order_reports.orders_without_shipper, {("Ann", 7, 11, None), ("Bob", 2, 12, None), ("Ann", 4, 15, None)}),
    (order_reports.order_details_report, {
        (10, "Ann", "Eve", "Fast", DAY, 5), (11, "Ann", "Fay", None, DAY, 7), (12, "Bob", None, None, LATER, 2),
        (13, None, "Eve", "Fast", DAY, 1), (15, "Ann", "Eve", None, DAY, 4), (16, "Bob", "Eve", "Fast", TYPO, 3)}),
    (order_reports.region_category_sales, {("North", "Home", 9, 1), ("North", "Office", 7, 1)}),
    (order_reports.region_category_buyers, BY_CATEGORY),
    (warehouse.sales_summary_refresh, BY_CATEGORY),
    (warehouse.customer_revenue_view, {("Ann", "TH", Decimal("6.01")), ("Ann B", "TH", Decimal("6.01"))}),
    (warehouse.star_product_sales, {("Lamp", 11), ("Desk", 10)}),
    (warehouse.star_top_customer, {("Ann", 16)}),
    (sales_load.loaded_top_customers, {(1, "Ann", 5), (2, "Bob", 4)}),
    (sales_load.loaded_product_performance, {("Lamp", 5), ("Desk", 4)}),
    (order_reports.customer_cohort_retention, {("2024-01", 0, 1, 1, 1.0), ("2025-01", 0, 1, 1, 1.0)}),
    (shop_summaries.product_average_price, {("Lamp", 3.02 / 3), (None, 1.0)}),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query,expected", CASES, ids=[q.__name__ for q, _ in CASES])
def test_rows_worked_out_by_hand(spark, shop, query, expected):
    rows = [tuple(r) for r in query(spark, shop).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_stacked_outer_joins_repeat_matches(spark, shop):
    rows = order_reports.customer_employee_union_all(spark, shop).select("customer_id", "employee_id").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [(1, 1), (1, 1), (2, 2), (2, 2), (7, None), (None, 3)]))


def test_recency_ignores_orders_of_the_future(spark, shop):
    rows = segments.rfm_features(Tables(spark, shop), dt.date(2025, 1, 11)).collect()
    assert {tuple(r) for r in rows} == {(1, 372, 3, 16.0), (2, 10, 1, 2.0)}
