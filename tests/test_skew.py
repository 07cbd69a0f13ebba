"""Hot keys: one customer with a third of all orders, a third of staged
records without an email. Results must stay exact with shuffled joins."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from martkit.plans import cleansing, order_reports, rankings
from martkit.sources.tables import SCHEMAS
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("hot"))
    n = 3000
    # Made-up customers and orders for the test; customer 1 holds every third order.
    customers = [(i, f"cust {i % 400}", "F", None, "Bangkok" if i % 5 == 0 else "Lyon", "X",
                  [None, "North", "South"][i % 3], dt.date(2023, 1, 1)) for i in range(1, 501)]
    orders = [(k, 1 if k % 3 == 0 else (k % 499) + 1, (k % 40) + 1, None, None,
               dt.date(2024, 1, 1) + dt.timedelta(days=k % 365), 1 + k % 4,
               None if k % 97 == 0 else Decimal(k % 1000) + Decimal("0.25")) for k in range(n)]
    products = [(p, f"P{p:05d}", f"thing {p % 7}", [None, "Audio", "Office"][p % 3], None, Decimal("5.00"))
                for p in range(1, 41)]
    stg = [(r, r % 50, f"Mr. name {r % 9}", None if r % 3 == 0 else f"u{r % 200}@x.test", "null",
            "us", "USA", "2024-02-0" + str(1 + r % 9), "crm", dt.datetime(2024, 1, 1)) for r in range(1, n)]
    for name, rows in [("store_customers", customers), ("store_orders", orders), ("products", products),
                       ("stg_customers", stg)]:
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(4).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


@pytest.mark.parametrize("query,sql", [
    (rankings.top_customers_per_region, rankings.TOP_CUSTOMERS_PER_REGION_SQL),
    (order_reports.customer_product_list, order_reports.CUSTOMER_PRODUCT_LIST_SQL),
    (cleansing.customer_preview_cleanse, cleansing.CUSTOMER_PREVIEW_CLEANSE_SQL),
    (rankings.customer_spend_report, rankings.CUSTOMER_SPEND_REPORT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_with_shuffled_joins(spark, hot_dir, query, sql):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(query(spark, hot_dir), hot_dir, sql)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
