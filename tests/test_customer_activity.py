"""Erasure of inactive customers, orders to check, and the chance of an order next month."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martkit.plans import erasure, next_orders, order_review
from martkit.sources.tables import SCHEMAS
from tests.oracle import assert_same, duckdb_rows

DAY = dt.date(2025, 3, 1)


def test_erasure_matches_duckdb_twin_and_clears_staging(spark, sf001, odd, scratch_dir):
    for i, data in enumerate((sf001, odd)):
        wh = f"{scratch_dir}/{i}"
        assert_same(erasure.inactive_customer_erasure(spark, data, warehouse=wh), data, erasure.INACTIVE_CUSTOMER_ERASURE_SQL)
        master, staged = (spark.read.parquet(f"{wh}/{t}/v000001") for t in ("store_customers", "stg_customers"))
        gone = {r.customer_id for r in master.where("erased").collect()}
        before = {r.row_id: r for r in spark.read.parquet(f"{data}/stg_customers.parquet").collect()}
        after = {r.row_id: r for r in staged.collect()}
        assert gone and before.keys() == after.keys()
        for key, row in before.items():
            cleared = {"full_name": None, "email": None, "phone": None} if row.customer_id in gone else {}
            assert after[key].asDict() == row.asDict() | cleared


def test_orders_to_check_spare_bulk_buyers(spark):
    # Made-up orders for the test: customer 1 buys single pieces, customer 2 hundreds.
    orders = [(i, 1 + i % 2, 1, 1, 1, DAY, 200 + i if i % 2 else 1, None) for i in range(60)]
    orders += [(100 + i, 3 + i % 20, 2, 1, 1, DAY, 1 + i % 3, Decimal(10 * (1 + i % 3))) for i in range(400)]
    odd_ones = [(901, 3, 2, 1, 1, DAY, 480, None), (902, 4, 2, 1, 1, DAY, 1, Decimal(100)), (903, 4, 2, 1, 1, dt.date(2052, 1, 1), 1, None),
                (904, 99, None, 1, 1, None, None, None), (905, 4, 2, 1, 1, DAY, 0, None)]
    customers = [(i, "n", None, None, None, None, None, None) for i in range(1, 30)]
    products = [(1, "a", "screws", None, None, Decimal(1)), (2, "b", "lamp", None, None, Decimal(10))]
    frames = [spark.createDataFrame(rows, SCHEMAS[t]) for rows, t in
              ((orders + odd_ones, "store_orders"), (customers, "store_customers"), (products, "products"))]
    got = {r.order_id: r.reasons for r in order_review.find_unusual_orders(*frames, as_of=dt.date(2025, 12, 31)).collect()}
    assert got == {901: ["quantity"], 902: ["price"], 903: ["date"], 904: ["customer", "product"], 905: ["quantity"]}


def _share_of_pairs(rows):
    """Share of (buyer, other) pairs in which the buyer has the higher value; ties count half."""
    yes, no = [v for v, o in rows if o], [v for v, o in rows if not o]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_chances_beat_the_overall_share_and_ignore_the_future(spark, sf001, scratch_dir):
    got = {r.customer_id: (r.probability, r.ordered) for r in next_orders.next_month_buyers(spark, sf001).collect()}
    _, counts = duckdb_rows(sf001, "SELECT customer_id, COUNT(order_id) FILTER (WHERE order_date < DATE '2025-12-01'), "
                                   "COALESCE(bool_or(order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'), FALSE) "
                                   "FROM store_customers LEFT JOIN store_orders USING (customer_id) GROUP BY 1")
    assert {c: o for c, _, o in counts} == {c: o for c, (_, o) in got.items()}
    share = sum(o for _, o in got.values()) / len(got)
    assert sum((p - o) ** 2 for p, o in got.values()) < sum((share - o) ** 2 for _, o in got.values())
    assert _share_of_pairs(list(got.values())) >= _share_of_pairs([(n, o) for _, n, o in counts]) - 0.02

    spark.read.parquet(f"{sf001}/store_orders.parquet").where("order_date < '2025-12-01'").write.parquet(f"{scratch_dir}/store_orders.parquet")
    spark.read.parquet(f"{sf001}/store_customers.parquet").write.parquet(f"{scratch_dir}/store_customers.parquet")
    cut = {r.customer_id: r.probability for r in next_orders.next_month_buyers(spark, scratch_dir).collect()}
    assert cut == {c: p for c, (p, _) in got.items()}
