"""Customer history, merged records, baskets, product matching and lead times: against DuckDB on
the tables, and on small rows whose results are worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martkit.operators.history import as_of, versions
from martkit.plans import baskets, customer_history, deliveries, product_matching
from tests.oracle import assert_same

CASES = [
    (customer_history.customer_history_dimension, customer_history.CUSTOMER_HISTORY_DIMENSION_SQL),
    (customer_history.orders_at_customer_version, customer_history.ORDERS_AT_CUSTOMER_VERSION_SQL),
    (customer_history.customer_golden_records, customer_history.CUSTOMER_GOLDEN_RECORDS_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (product_matching.staged_product_matching, product_matching.STAGED_PRODUCT_MATCHING_SQL),
    (deliveries.shipper_lead_times, deliveries.SHIPPER_LEAD_TIMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)
    if query is not customer_history.customer_golden_records:
        assert_same(query(spark, sf001), sf001, sql)


def _day(n: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, n, hour)


def test_versions_open_on_changes_only(spark):
    rows = [(1, 1, _day(1), "a"), (1, 2, _day(2), "a"), (1, 3, _day(3), None), (1, 5, _day(4), "b"), (1, 4, _day(4), "x"),
            (1, 6, _day(5), None), (1, 7, _day(6), None), (2, 8, _day(9), None)]
    df = spark.createDataFrame(rows, "k int, id int, seen timestamp_ntz, v string").repartition(3)
    got = versions(df, ["k"], "seen", "id", ["v"]).orderBy("k", "version").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "a", _day(1), _day(3)), (1, 2, None, _day(3), _day(4)), (1, 3, "b", _day(4), _day(5)), (1, 4, None, _day(5), None),
        (2, 1, None, _day(9), None)]


@pytest.mark.parametrize("bucket_days", [1, 3, 1000])
def test_lookup_as_of_a_moment(spark, bucket_days):
    history = spark.createDataFrame(
        [(1, "a", _day(3), _day(5)), (1, "b", _day(5), _day(5, 9)), (1, "c", _day(5, 9), None), (2, "z", datetime(2030, 1, 1), None)],
        "k int, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    days = [date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 6), date(2026, 7, 1), None]
    rows = spark.createDataFrame([(1, d) for d in days] + [(2, days[1]), (3, days[1]), (None, days[1])] + [(1, days[3])], "k int, d date")
    got = as_of(rows, history, ["k"], "d", ["v"], bucket_days).collect()
    expected = list(zip([1] * 7, days, [None, "a", "a", "b", "c", "c", None])) + [(2, days[1], None), (3, days[1], None), (None, days[1], None), (1, days[3], "b")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_pairs_of_a_huge_basket_are_complete_in_any_blocks(spark):
    lines = spark.range(90).select(F.lit(1).alias("customer_id"), F.lit(date(2024, 1, 1)).alias("order_date"), F.col("id").alias("product_id"))
    more = lines.where("product_id < 2").withColumn("customer_id", F.lit(2))
    for block in (7, 64, 1000):
        got = {(r.a, r.b): r.baskets for r in baskets.basket_pairs(lines.union(more), block).collect()}
        assert len(got) == 90 * 89 // 2 and got.pop((0, 1)) == 2 and set(got.values()) == {1}


def test_longest_catalogue_name_wins(spark):
    names = spark.createDataFrame([(5, "Laptop X"), (4, " laptop x "), (9, "Laptop X Pro"), (1, "Lap")], "id int, name string")
    texts = ["LAPTOP X", "laptop x pro", "Laptop X Prost", "Laptop", " Laptop X Pro with a very long note", "lap top", "", "Laptop  X"]
    got = product_matching.longest_names(spark.createDataFrame([(t,) for t in texts], "t string"), "t", names, "name", "id")
    assert {r.t: r.id for r in got.collect()} == {texts[0]: 4, texts[1]: 9, texts[2]: 4, texts[4]: 9, "lap top": 1}
