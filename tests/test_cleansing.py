"""Cleansing jobs against DuckDB twin SQL, plus the hand-checked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.functions import text
from martkit.functions.dates import lenient_date, strict_date
from martkit.plans import cleansing as cl
from tests.oracle import assert_same

CASES = [
    (cl.customer_preview_cleanse, cl.CUSTOMER_PREVIEW_CLEANSE_SQL),
    (cl.customer_dimension_build, cl.CUSTOMER_DIMENSION_BUILD_SQL),
    (cl.signup_date_quarantine, cl.SIGNUP_DATE_QUARANTINE_SQL),
    (cl.staging_sales_cleanse, cl.STAGING_SALES_CLEANSE_SQL),
    (cl.product_category_by_pattern, cl.PRODUCT_CATEGORY_BY_PATTERN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)


def test_two_name_cleaners_differ(spark):
    df = spark.createDataFrame([("Mr. SAM LEE",), ("mr.ann  BO",), (None,)], "n string")
    got = df.select(text.preview_name("n").alias("p"), text.dimension_name("n").alias("d")).collect()
    assert [tuple(r) for r in got] == [("Sam Lee", "Sam lee"), ("Ann  Bo", "Mr.ann  bo"), (None, None)]


def test_lenient_and_strict_dates(spark):
    df = spark.createDataFrame([("2021-2-3",), ("2021-02-30",), (" 2021-02-03",), ("02-03-2021",), ("2021/13/01",)], "s string")
    got = [tuple(r) for r in df.select(lenient_date("s"), strict_date("s")).collect()]
    assert got == [(dt.date(2021, 2, 3), None), (None, None), (None, None),
                   (dt.date(2021, 2, 3), dt.date(2021, 2, 3)), (None, None)]


def test_phone_and_code(spark):
    df = spark.createDataFrame([(" NULL ", " U.S."), ("", "usa"), (None, None), ("+66 1", " sgp ")], "p string, c string")
    got = [tuple(r) for r in df.select(text.clean_phone("p"), text.map_country_code("c")).collect()]
    assert got == [(None, "UNKNOWN"), ("", "USA"), (None, "UNKNOWN"), ("+66 1", "SGP")]


def test_delete_keeps_null_outcome(spark):
    rows = [(1, "ann", "x", 0, "1.00"), (2, "bob", "x", None, "2.00"), (3, None, "x", 1, "1.00"), (4, " cy", "Y", 1, None)]
    df = spark.createDataFrame(rows, "sale_id long, customer_name string, product_name string, quantity int, price string") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    got = {r.sale_id: r.customer_name for r in cl.clean_staging_sales(df).collect()}
    assert got == {2: "Bob", 4: " cy"}


def test_dimension_rerun_replaces_with_identical_rows(spark, odd, scratch_dir):
    from martkit.sources.storage import committed_versions
    from tests.oracle import as_bag
    first = as_bag(cl.customer_dimension_build(spark, odd, scratch_dir).collect())
    second = as_bag(cl.customer_dimension_build(spark, odd, scratch_dir).collect())
    assert first == second
    assert committed_versions(spark, f"{scratch_dir}/dim_customers") == [1, 2]
