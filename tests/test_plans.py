"""Physical plans: filters and columns reach the scan, partitions are pruned,
top-k and top-n stay partial, nothing runs as a Python UDF, and results do
not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from martkit.plans import cleansing, layout, order_reports, rankings, warehouse
from tests.oracle import as_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_columns_reach_the_scan(spark, sf001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(order_reports.region_category_sales(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan
    assert "LessThanOrEqual(order_date,2024-12-31)" in plan
    assert "ReadSchema: struct<customer_id:bigint,product_id:bigint,order_date:date,total_amount:decimal(12,2)>" in plan


def test_partition_read_prunes_directories(spark, sf001, scratch_dir):
    df = layout.partition_read_one(spark, sf001, warehouse=scratch_dir)
    assert "PartitionFilters: [isnotnull(partition_name" in _plan(df)


def test_top_k_is_partial(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(rankings.top_priced_products(spark, sf001))


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    df = rankings.top_customers_per_region(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2


def test_keep_latest_aggregates_partially(spark, sf001):
    text = cleansing.customer_preview_cleanse(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max_by" in text


@pytest.mark.parametrize("query", [
    order_reports.region_category_sales, rankings.product_monthly_growth, rankings.product_moving_average_3m,
    cleansing.customer_preview_cleanse, cleansing.signup_date_quarantine, warehouse.customer_revenue_view,
])
def test_no_python_in_the_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("query", [
    rankings.top_customers_per_region, rankings.product_region_rankings, cleansing.customer_preview_cleanse,
    warehouse.monthly_customer_rank_view, order_reports.customer_product_list,
])
def test_results_do_not_depend_on_partition_count(spark, odd, query):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = as_bag(query(spark, odd).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = as_bag(query(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many
