"""Warehouse builds, layouts and checks against DuckDB twin SQL, plus their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import layout as ly
from martkit.plans import quality as q
from martkit.plans import warehouse as wh
from tests.oracle import as_bag, assert_same

CASES = [
    (wh.sales_warehouse_build, wh.SALES_WAREHOUSE_BUILD_SQL),
    (wh.monthly_customer_rank_view, wh.MONTHLY_CUSTOMER_RANK_VIEW_SQL),
    (wh.staging_row_counts, wh.STAGING_ROW_COUNTS_SQL),
    (wh.star_schema_build, wh.STAR_SCHEMA_BUILD_SQL),
    (wh.star_country_month_sales, wh.STAR_COUNTRY_MONTH_SALES_SQL),
    (wh.date_dimension_build, wh.DATE_DIMENSION_BUILD_SQL),
    (wh.product_snowflake_normalize, wh.PRODUCT_SNOWFLAKE_NORMALIZE_SQL),
    (wh.customer_country_snowflake, wh.CUSTOMER_COUNTRY_SNOWFLAKE_SQL),
    (wh.order_totals_backfill, wh.ORDER_TOTALS_BACKFILL_SQL),
    (ly.orders_year_partition_load, ly.ORDERS_YEAR_PARTITION_LOAD_SQL),
    (ly.partition_read_one, ly.PARTITION_READ_ONE_SQL),
    (ly.partition_row_report, ly.PARTITION_ROW_REPORT_SQL),
    (ly.orders_clustered_layout, ly.ORDERS_CLUSTERED_LAYOUT_SQL),
    (q.duplicate_key_check, q.DUPLICATE_KEY_CHECK_SQL),
    (q.orphan_key_check, q.ORPHAN_KEY_CHECK_SQL),
    (q.column_rule_check, q.COLUMN_RULE_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)


def test_star_joins_back(spark, odd):
    from martkit.sources.tables import Tables
    t = Tables(spark, odd)
    s = wh.star_tables(t)
    back = (s["fact_sales"].join(s["dim_customer"].drop("country"), "customer_key").join(s["dim_product"], "product_key")
            .join(s["dim_date"], "date_key").join(s["dim_region"], "region_key")
            .select("order_id", "customer_id", "product_id", F.col("full_date").alias("order_date"),
                    F.col("region_name").alias("region"), "country"))
    direct = (t.store_orders.filter(F.col("order_date").isNotNull()).join(t.store_customers, "customer_id")
              .join(t.products.select("product_id"), "product_id")
              .select("order_id", "customer_id", "product_id", "order_date", "region", "country"))
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_partitions_add_up_and_prune(spark, odd, scratch_dir):
    table = ly.load_year_partitions(spark, odd, scratch_dir)
    stored = ly.read_partitioned(spark, table)
    parts = [stored.filter(F.col("partition_name") == p.name) for p in ly.ORDER_YEAR_RANGES]
    union = parts[0].unionAll(parts[1]).unionAll(parts[2])
    assert union.count() == stored.count() == union.select("order_id").distinct().count()
    plan = parts[1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_name" in plan


def test_refresh_replaces_whole_summary(spark, sf001, scratch_dir):
    first = wh.sales_summary_refresh(spark, sf001, scratch_dir).collect()
    second = wh.sales_summary_refresh(spark, sf001, scratch_dir).collect()
    assert as_bag(first) == as_bag(second)
    assert len(os.listdir(os.path.join(scratch_dir, "mv_sales_summary"))) == 2


def test_labels_covering_and_pruned_read(spark, odd, scratch_dir):
    import datetime as dt
    from martkit.operators.layout import labels_covering
    assert labels_covering(ly.ORDER_YEAR_RANGES, 2024, 2024) == ["p2024"]
    assert labels_covering(ly.ORDER_YEAR_RANGES, 2025, 2030) == ["p2025", "pmax"]
    assert labels_covering(ly.ORDER_YEAR_RANGES, 1990, 2025) == ["p2024", "p2025"]
    table = ly.load_year_partitions(spark, odd, scratch_dir)
    start, end = dt.date(2025, 3, 1), dt.date(2025, 5, 31)
    got = ly.read_orders_between(spark, table, start, end)
    assert "PartitionFilters: [isnotnull(partition_name" in got._jdf.queryExecution().executedPlan().toString()
    from martkit.sources.tables import Tables
    direct = Tables(spark, odd).store_orders.filter(F.col("order_date").between(start, end)).select("order_id")
    assert as_bag(got.select("order_id").collect()) == as_bag(direct.collect())


def test_capstone_build_defines_views_and_counts(spark, odd, scratch_dir):
    from martkit.sources.storage import read_current
    wh.sales_warehouse_build(spark, odd, scratch_dir)
    assert as_bag(spark.table("view_customer_revenue").collect()) == \
        as_bag(wh.customer_revenue_view(spark, odd).collect())
    assert as_bag(spark.table("view_monthly_sales_rank").collect()) == \
        as_bag(wh.monthly_customer_rank_view(spark, odd).collect())
    counts = {r.table_name: r.row_count for r in read_current(spark, f"{scratch_dir}/row_count_check").collect()}
    assert counts == {r.table_name: r.row_count for r in wh.staging_row_counts(spark, odd).collect()}
