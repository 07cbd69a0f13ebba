"""Every report with DuckDB twin SQL returns the same bag of rows as DuckDB,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from martkit.plans import order_reports as orp
from martkit.plans import rankings as rk
from martkit.plans import shop_summaries as ss
from tests.oracle import assert_same

CASES = [
    (ss.sales_overall_summary, ss.SALES_OVERALL_SUMMARY_SQL),
    (ss.product_average_price, ss.PRODUCT_AVERAGE_PRICE_SQL),
    (ss.daily_average_line_revenue, ss.DAILY_AVERAGE_LINE_REVENUE_SQL),
    (ss.product_quantity_having, ss.PRODUCT_QUANTITY_HAVING_SQL),
    (orp.customers_in_city, orp.CUSTOMERS_IN_CITY_SQL),
    (orp.orders_after_date, orp.ORDERS_AFTER_DATE_SQL),
    (orp.products_in_price_range, orp.PRODUCTS_IN_PRICE_RANGE_SQL),
    (orp.products_name_search, orp.PRODUCTS_NAME_SEARCH_SQL),
    (orp.order_customer_products, orp.ORDER_CUSTOMER_PRODUCTS_SQL),
    (orp.customer_employee_full_join, orp.CUSTOMER_EMPLOYEE_FULL_JOIN_SQL),
    (orp.region_sales_totals, orp.REGION_SALES_TOTALS_SQL),
    (orp.region_product_sales, orp.REGION_PRODUCT_SALES_SQL),
    (orp.monthly_sales_totals, orp.MONTHLY_SALES_TOTALS_SQL),
    (orp.customer_product_list, orp.CUSTOMER_PRODUCT_LIST_SQL),
    (orp.customer_spend_vs_mean_order, orp.CUSTOMER_SPEND_VS_MEAN_ORDER_SQL),
    (orp.orders_above_mean_amount, orp.ORDERS_ABOVE_MEAN_AMOUNT_SQL),
    (orp.order_share_of_grand_total, orp.ORDER_SHARE_OF_GRAND_TOTAL_SQL),
    (orp.customer_cohort_retention, orp.CUSTOMER_COHORT_RETENTION_SQL),
    (rk.top_priced_products, rk.TOP_PRICED_PRODUCTS_SQL),
    (rk.top_customers_by_spend, rk.TOP_CUSTOMERS_BY_SPEND_SQL),
    (rk.customer_spend_report, rk.CUSTOMER_SPEND_REPORT_SQL),
    (rk.top_customers_per_region, rk.TOP_CUSTOMERS_PER_REGION_SQL),
    (rk.top_products_per_region, rk.TOP_PRODUCTS_PER_REGION_SQL),
    (rk.product_region_rankings, rk.PRODUCT_REGION_RANKINGS_SQL),
    (rk.region_running_revenue, rk.REGION_RUNNING_REVENUE_SQL),
    (rk.product_moving_average_3m, rk.PRODUCT_MOVING_AVERAGE_3M_SQL),
    (rk.product_monthly_growth, rk.PRODUCT_MONTHLY_GROWTH_SQL),
    (rk.product_growth_rank, rk.PRODUCT_GROWTH_RANK_SQL),
    (rk.monthly_region_rank, rk.MONTHLY_REGION_RANK_SQL),
    (rk.monthly_top_regions, rk.MONTHLY_TOP_REGIONS_SQL),
    (rk.top_selling_products, rk.TOP_SELLING_PRODUCTS_SQL),
    (rk.product_demand_by_region, rk.PRODUCT_DEMAND_BY_REGION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)
