"""Summaries of staged shop orders (``stg_orders``): overall figures, mean
price per product, mean line revenue per day, products above a unit threshold.

Repeated rows of the export are counted each time, as delivered.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.money import cents, exact_mean_double, line_total, money_sum
from martkit.plans.sql_fragments import mean
from martkit.sources.tables import Tables


def sales_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: revenue, mean unit price, price extremes, line count, distinct products."""
    o = Tables(spark, data_dir).stg_orders
    return o.agg(
        money_sum(line_total("quantity", "price")).alias("total_sales"),
        exact_mean_double(F.sum(cents("price")), F.count("price")).alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("product_name").alias("unique_products"),
    )


SALES_OVERALL_SUMMARY_SQL = f"""
SELECT CAST(SUM(quantity * price) AS DECIMAL(18,2)) AS total_sales,
       {mean('price')} AS avg_price,
       MAX(price) AS max_price, MIN(price) AS min_price,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT product_name) AS BIGINT) AS unique_products
FROM stg_orders
"""


def product_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price paid per product name (exact text; NULL name is a group)."""
    o = Tables(spark, data_dir).stg_orders
    return o.groupBy("product_name").agg(
        exact_mean_double(F.sum(cents("price")), F.count("price")).alias("avg_price"))


PRODUCT_AVERAGE_PRICE_SQL = f"""
SELECT product_name, {mean('price')} AS avg_price FROM stg_orders GROUP BY product_name
"""


def daily_average_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line revenue (quantity * price) per order date; the mean per line, not per day."""
    o = Tables(spark, data_dir).stg_orders
    rev = line_total("quantity", "price")
    return o.groupBy("order_date").agg(
        exact_mean_double(F.sum(cents(rev)), F.count(rev)).alias("avg_revenue"))


DAILY_AVERAGE_LINE_REVENUE_SQL = f"""
SELECT order_date, {mean('quantity * price')} AS avg_revenue FROM stg_orders GROUP BY order_date
"""


def product_quantity_having(spark: SparkSession, data_dir: str, day: date = date(2025, 10, 2),
                            min_units: int = 5) -> DataFrame:
    """Products whose units sold after ``day`` exceed ``min_units`` (a HAVING filter)."""
    o = Tables(spark, data_dir).stg_orders
    return (o.filter(F.col("order_date") > F.lit(day))
            .groupBy("product_name")
            .agg(F.sum("quantity").cast("long").alias("total_quantity"))
            .filter(F.col("total_quantity") > min_units))


PRODUCT_QUANTITY_HAVING_SQL = """
SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM stg_orders WHERE order_date > DATE '2025-10-02'
GROUP BY product_name HAVING SUM(quantity) > 5
"""
