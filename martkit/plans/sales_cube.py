"""Stored sales totals at every level of time, place and category, for dashboards that drill down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.money import money_sum
from martkit.session import join_path, new_run_dir
from martkit.sources.storage import publish_and_read
from martkit.sources.tables import Tables

_BUYER = ["customer_id", "region", "country", "city"]
_PERIODS = [[], ["year"], ["year", "month"]]
_PLACES = [[], ["region"], ["region", "country"], ["region", "country", "city"]]


def _level(*columns: str):
    """The finest of ``columns``, listed from coarse to fine, that a row is grouped by; 'all' if none."""
    level = F.lit("all")
    for c in columns:
        level = F.when(F.grouping(c) == 0, c).otherwise(level)
    return level


def sales_cube(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, sales and distinct buyers for all combinations of period, place and category levels.

    A buyer lives in one place, so buyers add up over places, though not over periods or categories.
    Rows are therefore reduced to one per buyer for the six period and category levels only; the
    place levels then count those rows, and no distinct count has to carry all 24 combinations.
    Places join the reduced rows, so that tasks hold short keys while they count buyers.
    """
    bought = (orders.join(products.select("product_id", "category"), "product_id")
              .groupBy("customer_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category")
              .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("sales")))
    times = [period + category for period in _PERIODS for category in ([], ["category"])]
    levels = (bought.groupingSets([[F.col(c) for c in ["customer_id"] + level] for level in times], "customer_id", "year", "month", "category")
              .agg(_level("year", "month").alias("period_level"), _level("category").alias("category_level"),
                   F.sum("orders").alias("orders"), F.sum("sales").alias("sales")))
    # A customer listed twice counts once as a buyer, though each entry matches the orders.
    homes = customers.groupBy(*_BUYER).agg(F.count("*").cast("int").alias("entries"))
    buyers = levels.join(homes, "customer_id").withColumns({c: F.col(c) * F.col("entries") for c in ("orders", "sales")})
    time = ["period_level", "category_level", "year", "month", "category"]
    return (buyers.groupingSets([[F.col(c) for c in time + place] for place in _PLACES], *time, "region", "country", "city")
            .agg(_level("region", "country", "city").alias("place_level"), F.sum("orders").alias("orders"),
                 money_sum("sales").alias("total_sales"), F.count("*").alias("unique_customers"))
            .select("period_level", "place_level", "category_level", "year", "month", "region", "country", "city", "category",
                    "orders", "total_sales", "unique_customers"))


def sales_cube_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Compute the cube of all orders with a known customer and product, and store it."""
    t = Tables(spark, data_dir)
    wh = warehouse or new_run_dir(spark, "sales_cube_build")
    return publish_and_read(sales_cube(t.store_orders, t.store_customers, t.products), join_path(wh, "sales_cube"))


SALES_CUBE_BUILD_SQL = """
WITH o AS (SELECT year(order_date) AS year, month(order_date) AS month, region, country, city, category, total_amount, customer_id
           FROM store_orders JOIN store_customers USING (customer_id) JOIN products USING (product_id))
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period_level,
       CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(country) = 0 THEN 'country' WHEN grouping(region) = 0 THEN 'region' ELSE 'all' END AS place_level,
       CASE WHEN grouping(category) = 0 THEN 'category' ELSE 'all' END AS category_level,
       year, month, region, country, city, category, COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_sales, COUNT(DISTINCT customer_id) AS unique_customers
FROM o GROUP BY ROLLUP (year, month), ROLLUP (region, country, city), ROLLUP (category) HAVING COUNT(*) > 0
"""
