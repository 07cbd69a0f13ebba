"""Ranked and time-series reports: top-k lists, top-n per group, global
rankings, running totals, moving averages and month-over-month growth.

Windows always run on aggregated rows. Top-n filters sit directly on the rank
so Spark applies a partial per-group limit before the shuffle. Rankings over
all rows use ``rank_rows`` / ``number_rows``, which never put an unbounded
table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import month_label, month_start_label
from martkit.functions.money import line_total, money_sum, percent_change
from martkit.operators.numbering import number_rows, rank_rows
from martkit.operators.ranking import top_k, top_n_per_group
from martkit.operators.windows import moving_average, previous_value, running_total
from martkit.plans.sql_fragments import mean_window, percent_change2
from martkit.sources.tables import Tables


def top_priced_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k dearest catalogue products; ties go to the lower product_id."""
    p = Tables(spark, data_dir).products.filter(F.col("price").isNotNull())
    return top_k(p, [F.col("price").desc(), F.col("product_id").asc()], k) \
        .select("position", "product_id", "product_name", "price")


TOP_PRICED_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, product_id) AS INTEGER) AS position, product_id, product_name, price
FROM products WHERE price IS NOT NULL ORDER BY price DESC, product_id LIMIT 5
"""


def _spend_per_name(t: Tables) -> DataFrame:
    return (t.store_orders.join(t.store_customers, "customer_id")
            .groupBy("customer_name").agg(money_sum("total_amount").alias("total_spent")))


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customer names with the largest total order amount."""
    per_name = _spend_per_name(Tables(spark, data_dir))
    return top_k(per_name, [F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc()], k) \
        .select("position", "customer_name", "total_spent")


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (SELECT c.customer_name, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_spent
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id GROUP BY c.customer_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_name) AS INTEGER) AS position,
       customer_name, total_spent
FROM s ORDER BY total_spent DESC NULLS LAST, customer_name LIMIT 5
"""


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer name at list price (price * quantity), numbered
    largest first; the numbering is distributed (``number_rows``)."""
    t = Tables(spark, data_dir)
    spent = (t.store_orders.join(t.store_customers, "customer_id").join(t.products, "product_id")
             .groupBy("customer_name")
             .agg(money_sum(line_total(t.store_orders["quantity"], t.products["price"])).alias("total_spent")))
    numbered = number_rows(spent, [F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc()],
                           name="position")
    return numbered.select(F.col("position").cast("int"), "customer_name", "total_spent")


CUSTOMER_SPEND_REPORT_SQL = """
WITH s AS (SELECT c.customer_name, CAST(SUM(o.quantity * p.price) AS DECIMAL(18,2)) AS total_spent
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           JOIN products p ON o.product_id = p.product_id GROUP BY c.customer_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_name) AS INTEGER) AS position,
       customer_name, total_spent FROM s
"""


def top_customers_per_region(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """In each region, customer names ranked 1..n by revenue, ties included.

    Orders with NULL amounts are excluded; same-named customers of a region merge.
    """
    t = Tables(spark, data_dir)
    revenue = (t.store_orders.filter(F.col("total_amount").isNotNull())
               .join(t.store_customers, "customer_id")
               .groupBy("region", "customer_name")
               .agg(money_sum("total_amount").alias("total_revenue")))
    return top_n_per_group(revenue, ["region"], [F.col("total_revenue").desc()], n, "rnk")


TOP_CUSTOMERS_PER_REGION_SQL = """
WITH r AS (SELECT c.region, c.customer_name, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_revenue
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           WHERE o.total_amount IS NOT NULL GROUP BY c.region, c.customer_name),
     k AS (SELECT *, CAST(RANK() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS INTEGER) AS rnk FROM r)
SELECT region, customer_name, total_revenue, rnk FROM k WHERE rnk <= 3
"""


def top_products_per_region(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """In each region, product names ranked 1..n by revenue, ties included;
    groups whose revenue is NULL are left out."""
    t = Tables(spark, data_dir)
    sales = (t.store_orders.join(t.store_customers, "customer_id").join(t.products, "product_id")
             .groupBy("region", "product_name").agg(money_sum("total_amount").alias("total_sales"))
             .filter(F.col("total_sales").isNotNull()))
    return top_n_per_group(sales, ["region"], [F.col("total_sales").desc()], n, "rnk")


TOP_PRODUCTS_PER_REGION_SQL = """
WITH r AS (SELECT c.region, p.product_name, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_sales
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           JOIN products p ON o.product_id = p.product_id
           GROUP BY c.region, p.product_name HAVING SUM(o.total_amount) IS NOT NULL),
     k AS (SELECT *, CAST(RANK() OVER (PARTITION BY region ORDER BY total_sales DESC) AS INTEGER) AS rnk FROM r)
SELECT region, product_name, total_sales, rnk FROM k WHERE rnk <= 3
"""


def product_region_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, rank and dense rank of every (product, region) revenue total,
    side by side, over all rows (NULL totals last)."""
    t = Tables(spark, data_dir)
    totals = (t.store_orders.join(t.store_customers, "customer_id").join(t.products, "product_id")
              .groupBy("product_name", "region").agg(money_sum("total_amount").alias("total_revenue")))
    ranked = rank_rows(totals, F.col("total_revenue"),
                       [F.col("product_name").asc(), F.col("region").asc_nulls_first()])
    return ranked.select("product_name", "region", "total_revenue", "row_num", "rank_num", "dense_rank_num")


PRODUCT_REGION_RANKINGS_SQL = """
WITH r AS (SELECT p.product_name, c.region, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_revenue
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           JOIN products p ON o.product_id = p.product_id GROUP BY p.product_name, c.region)
SELECT product_name, region, total_revenue,
  CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC, region ASC NULLS FIRST) AS INTEGER) AS row_num,
  CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_num,
  CAST(DENSE_RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS dense_rank_num
FROM r
"""


def region_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region with its running total from the region's first day."""
    t = Tables(spark, data_dir)
    daily = (t.store_orders.filter(F.col("order_date").isNotNull()).join(t.store_customers, "customer_id")
             .groupBy("region", "order_date").agg(money_sum("total_amount").alias("daily_revenue")))
    return running_total(daily, ["region"], "order_date", "daily_revenue", "running_total")


REGION_RUNNING_REVENUE_SQL = """
WITH d AS (SELECT c.region, o.order_date, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS daily_revenue
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           WHERE o.order_date IS NOT NULL GROUP BY c.region, o.order_date)
SELECT region, order_date, daily_revenue,
       CAST(SUM(daily_revenue) OVER (PARTITION BY region ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total
FROM d
"""


def _product_months(t: Tables, label) -> DataFrame:
    return (t.store_orders.filter(F.col("order_date").isNotNull()).join(t.products, "product_id")
            .groupBy("product_name", label("order_date").alias("month"))
            .agg(money_sum("total_amount").alias("_revenue")))


def product_moving_average_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product with the mean of this and the two previous
    months that had sales (rows, not calendar months)."""
    months = _product_months(Tables(spark, data_dir), month_start_label).withColumnRenamed("_revenue", "monthly_revenue")
    return moving_average(months, ["product_name"], "month", "monthly_revenue", "moving_avg_3m", rows_before=2)


PRODUCT_MOVING_AVERAGE_3M_SQL = f"""
WITH m AS (SELECT p.product_name, strftime(o.order_date, '%Y-%m-01') AS month,
                  CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS monthly_revenue
           FROM store_orders o JOIN products p ON o.product_id = p.product_id
           WHERE o.order_date IS NOT NULL GROUP BY p.product_name, 2)
SELECT product_name, month, monthly_revenue,
       {mean_window('monthly_revenue', 'PARTITION BY product_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW')} AS moving_avg_3m
FROM m
"""


def _monthly_growth(t: Tables) -> DataFrame:
    months = _product_months(t, month_label).withColumnRenamed("_revenue", "total_revenue")
    with_prev = previous_value(months, ["product_name"], "month", "total_revenue", "prev_month")
    return with_prev.withColumn("growth_percent", percent_change("total_revenue", "prev_month", 2))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth per product in percent, exact to 2 places;
    the previous month is the product's previous month with sales."""
    return _monthly_growth(Tables(spark, data_dir)).select(
        "product_name", "month", "total_revenue", "prev_month", "growth_percent")


_GROWTH_CTE = f"""
WITH m AS (SELECT p.product_name, strftime(o.order_date, '%Y-%m') AS month,
                  CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_revenue
           FROM store_orders o JOIN products p ON o.product_id = p.product_id
           WHERE o.order_date IS NOT NULL GROUP BY p.product_name, 2),
     l AS (SELECT *, LAG(total_revenue) OVER (PARTITION BY product_name ORDER BY month) AS prev_month FROM m),
     g AS (SELECT product_name, month, total_revenue, prev_month,
                  {percent_change2('total_revenue', 'prev_month')} AS growth_percent FROM l)
"""

PRODUCT_MONTHLY_GROWTH_SQL = _GROWTH_CTE + "SELECT * FROM g"


def product_growth_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by growth within each month; NULL growth ranks after all
    values, tied with each other."""
    g = _monthly_growth(Tables(spark, data_dir))
    w = Window.partitionBy("month").orderBy(F.col("growth_percent").desc_nulls_last())
    return g.select("month", "product_name", "growth_percent", F.rank().over(w).cast("int").alias("growth_rank"))


PRODUCT_GROWTH_RANK_SQL = _GROWTH_CTE + """
SELECT month, product_name, growth_percent,
       CAST(RANK() OVER (PARTITION BY month ORDER BY growth_percent DESC NULLS LAST) AS INTEGER) AS growth_rank
FROM g
"""


def _region_months(t: Tables, positive_only: bool) -> DataFrame:
    o = t.store_orders.filter(F.col("order_date").isNotNull())
    if positive_only:
        o = o.filter(F.col("total_amount") > 0)
    return (o.join(t.store_customers, "customer_id")
            .groupBy(month_label("order_date").alias("month"), "region")
            .agg(money_sum("total_amount").alias("total_revenue")))


def monthly_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer regions ranked by revenue within each 'yyyy-MM' month."""
    m = _region_months(Tables(spark, data_dir), positive_only=False)
    w = Window.partitionBy("month").orderBy(F.col("total_revenue").desc_nulls_last())
    return m.withColumn("region_rank", F.rank().over(w).cast("int"))


MONTHLY_REGION_RANK_SQL = """
WITH m AS (SELECT strftime(o.order_date, '%Y-%m') AS month, c.region,
                  CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_revenue
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, region, total_revenue,
       CAST(RANK() OVER (PARTITION BY month ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS region_rank
FROM m
"""


def monthly_top_regions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top n regions per month by revenue from positive order amounts, ties included."""
    m = _region_months(Tables(spark, data_dir), positive_only=True)
    top = top_n_per_group(m, ["month"], [F.col("total_revenue").desc()], n, "rnk")
    return top.select("region", F.col("month").alias("order_month"), "total_revenue", "rnk")


MONTHLY_TOP_REGIONS_SQL = """
WITH m AS (SELECT c.region, strftime(o.order_date, '%Y-%m') AS order_month,
                  CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_revenue
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           WHERE o.order_date IS NOT NULL AND o.total_amount > 0 GROUP BY 1, 2),
     k AS (SELECT *, CAST(RANK() OVER (PARTITION BY order_month ORDER BY total_revenue DESC) AS INTEGER) AS rnk FROM m)
SELECT region, order_month, total_revenue, rnk FROM k WHERE rnk <= 3
"""


def top_selling_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product names of the staged orders; every staged row counts."""
    sold = (Tables(spark, data_dir).stg_orders.groupBy("product_name")
            .agg(money_sum(line_total("quantity", "price")).alias("total_revenue")))
    return top_k(sold, [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()], k) \
        .select("position", "product_name", "total_revenue")


TOP_SELLING_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS position, product_name, total_revenue
FROM (SELECT product_name, CAST(SUM(quantity * price) AS DECIMAL(18,2)) AS total_revenue FROM stg_orders GROUP BY 1)
WINDOW w AS (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST) QUALIFY position <= 3
"""


def product_demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per region, product and month, with running total and the mean of the last three
    months that had orders."""
    t = Tables(spark, data_dir)
    months = (t.store_orders.where("order_date is not null").join(t.store_customers.select("customer_id", "region"), "customer_id")
              .groupBy("region", "product_id", month_start_label("order_date").alias("month")).agg(F.sum("quantity").alias("units")))
    series = Window.partitionBy("region", "product_id").orderBy("month")
    return months.withColumns({"running_units": F.sum("units").over(series.rowsBetween(Window.unboundedPreceding, 0)),
                               "moving_avg_3m": F.avg("units").over(series.rowsBetween(-2, 0))})


PRODUCT_DEMAND_BY_REGION_SQL = """
WITH m AS (SELECT region, product_id, strftime(order_date, '%Y-%m-01') AS month, CAST(SUM(o.quantity) AS BIGINT) AS units
           FROM store_orders o JOIN store_customers c USING (customer_id) WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT *, CAST(SUM(units) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_units,
       CAST(AVG(units) OVER (w ROWS 2 PRECEDING) AS DOUBLE) AS moving_avg_3m
FROM m WINDOW w AS (PARTITION BY region, product_id ORDER BY month)
"""
