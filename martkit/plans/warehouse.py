"""Warehouse builds: the capstone rebuild from staged shop data, the star
schema of the store, snowflake splits, the calendar dimension, derived
columns, and the stored sales summary.

Builders are plain DataFrame functions; jobs that must store tables publish
each one as a complete new version (dimensions before facts), so readers
never see a partial table and a failed run leaves the previous one readable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import date_key, month_label
from martkit.functions.money import line_total, money_sum
from martkit.operators.modeling import calendar_dimension, keyed_dimension, split_out
from martkit.operators.ranking import rank_in_bands, top_k
from martkit.plans.cleansing import categorized_products
from martkit.plans.order_reports import category_sales
from martkit.session import join_path, new_run_dir, run_together
from martkit.sources.storage import publish, publish_and_read
from martkit.sources.tables import Tables

# Monthly revenues within 500 of each other are ranked by one task.
REVENUE_BAND = 500

# --- capstone: staged customers and orders to a small warehouse -------------


def capstone_tables(t: Tables) -> dict[str, DataFrame]:
    """dim_customer, dim_product and fact_sales built from staged shop data."""
    dim_customer = t.stg_customers.select("customer_id", "full_name", "email", "country").distinct()
    dim_product = categorized_products(t.stg_orders)
    fact = (t.stg_orders.filter(F.col("product_name").isNotNull())
            .withColumn("total_amount", line_total("quantity", "price")))
    return {"dim_customer": dim_customer, "dim_product": dim_product, "fact_sales": fact}


def customer_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue per (full_name, country); every customer version counts."""
    return (fact.join(dim_customer, "customer_id").groupBy("full_name", "country")
            .agg(money_sum("total_amount").alias("total_revenue")))


def monthly_customer_rank(fact: DataFrame) -> DataFrame:
    """Customers ranked by revenue within each 'yyyy-MM' month (NULL last).

    A month holds every customer active in it, which grows with the data, so
    it is ranked in bands of revenue rather than in one task per month.
    """
    m = (fact.groupBy(month_label("order_date").alias("month"), "customer_id")
         .agg(money_sum("total_amount").alias("monthly_revenue")))
    return rank_in_bands(m, ["month"], "monthly_revenue", REVENUE_BAND, "rank_in_month")


def row_counts(named: list[tuple[str, DataFrame]]) -> DataFrame:
    """(position, table_name, row_count) for each named table, in list order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(i + 1).alias("position"), F.lit(name).alias("table_name"), "row_count")
             for i, (name, df) in enumerate(named)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def sales_warehouse_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the warehouse from staged customers and orders in one job.

    Stores dim_customer, dim_product and fact_sales, the row-count check table,
    and defines the temporary views ``view_customer_revenue`` and
    ``view_monthly_sales_rank`` over the stored tables. Returns fact_sales.
    """
    wh = warehouse or new_run_dir(spark, "sales_warehouse_build")
    t = Tables(spark, data_dir)
    built = capstone_tables(t)
    names = list(built)
    tables = run_together(*[lambda n=n: publish_and_read(built[n], join_path(wh, n)) for n in names])
    stored = dict(zip(names, tables))
    checks = row_counts([("stg_customers", t.stg_customers), ("dim_customer", stored["dim_customer"]),
                         ("stg_orders", t.stg_orders), ("fact_sales", stored["fact_sales"])])
    publish(checks, join_path(wh, "row_count_check"))
    customer_revenue(stored["fact_sales"], stored["dim_customer"]).createOrReplaceTempView("view_customer_revenue")
    monthly_customer_rank(stored["fact_sales"]).createOrReplaceTempView("view_monthly_sales_rank")
    return stored["fact_sales"]


_CAPSTONE_CTE = """
WITH dim_customer AS (SELECT DISTINCT customer_id, full_name, email, country FROM stg_customers),
     fact_sales AS (SELECT *, CAST(quantity * price AS DECIMAL(18,2)) AS total_amount FROM stg_orders
                    WHERE product_name IS NOT NULL)
"""

SALES_WAREHOUSE_BUILD_SQL = _CAPSTONE_CTE + "SELECT * FROM fact_sales"


def customer_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer full name and country over the capstone warehouse."""
    b = capstone_tables(Tables(spark, data_dir))
    return customer_revenue(b["fact_sales"], b["dim_customer"])


def monthly_customer_rank_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by revenue within each month over the capstone fact."""
    return monthly_customer_rank(capstone_tables(Tables(spark, data_dir))["fact_sales"])


MONTHLY_CUSTOMER_RANK_VIEW_SQL = _CAPSTONE_CTE + """
, m AS (SELECT strftime(order_date, '%Y-%m') AS month, customer_id,
               CAST(SUM(total_amount) AS DECIMAL(18,2)) AS monthly_revenue FROM fact_sales GROUP BY 1, 2)
SELECT month, customer_id, monthly_revenue,
       CAST(RANK() OVER (PARTITION BY month ORDER BY monthly_revenue DESC NULLS LAST) AS INTEGER) AS rank_in_month
FROM m
"""


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the staging tables and the warehouse tables built from them."""
    t = Tables(spark, data_dir)
    b = capstone_tables(t)
    return row_counts([("stg_customers", t.stg_customers), ("dim_customer", b["dim_customer"]),
                       ("stg_orders", t.stg_orders), ("fact_sales", b["fact_sales"])]) \
        .select(F.col("position").cast("int"), "table_name", "row_count")


STAGING_ROW_COUNTS_SQL = _CAPSTONE_CTE + """
SELECT 1 AS position, 'stg_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stg_customers
UNION ALL SELECT 2, 'dim_customer', COUNT(*) FROM dim_customer
UNION ALL SELECT 3, 'stg_orders', COUNT(*) FROM stg_orders
UNION ALL SELECT 4, 'fact_sales', COUNT(*) FROM fact_sales
"""


# --- star schema of the store ------------------------------------------------


def star_tables(t: Tables) -> dict[str, DataFrame]:
    """Customer, product, date and region dimensions and the keyed sales fact.

    Keys number all customers by customer_id, all products by product_id and
    the distinct (region, country) pairs by region then country, NULLs first.
    The fact holds orders whose customer and product exist and whose date is
    not NULL.
    """
    customers = t.store_customers
    dim_customer = keyed_dimension(
        customers.select("customer_id", "customer_name", "gender", "email", "city", "country"),
        "customer_key", [F.col("customer_id").asc()])
    dim_product = keyed_dimension(
        t.products.select("product_id", "product_code", "product_name", "category", "brand", "price"),
        "product_key", [F.col("product_id").asc()])
    dim_region, customer_region = split_out(customers.select("customer_id", "region", "country"),
                                            ["region", "country"], "region_key")
    orders = t.store_orders.filter(F.col("order_date").isNotNull())
    fact = (orders.join(dim_customer.select("customer_id", "customer_key"), "customer_id")
            .join(dim_product.select("product_id", "product_key"), "product_id")
            .join(customer_region, "customer_id")
            .select("order_id", "customer_key", "product_key", date_key("order_date").alias("date_key"),
                    "region_key", "quantity", "total_amount"))
    # Every order date, not only those of kept orders: a superset of the fact's
    # dates from one partially aggregated distinct, without joining the orders again.
    dim_date = calendar_dimension(orders, "order_date")
    return {"dim_customer": dim_customer, "dim_product": dim_product, "dim_date": dim_date,
            "dim_region": dim_region.select("region_key", F.col("region").alias("region_name"), "country"),
            "fact_sales": fact}


def star_schema_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the star schema (dimensions first, then the fact); returns the fact."""
    wh = warehouse or new_run_dir(spark, "star_schema_build")
    built = star_tables(Tables(spark, data_dir))
    run_together(*[lambda n=n: publish(built[n], join_path(wh, n))
                   for n in ("dim_customer", "dim_product", "dim_date", "dim_region")])
    return publish_and_read(built["fact_sales"], join_path(wh, "fact_sales"))


_STAR_CTE = """
WITH dim_customer AS (SELECT ROW_NUMBER() OVER (ORDER BY customer_id) AS customer_key, * FROM store_customers),
     dim_product AS (SELECT ROW_NUMBER() OVER (ORDER BY product_id) AS product_key, * FROM products),
     regions AS (SELECT DISTINCT region, country FROM store_customers),
     dim_region AS (SELECT ROW_NUMBER() OVER (ORDER BY region ASC NULLS FIRST, country ASC NULLS FIRST) AS region_key,
                           region, country FROM regions),
     fact_sales AS (
       SELECT o.order_id, CAST(c.customer_key AS BIGINT) AS customer_key, CAST(p.product_key AS BIGINT) AS product_key,
              CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
              CAST(r.region_key AS BIGINT) AS region_key, o.quantity, o.total_amount
       FROM store_orders o JOIN dim_customer c ON o.customer_id = c.customer_id
       JOIN dim_product p ON o.product_id = p.product_id
       JOIN dim_region r ON c.region IS NOT DISTINCT FROM r.region AND c.country IS NOT DISTINCT FROM r.country
       WHERE o.order_date IS NOT NULL)
"""

STAR_SCHEMA_BUILD_SQL = _STAR_CTE + "SELECT * FROM fact_sales"


def star_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product name from the star schema."""
    s = star_tables(Tables(spark, data_dir))
    return (s["fact_sales"].join(s["dim_product"], "product_key").groupBy("product_name")
            .agg(money_sum("total_amount").alias("total_sales")))


def star_country_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer country and month number (years merged) from the star."""
    s = star_tables(Tables(spark, data_dir))
    dates = s["dim_date"].select("date_key", "month")
    regions = s["dim_region"].select("region_key", "country")
    return (s["fact_sales"].join(regions, "region_key").join(dates, "date_key")
            .groupBy("country", "month").agg(money_sum("total_amount").alias("total_sales")))


STAR_COUNTRY_MONTH_SALES_SQL = _STAR_CTE + """
SELECT r.country, CAST(f.date_key // 100 % 100 AS INTEGER) AS month, CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS total_sales
FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key GROUP BY 1, 2
"""


def star_top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer name with the largest total spending in the star schema."""
    s = star_tables(Tables(spark, data_dir))
    spent = (s["fact_sales"].join(s["dim_customer"], "customer_key").groupBy("customer_name")
             .agg(money_sum("total_amount").alias("total_spent")))
    return top_k(spent, [F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc()], 1) \
        .select("customer_name", "total_spent")


def date_dimension_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the calendar dimension of every date on which an order was placed."""
    wh = warehouse or new_run_dir(spark, "date_dimension_build")
    dim = calendar_dimension(Tables(spark, data_dir).store_orders, "order_date")
    return publish_and_read(dim, join_path(wh, "dim_date"))


DATE_DIMENSION_BUILD_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       strftime(d, '%A') AS weekday
FROM (SELECT DISTINCT order_date AS d FROM store_orders WHERE order_date IS NOT NULL)
"""


# --- snowflake splits --------------------------------------------------------


def product_snowflake_normalize(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Move product category into dim_category; store both tables, return products."""
    wh = warehouse or new_run_dir(spark, "product_snowflake_normalize")
    child, parent = split_out(Tables(spark, data_dir).products, ["category"], "category_key")
    publish(child, join_path(wh, "dim_category"))
    out = parent.select("product_id", "product_code", "product_name", "brand", "price", "category_key")
    return publish_and_read(out, join_path(wh, "dim_product"))


PRODUCT_SNOWFLAKE_NORMALIZE_SQL = """
WITH c AS (SELECT category, ROW_NUMBER() OVER (ORDER BY category ASC NULLS FIRST) AS category_key
           FROM (SELECT DISTINCT category FROM products))
SELECT p.product_id, p.product_code, p.product_name, p.brand, p.price, CAST(c.category_key AS BIGINT) AS category_key
FROM products p JOIN c ON p.category IS NOT DISTINCT FROM c.category
"""


def customer_country_snowflake(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Move customer country into dim_country; store both tables, return customers."""
    wh = warehouse or new_run_dir(spark, "customer_country_snowflake")
    child, parent = split_out(Tables(spark, data_dir).store_customers, ["country"], "country_key")
    publish(child, join_path(wh, "dim_country"))
    out = parent.select("customer_id", "customer_name", "gender", "email", "city", "region", "signup_date",
                        "country_key")
    return publish_and_read(out, join_path(wh, "dim_customer"))


CUSTOMER_COUNTRY_SNOWFLAKE_SQL = """
WITH c AS (SELECT country, ROW_NUMBER() OVER (ORDER BY country ASC NULLS FIRST) AS country_key
           FROM (SELECT DISTINCT country FROM store_customers))
SELECT s.customer_id, s.customer_name, s.gender, s.email, s.city, s.region, s.signup_date,
       CAST(c.country_key AS BIGINT) AS country_key
FROM store_customers s JOIN c ON s.country IS NOT DISTINCT FROM c.country
"""


# --- derived columns and the stored summary ----------------------------------


def order_totals_backfill(spark: SparkSession, data_dir: str, discount: str = "0.10",
                          warehouse: str | None = None) -> DataFrame:
    """Add a discounted list price to products and backfill each order's
    quantity * list price; stores both widened tables."""
    wh = warehouse or new_run_dir(spark, "order_totals_backfill")
    t = Tables(spark, data_dir)
    factor = F.lit(1) - F.lit(Decimal(discount))
    products = t.products.withColumn(
        "discounted_price", F.round(F.col("price") * factor, 2).cast("decimal(10,2)"))
    products = publish_and_read(products, join_path(wh, "products"))
    prices = products.select("product_id", F.col("price").alias("unit_price"), "discounted_price")
    orders = (t.store_orders.join(prices, "product_id", "left")
              .withColumn("computed_total", line_total("quantity", "unit_price")))
    stored = publish_and_read(orders.select(*t.store_orders.columns, "unit_price", "discounted_price",
                                            "computed_total"), join_path(wh, "orders"))
    return stored.select("order_id", "product_id", "quantity", "unit_price", "discounted_price",
                         "computed_total", "total_amount")


ORDER_TOTALS_BACKFILL_SQL = """
SELECT o.order_id, o.product_id, o.quantity, p.price AS unit_price,
       CAST(ROUND(p.price * (1 - 0.10), 2) AS DECIMAL(10,2)) AS discounted_price,
       CAST(o.quantity * p.price AS DECIMAL(18,2)) AS computed_total, o.total_amount
FROM store_orders o LEFT JOIN products p ON o.product_id = p.product_id
"""


def sales_summary(t: Tables) -> DataFrame:
    """Sales and distinct buyers by customer region and product category, all dates."""
    return category_sales(t.store_orders, t.store_customers, t.products)


def sales_summary_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Recompute the summary in full and store it as the next version of
    ``mv_sales_summary``. Distinct counts cannot be updated incrementally by
    adding, so the refresh is always complete."""
    wh = warehouse or new_run_dir(spark, "sales_summary_refresh")
    return publish_and_read(sales_summary(Tables(spark, data_dir)), join_path(wh, "mv_sales_summary"))
