"""Reports over the operational store: orders with their customers, products,
handling employees and shippers.

Joins are plain equi-joins; Spark broadcasts a side when its size estimate is
under the broadcast threshold and otherwise shuffles both sides, and adaptive
execution splits a skewed key (such as the key account) across tasks. NULL
keys never match. Lookup tables (products, employees, shippers) are small;
the customer table grows with the data and is never forced into a broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.money import cents, exact_mean_double, money_sum
from martkit.plans.sql_fragments import mean
from martkit.sources.tables import Tables


def _orders_customers(t: Tables, how: str = "inner") -> DataFrame:
    return t.store_orders.join(t.store_customers, "customer_id", how)


# --- filters -----------------------------------------------------------------

def customers_in_city(spark: SparkSession, data_dir: str, city: str = "Bangkok") -> DataFrame:
    """Customers whose city equals ``city`` ignoring case (no trimming; accents count)."""
    c = Tables(spark, data_dir).store_customers
    return c.filter(F.lower("city") == city.lower()).select("customer_id", "customer_name")


CUSTOMERS_IN_CITY_SQL = """
SELECT customer_id, customer_name FROM store_customers WHERE lower(city) = lower('Bangkok')
"""


def orders_after_date(spark: SparkSession, data_dir: str, day: date = date(2025, 10, 3)) -> DataFrame:
    """Orders placed strictly after ``day``; the date filter reaches the Parquet scan."""
    return Tables(spark, data_dir).store_orders.filter(F.col("order_date") > F.lit(day))


ORDERS_AFTER_DATE_SQL = "SELECT * FROM store_orders WHERE order_date > DATE '2025-10-03'"


def products_in_price_range(spark: SparkSession, data_dir: str, lo: str = "10.00", hi: str = "200.00") -> DataFrame:
    """Catalogue products with lo <= price <= hi; NULL prices are left out."""
    p = Tables(spark, data_dir).products
    return p.filter(F.col("price").between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)")))


PRODUCTS_IN_PRICE_RANGE_SQL = "SELECT * FROM products WHERE price BETWEEN 10.00 AND 200.00"


def products_name_search(spark: SparkSession, data_dir: str, word: str = "smart") -> DataFrame:
    """Products whose name contains ``word`` as a substring, ignoring case."""
    p = Tables(spark, data_dir).products
    return p.filter(F.contains(F.lower("product_name"), F.lit(word.lower()))).select("product_id", "product_name")


PRODUCTS_NAME_SEARCH_SQL = """
SELECT product_id, product_name FROM products WHERE contains(lower(product_name), 'smart')
"""


# --- joins -------------------------------------------------------------------

def order_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who ordered what: orders with a known customer and product, with both names."""
    t = Tables(spark, data_dir)
    return (t.store_orders.join(t.store_customers, "customer_id").join(t.products, "product_id")
            .select("order_id", "customer_name", "product_name", t.store_orders["quantity"], "order_date"))


ORDER_CUSTOMER_PRODUCTS_SQL = """
SELECT o.order_id, c.customer_name, p.product_name, o.quantity, o.order_date
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
JOIN products p ON o.product_id = p.product_id
"""


def orders_customer_shipper_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with both a known customer and a known shipper."""
    t = Tables(spark, data_dir)
    return (t.store_orders.join(t.store_customers, "customer_id").join(t.shippers, "shipper_id")
            .select("order_id", "total_amount", "shipper_name", "customer_name"))


def orders_with_shipper_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order, with shipper and customer names where known."""
    t = Tables(spark, data_dir)
    return (t.store_orders.join(t.store_customers, "customer_id", "left").join(t.shippers, "shipper_id", "left")
            .select("order_id", "total_amount", "shipper_name", "customer_name"))


def shippers_with_orders_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipper with each of its orders, and shippers without orders once.

    Shippers are broadcast to the orders, which a right join cannot do: it would
    gather all orders of a shipper in one task. Shippers without orders are added.
    """
    t = Tables(spark, data_dir)
    columns = ["shipper_id", "order_id", "total_amount", "shipper_name", "customer_name"]
    shipped = (t.store_orders.join(t.shippers, "shipper_id")
               .join(t.store_customers, "customer_id", "left").select(columns))
    used = t.store_orders.select("shipper_id").distinct()
    return shipped.unionByName(t.shippers.join(used, "shipper_id", "left_anti"), allowMissingColumns=True).select(columns)

_CUSTOMER_COLS = ["customer_id", "customer_name", "gender", "email", "city", "country", "region", "signup_date"]
_EMPLOYEE_COLS = ["employee_id", "employee_name", "manager_id", "hire_date"]


def customer_employee_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stacked on right join: the union form of a full join, in which
    every matched pair appears twice."""
    t = Tables(spark, data_dir)
    c, e = t.store_customers, t.employees
    cond = c["customer_id"] == e["employee_id"]
    cols = [c[x] for x in _CUSTOMER_COLS] + [e[x] for x in _EMPLOYEE_COLS]
    return c.join(e, cond, "left").select(cols).unionAll(c.join(e, cond, "right").select(cols))


def customer_employee_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """True full outer join: each match once, unmatched rows of both sides kept."""
    t = Tables(spark, data_dir)
    c, e = t.store_customers, t.employees
    cols = [c[x] for x in _CUSTOMER_COLS] + [e[x] for x in _EMPLOYEE_COLS]
    return c.join(e, c["customer_id"] == e["employee_id"], "full").select(cols)


CUSTOMER_EMPLOYEE_FULL_JOIN_SQL = """
SELECT c.*, e.* FROM store_customers c FULL OUTER JOIN employees e ON c.customer_id = e.employee_id
"""


def employee_manager_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the name of their direct manager (self join, one level)."""
    e = Tables(spark, data_dir).employees
    m = e.select(F.col("employee_id").alias("m_id"), F.col("employee_name").alias("manager"))
    return (e.join(m, e["manager_id"] == m["m_id"], "left")
            .select("employee_id", F.col("employee_name").alias("employee"), "manager"))


def orders_without_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known customers whose shipper is missing or unknown (an anti join)."""
    t = Tables(spark, data_dir)
    orphans = t.store_orders.join(t.shippers, "shipper_id", "left_anti")
    return (orphans.join(t.store_customers, "customer_id")
            .select("customer_name", "total_amount", "order_id", F.lit(None).cast("long").alias("shipper_id")))


def order_details_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer, handling employee and shipper where known."""
    t = Tables(spark, data_dir)
    emp = t.employees.select("employee_id", F.col("employee_name").alias("handled_by"))
    return (t.store_orders.join(t.store_customers, "customer_id", "left")
            .join(emp, "employee_id", "left").join(t.shippers, "shipper_id", "left")
            .select("order_id", "customer_name", "handled_by", "shipper_name", "order_date", "total_amount"))


# --- aggregates --------------------------------------------------------------

def region_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per customer region, largest first."""
    t = Tables(spark, data_dir)
    return (_orders_customers(t).groupBy("region")
            .agg(money_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("region").asc_nulls_first()))


REGION_SALES_TOTALS_SQL = """
SELECT c.region, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_sales, CAST(COUNT(*) AS BIGINT) AS order_count
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id GROUP BY c.region
"""


def region_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per (customer region, product name) that occurs."""
    t = Tables(spark, data_dir)
    return (_orders_customers(t).join(t.products, "product_id")
            .groupBy("region", "product_name").agg(money_sum("total_amount").alias("total_sales")))


REGION_PRODUCT_SALES_SQL = """
SELECT c.region, p.product_name, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_sales
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
JOIN products p ON o.product_id = p.product_id GROUP BY c.region, p.product_name
"""


def monthly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per 'yyyy-MM' month; NULL dates form one group."""
    o = Tables(spark, data_dir).store_orders
    return (o.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(money_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("order_count")))


MONTHLY_SALES_TOTALS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_sales,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM store_orders GROUP BY 1
"""


def customer_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id, its distinct ordered product names, sorted, joined with ', '.

    The set per customer is bounded by the catalogue and is deduplicated in
    the partial aggregation before the shuffle.
    """
    t = Tables(spark, data_dir)
    names = F.array_sort(F.collect_set("product_name"))
    return (t.store_orders.join(t.products, "product_id").groupBy("customer_id")
            .agg(names.alias("_names"))
            .select("customer_id", F.array_join("_names", ", ").alias("products"),
                    F.size("_names").cast("long").alias("product_count")))


CUSTOMER_PRODUCT_LIST_SQL = """
SELECT o.customer_id, string_agg(DISTINCT p.product_name, ', ' ORDER BY p.product_name) AS products,
       CAST(COUNT(DISTINCT p.product_name) AS BIGINT) AS product_count
FROM store_orders o JOIN products p ON o.product_id = p.product_id GROUP BY o.customer_id
"""


def _order_mean(t: Tables) -> DataFrame:
    """One row: sum in hundredths and count of the non-null order amounts."""
    return t.store_orders.agg(F.sum(cents("total_amount")).alias("_s"), F.count("total_amount").alias("_c"))


def customer_spend_vs_mean_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer name's total spend beside the mean single-order amount.

    The mean is one aggregate row joined to every group (a one-row broadcast).
    """
    t = Tables(spark, data_dir)
    per_name = _orders_customers(t).groupBy("customer_name").agg(money_sum("total_amount").alias("cus_total_spent"))
    mean = _order_mean(t).select(exact_mean_double("_s", "_c").alias("avg_order_amount"))
    return per_name.crossJoin(F.broadcast(mean))


CUSTOMER_SPEND_VS_MEAN_ORDER_SQL = f"""
SELECT c.customer_name, CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS cus_total_spent,
       (SELECT {mean('total_amount')} FROM store_orders) AS avg_order_amount
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id GROUP BY c.customer_name
"""


def orders_above_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer name, amount) of single orders above the mean order amount.

    amount > sum / count is tested exactly as amount * count > sum in hundredths.
    """
    t = Tables(spark, data_dir)
    m = _order_mean(t)
    above = (_orders_customers(t).crossJoin(F.broadcast(m))
             .filter(cents("total_amount") * F.col("_c") > F.col("_s")))
    return above.select("customer_name", "total_amount").distinct()


ORDERS_ABOVE_MEAN_AMOUNT_SQL = """
SELECT DISTINCT c.customer_name, o.total_amount
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
WHERE CAST(o.total_amount * 100 AS HUGEINT) * (SELECT COUNT(total_amount) FROM store_orders)
      > (SELECT SUM(CAST(total_amount * 100 AS HUGEINT)) FROM store_orders)
"""


def order_share_of_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order beside the grand total of all order amounts."""
    o = Tables(spark, data_dir).store_orders
    total = o.agg(money_sum("total_amount").alias("total_revenue_all"))
    return o.select("order_id", "order_date", "total_amount").crossJoin(F.broadcast(total))


ORDER_SHARE_OF_GRAND_TOTAL_SQL = """
SELECT o.order_id, o.order_date, o.total_amount, t.total_revenue_all
FROM store_orders o CROSS JOIN (SELECT CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue_all FROM store_orders) t
"""


def category_sales(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and distinct buyers per (customer region, product category)."""
    return (orders.join(customers, "customer_id").join(products, "product_id")
            .groupBy("region", "category")
            .agg(money_sum("total_amount").alias("total_sales"),
                 F.count_distinct("customer_id").alias("unique_customers")))


def region_category_sales_of(orders: DataFrame, customers: DataFrame, products: DataFrame,
                             start: date, end: date) -> DataFrame:
    """``category_sales`` of the orders dated ``start`` to ``end``; works on any
    layout of the orders table."""
    return category_sales(orders.filter(F.col("order_date").between(F.lit(start), F.lit(end))), customers, products)


def region_category_sales(spark: SparkSession, data_dir: str, start: date = date(2024, 1, 1),
                          end: date = date(2024, 12, 31)) -> DataFrame:
    """Sales and distinct buyers per (customer region, product category) for orders
    dated ``start`` to ``end`` inclusive.

    The date range is pushed into the Parquet scan of the orders; the distinct
    count is deduplicated per (group, customer) before the final shuffle.
    """
    t = Tables(spark, data_dir)
    return region_category_sales_of(t.store_orders, t.store_customers, t.products, start, end)


def region_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and distinct buyers per (region, category) over all dates.

    The buyer count is exact: a sketch cannot promise exact counts for small
    groups, while the exact count already collapses to distinct
    (group, customer) pairs in every task before the shuffle.
    """
    t = Tables(spark, data_dir)
    return (category_sales(t.store_orders, t.store_customers, t.products)
            .withColumnRenamed("unique_customers", "approx_customers"))


def customer_cohort_retention(spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """Customers grouped by the month of their first order (cohort); for every
    later month with orders, how many of the cohort ordered and what share of
    the cohort that is. Orders of unknown customers, undated orders and those
    dated after ``as_of`` (typing errors) are left out."""
    t = Tables(spark, data_dir)
    months = (t.store_orders.filter(F.col("order_date") <= F.lit(as_of))
              .join(t.store_customers.select("customer_id"), "customer_id")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    cohort_size = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_id")
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(cohort_size, "cohort")
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "active_customers",
                    "cohort_size", (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT o.customer_id, date_trunc('month', o.order_date) AS month
           FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
           WHERE o.order_date <= DATE '2025-12-31'),
     f AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
     s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort),
     a AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
                  COUNT(*) AS active_customers
           FROM m JOIN f ON m.customer_id = f.customer_id GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since, CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort = s.cohort
"""
