"""Stored layouts of the orders table: year-range partitions with a partition
report, reading one partition, and a clustered rewrite."""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.layout import RangePartition, cluster, labels_covering, range_catalog, range_label
from martkit.plans.order_reports import region_category_sales_of
from martkit.session import join_path, new_run_dir
from martkit.sources.storage import current_path, publish, publish_and_read
from martkit.sources.tables import Tables

# Year ranges of the partitioned orders table: below 2025, below 2026, the rest.
ORDER_YEAR_RANGES = [RangePartition("p2024", 2025), RangePartition("p2025", 2026), RangePartition("pmax", None)]
PARTITION_COLUMN = "partition_name"
PARTITION_EXPRESSION = "order_year"

_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount"]


def load_year_partitions(spark: SparkSession, data_dir: str, warehouse: str) -> str:
    """Copy orders into the year-range partitioned table; orders without a date
    go to ``orders_quarantine``. Returns the stored table's folder."""
    o = Tables(spark, data_dir).store_orders
    publish(o.filter(F.col("order_date").isNull()), join_path(warehouse, "orders_quarantine"))
    rows = (o.filter(F.col("order_date").isNotNull()).select(*_ORDER_COLUMNS)
            .withColumn("order_year", F.year("order_date"))
            .withColumn(PARTITION_COLUMN, range_label(F.col("order_year"), ORDER_YEAR_RANGES)))
    table = join_path(warehouse, "orders_partitioned")
    # Range-partitioning on (label, date) spreads a large partition over many
    # balanced tasks (hashing on the label alone would give each label one task)
    # and leaves every file sorted by date, which tightens its statistics.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartitionByRange(n, PARTITION_COLUMN, "order_date", "order_id")
    publish(spread, table, partition_by=[PARTITION_COLUMN], sort_within=[PARTITION_COLUMN, "order_date"])
    return table


def read_partitioned(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, table))


def read_orders_between(spark: SparkSession, table: str, start: date, end: date) -> DataFrame:
    """Orders of the partitioned table dated ``start`` to ``end``. The partition
    label cannot be derived from a date filter by Spark, so the reader adds the
    labels of the year ranges that overlap the dates, which prunes the other
    partitions' folders; the date filter still applies inside them."""
    labels = labels_covering(ORDER_YEAR_RANGES, start.year, end.year)
    return (read_partitioned(spark, table).filter(F.col(PARTITION_COLUMN).isin(labels))
            .filter(F.col("order_date").between(F.lit(start), F.lit(end))))


def orders_year_partition_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Partition the orders by year range, store the partition report, and return the table."""
    wh = warehouse or new_run_dir(spark, "orders_year_partition_load")
    table = load_year_partitions(spark, data_dir, wh)
    stored = read_partitioned(spark, table)
    publish(partition_report(stored), join_path(wh, "partition_report"))
    return stored.select(*_ORDER_COLUMNS, "order_year", PARTITION_COLUMN)


_PARTITIONED_CTE = """
WITH t AS (SELECT order_id, customer_id, product_id, order_date, quantity, total_amount,
                  CAST(year(order_date) AS INTEGER) AS order_year,
                  CASE WHEN year(order_date) < 2025 THEN 'p2024' WHEN year(order_date) < 2026 THEN 'p2025'
                       ELSE 'pmax' END AS partition_name
           FROM store_orders WHERE order_date IS NOT NULL)
"""

ORDERS_YEAR_PARTITION_LOAD_SQL = _PARTITIONED_CTE + "SELECT * FROM t"


def partition_read_one(spark: SparkSession, data_dir: str, partition: str = "p2025",
                       warehouse: str | None = None) -> DataFrame:
    """Read one named partition; the filter on the partition column prunes
    every other partition's directory."""
    wh = warehouse or new_run_dir(spark, "partition_read_one")
    table = load_year_partitions(spark, data_dir, wh)
    return read_partitioned(spark, table).filter(F.col(PARTITION_COLUMN) == partition) \
        .select(*_ORDER_COLUMNS, "order_year", PARTITION_COLUMN)


PARTITION_READ_ONE_SQL = _PARTITIONED_CTE + "SELECT * FROM t WHERE partition_name = 'p2025'"


def partition_report(stored: DataFrame) -> DataFrame:
    """Each declared partition with its row count (0 when empty), expression and bound."""
    spark = stored.sparkSession
    counts = stored.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("table_rows"))
    catalog = range_catalog(spark, ORDER_YEAR_RANGES, PARTITION_EXPRESSION)
    return (catalog.join(F.broadcast(counts), PARTITION_COLUMN, "left")
            .select(PARTITION_COLUMN, F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows"),
                    "partition_expression", "partition_description"))


def partition_row_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows per declared year-range partition of the stored orders table."""
    wh = warehouse or new_run_dir(spark, "partition_row_report")
    table = load_year_partitions(spark, data_dir, wh)
    return partition_report(read_partitioned(spark, table))


PARTITION_ROW_REPORT_SQL = _PARTITIONED_CTE + """
, d AS (SELECT * FROM (VALUES ('p2024', '2025'), ('p2025', '2026'), ('pmax', 'MAXVALUE')) v(partition_name, partition_description))
SELECT d.partition_name, CAST(COUNT(t.order_id) AS BIGINT) AS table_rows, 'order_year' AS partition_expression,
       d.partition_description
FROM d LEFT JOIN t ON t.partition_name = d.partition_name GROUP BY d.partition_name, d.partition_description
"""


def orders_clustered_layout(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the orders with equal (customer_id, product_id) in the same files
    and rows sorted by order_date inside each file; no row changes. The
    previous version stays readable until the rewrite is committed."""
    wh = warehouse or new_run_dir(spark, "orders_clustered_layout")
    o = Tables(spark, data_dir).store_orders
    return publish_and_read(cluster(o, ["customer_id", "product_id"], ["order_date"]), join_path(wh, "store_orders"))


ORDERS_CLUSTERED_LAYOUT_SQL = "SELECT * FROM store_orders"


def region_category_sales_layouts(spark: SparkSession, data_dir: str, start: date = date(2024, 1, 1), end: date = date(2024, 12, 31),
                                  warehouse: str | None = None) -> DataFrame:
    """The sales report of ``start`` to ``end`` over the clustered and the year-partitioned orders.

    Both copies hold the same dated orders, so the reports agree; ``layout_timings`` in the
    warehouse folder records the seconds that each took.
    """
    wh = warehouse or new_run_dir(spark, "region_category_sales_layouts")
    t = Tables(spark, data_dir)
    orders = {"clustered": orders_clustered_layout(spark, data_dir, wh),
              "year_partitioned": read_orders_between(spark, load_year_partitions(spark, data_dir, wh), start, end)}
    seconds = []
    for layout, rows in orders.items():
        begun = time.monotonic()
        report = region_category_sales_of(rows, t.store_customers, t.products, start, end)
        publish(report.select(F.lit(layout).alias("layout"), "*"), join_path(wh, "region_category_sales", layout))
        seconds.append((layout, time.monotonic() - begun))
    publish(spark.createDataFrame(seconds, "layout string, seconds double"), join_path(wh, "layout_timings"))
    return spark.read.parquet(*[current_path(spark, join_path(wh, "region_category_sales", layout)) for layout in orders])


REGION_CATEGORY_SALES_LAYOUTS_SQL = """
WITH r AS (SELECT region, category, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_sales, COUNT(DISTINCT customer_id) AS unique_customers
           FROM store_orders JOIN store_customers USING (customer_id) JOIN products USING (product_id)
           WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY ALL)
SELECT layout, r.* FROM r CROSS JOIN (VALUES ('clustered'), ('year_partitioned')) v(layout)
"""
