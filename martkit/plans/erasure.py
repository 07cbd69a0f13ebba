"""Erase the personal details of customers who stopped buying, while sales reports stay the same."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import join_path, new_run_dir
from martkit.sources.storage import publish, publish_and_read
from martkit.sources.tables import Tables


def _blank(rows: DataFrame, columns: list[str], erased) -> DataFrame:
    return rows.withColumns({c: F.when(~erased, F.col(c)) for c in columns})


def erase_inactive(customers: DataFrame, staged: DataFrame, orders: DataFrame, keep_from: date) -> tuple[DataFrame, DataFrame]:
    """Customer master and staged records without the details of customers last seen before ``keep_from``.

    A missing sign-up or order date counts as recent, so in doubt nothing is erased. No row is
    lost. The master gains ``erased`` and ``staged_records``, the number of staged records cleared.
    """
    since = F.lit(keep_from)
    inactive = (customers.where(F.col("signup_date") < since)
                .join(orders.where(F.col("order_date").isNull() | (F.col("order_date") >= since)), "customer_id", "left_anti")
                .select("customer_id", F.lit(True).alias("_inactive")))
    erased = F.coalesce("_inactive", F.lit(False))
    records = staged.groupBy("customer_id").agg(F.count("*").alias("_records"))
    master = (_blank(customers.join(inactive, "customer_id", "left"), ["customer_name", "gender", "email"], erased)
              .join(records, "customer_id", "left")
              .select(*customers.columns, erased.alias("erased"), F.when(erased, F.coalesce("_records", F.lit(0))).otherwise(0).alias("staged_records")))
    cleared = _blank(staged.join(inactive, "customer_id", "left"), ["full_name", "email", "phone"], erased).select(*staged.columns)
    return master, cleared


def inactive_customer_erasure(spark: SparkSession, data_dir: str, keep_from: date = date(2025, 7, 1), warehouse: str | None = None) -> DataFrame:
    """Store the cleaned customer master and staged records, and return the master."""
    wh = warehouse or new_run_dir(spark, "inactive_customer_erasure")
    t = Tables(spark, data_dir)
    master, staged = erase_inactive(t.store_customers, t.stg_customers, t.store_orders, keep_from)
    publish(staged, join_path(wh, "stg_customers"))
    return publish_and_read(master, join_path(wh, "store_customers"))


INACTIVE_CUSTOMER_ERASURE_SQL = """
WITH seen AS (SELECT customer_id, max(COALESCE(order_date, DATE '9999-01-01')) AS last_order FROM store_orders GROUP BY 1),
c AS (SELECT c.*, greatest(COALESCE(signup_date, DATE '9999-01-01'), last_order) < DATE '2025-07-01' AS erased
      FROM store_customers c LEFT JOIN seen USING (customer_id))
SELECT customer_id, CASE WHEN NOT erased THEN customer_name END AS customer_name, CASE WHEN NOT erased THEN gender END AS gender,
       CASE WHEN NOT erased THEN email END AS email, city, country, region, signup_date, erased,
       CASE WHEN erased THEN (SELECT COUNT(*) FROM stg_customers s WHERE s.customer_id = c.customer_id) ELSE 0 END AS staged_records
FROM c
"""
