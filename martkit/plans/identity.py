"""Identity resolution of staged customer records: records that share a
customer id, an email or a phone number belong together, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import clean_email, phone_digits
from martkit.operators.graph import components
from martkit.sources.tables import Tables

# Phone numbers with fewer digits than this never link records.
MIN_PHONE_DIGITS = 8


def identity_keys(stg: DataFrame) -> DataFrame:
    """(row_id, key) links: customer id, trimmed lower-case email (not empty),
    phone digits (at least MIN_PHONE_DIGITS)."""
    email = clean_email("email")
    digits = phone_digits("phone")
    by_id = stg.select("row_id", F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("key"))
    by_email = stg.filter(email.isNotNull() & (email != "")).select("row_id", F.concat(F.lit("e:"), email).alias("key"))
    by_phone = stg.filter(F.length(digits) >= MIN_PHONE_DIGITS).select("row_id", F.concat(F.lit("p:"), digits).alias("key"))
    return by_id.unionAll(by_email).unionAll(by_phone).filter(F.col("key").isNotNull())


def record_groups(stg: DataFrame) -> DataFrame:
    """(row_id, group_id) of each record; group_id is the smallest row_id of its group."""
    return components(stg.select("row_id"), "row_id", identity_keys(stg)).withColumnRenamed("component", "group_id")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged record with its group (smallest row_id of the group) and group size."""
    groups = record_groups(Tables(spark, data_dir).stg_customers)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("row_id", "group_id", "group_size")


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE keys AS (
    SELECT row_id, 'c:' || CAST(customer_id AS VARCHAR) AS k FROM stg_customers
    UNION ALL SELECT row_id, 'e:' || lower(trim(email)) FROM stg_customers
      WHERE email IS NOT NULL AND lower(trim(email)) <> ''
    UNION ALL SELECT row_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM stg_customers
      WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8),
  links AS (SELECT DISTINCT a.row_id AS src, b.row_id AS dst FROM keys a JOIN keys b ON a.k = b.k),
  reach(row_id, label) AS (
    SELECT row_id, row_id FROM stg_customers
    UNION SELECT l.dst, r.label FROM reach r JOIN links l ON r.row_id = l.src),
  g AS (SELECT row_id, MIN(label) AS group_id FROM reach GROUP BY row_id)
SELECT g.row_id, g.group_id, CAST(COUNT(*) OVER (PARTITION BY g.group_id) AS BIGINT) AS group_size FROM g
"""
