"""Customers over time and across systems: a dimension that keeps history, orders keyed to the
details valid on their date, and one merged record per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import lenient_date
from martkit.functions.text import UNKNOWN_CODE, preview_name
from martkit.operators.history import as_of, versions
from martkit.plans.cleansing import CODE_SQL, LENIENT_DATE_SQL, PHONE_SQL, TITLE_WORDS_SQL, cleansed_records
from martkit.plans.identity import CUSTOMER_IDENTITY_GROUPS_SQL, record_groups
from martkit.session import join_path, new_run_dir
from martkit.sources.storage import publish_and_read
from martkit.sources.tables import Tables

DETAILS = ["customer_name", "email", "phone", "country_code"]


def clean_records(staged: DataFrame) -> DataFrame:
    """Every staged customer record with its details cleaned; none is dropped."""
    return cleansed_records(staged, preview_name, lenient_date, "extracted_at")


def customer_versions(staged: DataFrame) -> DataFrame:
    """One version for every change of a customer's cleaned details."""
    return versions(clean_records(staged), ["customer_id"], "extracted_at", "row_id", DETAILS)


def customer_history_dimension(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the customer dimension with history and return it.

    A record that only repeats the current details, or differs in case and outer blanks, opens no
    version. A customer's periods of validity leave no gap and do not overlap.
    """
    wh = warehouse or new_run_dir(spark, "customer_history_dimension")
    return publish_and_read(customer_versions(Tables(spark, data_dir).stg_customers), join_path(wh, "dim_customer_history"))


CLEANED_SQL = f"""
SELECT row_id, customer_id, extracted_at, {TITLE_WORDS_SQL} AS customer_name, lower(trim(email)) AS email,
       {PHONE_SQL} AS phone, {CODE_SQL} AS country_code, {LENIENT_DATE_SQL} AS signup_date
FROM stg_customers
"""

CUSTOMER_VERSIONS_CTE = f"WITH cleaned AS ({CLEANED_SQL})," + """
moments AS (
  SELECT customer_id, extracted_at AS valid_from,
         arg_max({'customer_name': customer_name, 'email': email, 'phone': phone, 'country_code': country_code}, row_id) AS s
  FROM cleaned GROUP BY ALL),
opened AS (
  SELECT * FROM (SELECT *, lag(s) OVER w AS before, row_number() OVER w AS n FROM moments
                 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
  WHERE n = 1 OR s IS DISTINCT FROM before),
history AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, s.customer_name, s.email, s.phone, s.country_code,
         valid_from, lead(valid_from) OVER w AS valid_to
  FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
"""

CUSTOMER_HISTORY_DIMENSION_SQL = CUSTOMER_VERSIONS_CTE + "SELECT * FROM history"


def orders_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer details that were valid at the start of its order date.

    They are NULL for an undated order, an unknown customer, or an order older than the customer's
    first version. A version added later changes no earlier order.
    """
    t = Tables(spark, data_dir)
    orders = t.store_orders.select("order_id", "customer_id", "order_date", "total_amount")
    return as_of(orders, customer_versions(t.stg_customers), ["customer_id"], "order_date",
                 ["version", "customer_name", "country_code"])


ORDERS_AT_CUSTOMER_VERSION_SQL = CUSTOMER_VERSIONS_CTE + """
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, h.version, h.customer_name, h.country_code
FROM store_orders o LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_from <= o.order_date
  AND (h.valid_to IS NULL OR h.valid_to > o.order_date)
"""


def newest_usable(records: DataFrame, group: str, fields: dict[str, F.Column], newest: list[str]) -> DataFrame:
    """Per group, each field from its latest record with a usable value, on its own.

    ``fields`` maps a column to the test that makes a value usable; NULL never is. The aggregation
    keeps one value per field and task, so a group may hold any number of records.
    """
    order = F.struct(*newest)
    return records.groupBy(group).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull() & usable, order)).alias(f) for f, usable in fields.items()],
        F.count(F.lit(1)).alias("record_count"), F.count_distinct("customer_id").alias("customer_count"))


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged record per group of staged records that belong to the same customer.

    Records belong together if they share an id, email or phone, also through others. Each field is
    the newest usable value found anywhere in the group.
    """
    staged = Tables(spark, data_dir).stg_customers
    records = clean_records(staged).join(record_groups(staged), "row_id")
    filled = lambda c: F.trim(c) != ""
    usable = {"customer_name": filled("customer_name"), "email": filled("email"), "phone": filled("phone"),
              "country_code": F.col("country_code") != UNKNOWN_CODE, "signup_date": F.lit(True)}
    return newest_usable(records, "group_id", usable, ["extracted_at", "row_id"])


def _newest_sql(field: str, usable: str) -> str:
    return f"arg_max({field}, (extracted_at, row_id)) FILTER (WHERE {field} IS NOT NULL AND {usable}) AS {field}"


CUSTOMER_GOLDEN_RECORDS_SQL = f"""
SELECT group_id, {_newest_sql("customer_name", "trim(customer_name) <> ''")}, {_newest_sql("email", "trim(email) <> ''")},
       {_newest_sql("phone", "trim(phone) <> ''")}, {_newest_sql("country_code", "country_code <> 'UNKNOWN'")},
       {_newest_sql("signup_date", "TRUE")}, COUNT(*) AS record_count, COUNT(DISTINCT customer_id) AS customer_count
FROM ({CLEANED_SQL}) JOIN ({CUSTOMER_IDENTITY_GROUPS_SQL}) USING (row_id) GROUP BY group_id
"""
