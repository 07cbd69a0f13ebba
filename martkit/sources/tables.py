"""Input tables of the sales warehouse and their declared schemas.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet``. Reads
pass the declared schema, so types are never inferred, and Spark prunes columns
and pushes filters into the Parquet scan from the plan that uses the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.session import join_path

MONEY = T.DecimalType(10, 2)
ORDER_MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "staging_sales": _schema(
        ("sale_id", T.LongType()), ("customer_name", T.StringType()), ("product_name", T.StringType()),
        ("quantity", T.IntegerType()), ("price", MONEY), ("sale_date", T.DateType()),
        ("batch_id", T.LongType()), ("line_no", T.IntegerType()), ("loaded_at", T.TimestampNTZType()),
    ),
    "store_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("employee_id", T.LongType()), ("shipper_id", T.LongType()), ("order_date", T.DateType()),
        ("quantity", T.IntegerType()), ("total_amount", ORDER_MONEY),
    ),
    "store_customers": _schema(
        ("customer_id", T.LongType()), ("customer_name", T.StringType()), ("gender", T.StringType()),
        ("email", T.StringType()), ("city", T.StringType()), ("country", T.StringType()),
        ("region", T.StringType()), ("signup_date", T.DateType()),
    ),
    "stg_customers": _schema(
        ("row_id", T.LongType()), ("customer_id", T.LongType()), ("full_name", T.StringType()),
        ("email", T.StringType()), ("phone", T.StringType()), ("country_code", T.StringType()),
        ("country", T.StringType()), ("signup_date", T.StringType()), ("source_system", T.StringType()),
        ("extracted_at", T.TimestampNTZType()),
    ),
    "stg_orders": _schema(
        ("order_id", T.LongType()), ("order_date", T.DateType()), ("customer_id", T.LongType()),
        ("product_name", T.StringType()), ("quantity", T.IntegerType()), ("price", MONEY),
    ),
    "products": _schema(
        ("product_id", T.LongType()), ("product_code", T.StringType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("brand", T.StringType()), ("price", MONEY),
    ),
    "employees": _schema(
        ("employee_id", T.LongType()), ("employee_name", T.StringType()), ("manager_id", T.LongType()),
        ("hire_date", T.DateType()),
    ),
    "shippers": _schema(("shipper_id", T.LongType()), ("shipper_name", T.StringType())),
    "shipments": _schema(
        ("shipment_id", T.LongType()), ("order_id", T.LongType()), ("shipped_date", T.DateType()),
        ("delivered_date", T.DateType()),
    ),
}

STAGING_SALES_SCHEMA = SCHEMAS["staging_sales"]


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder: ``Tables(spark, d).store_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.data_dir, name)
        return self._read[name]
