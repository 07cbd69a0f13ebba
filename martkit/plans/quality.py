"""Data-quality checks. Each returns a DataFrame of findings; the caller decides
whether to fail a load.

Each check is a union of small aggregations: key checks are grouped counts
filtered to repeats, reference checks are anti joins of non-null child values
against the parent keys, and column rules are counted in one pass per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import Tables

# Columns meant to identify rows: (table, column).
IDENTIFYING_KEYS = [
    ("staging_sales", "sale_id"), ("stg_orders", "order_id"), ("stg_customers", "customer_id"),
    ("store_customers", "customer_id"), ("store_orders", "order_id"), ("store_customers", "customer_name"),
]

# References from a child column to a parent key: (child table, column, parent table, key).
REFERENCES = [
    ("store_orders", "customer_id", "store_customers", "customer_id"),
    ("store_orders", "product_id", "products", "product_id"),
    ("store_orders", "employee_id", "employees", "employee_id"),
    ("store_orders", "shipper_id", "shippers", "shipper_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
]

# Declared column rules: (table, column, rule, limit). Lengths count characters.
COLUMN_RULES = [
    ("stg_customers", "full_name", "length", "100"),
    ("stg_customers", "email", "length", "100"),
    ("stg_customers", "phone", "length", "20"),
    ("stg_customers", "country_code", "length", "10"),
    ("stg_customers", "signup_date", "length", "20"),
    ("staging_sales", "customer_name", "length", "100"),
    ("staging_sales", "product_name", "length", "100"),
    ("stg_orders", "product_name", "length", "100"),
    ("staging_sales", "sale_id", "not_null", None),
    ("stg_orders", "order_id", "not_null", None),
    ("store_orders", "total_amount", "precision", "10,2"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def repeated_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` found in more than one row, plus NULL if any row lacks one."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.filter(F.col(column).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("key_value"), "row_count"))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values and NULLs in the columns meant to identify rows."""
    t = Tables(spark, data_dir)
    return _union([repeated_keys(getattr(t, tb), tb, col) for tb, col in IDENTIFYING_KEYS])


DUPLICATE_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {tb} GROUP BY {col} HAVING {col} IS NULL OR COUNT(*) > 1"
    for tb, col in IDENTIFYING_KEYS)


def orphan_values(child: DataFrame, column: str, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Non-null child values with no parent row, with how many child rows carry each."""
    values = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull())
    return (values.join(parents, column, "left_anti")
            .select(F.lit(name).alias("child"), F.col(column).cast("long").alias("key_value"), "row_count"))


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null reference values that point to no parent row, with their row counts."""
    t = Tables(spark, data_dir)
    return _union([orphan_values(getattr(t, ct), cc, getattr(t, pt), pk, f"{ct}.{cc}")
                   for ct, cc, pt, pk in REFERENCES])


ORPHAN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{ct}.{cc}' AS child, CAST(c.{cc} AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = c.{cc}) "
    f"GROUP BY c.{cc}"
    for ct, cc, pt, pk in REFERENCES)


def _violation(column: str, rule: str, limit: str | None):
    c = F.col(column)
    if rule == "length":
        return F.count_if(F.length(c) > int(limit))
    if rule == "not_null":
        return F.count_if(c.isNull())
    if rule == "precision":
        return F.count_if(c.isNotNull() & c.try_cast(f"decimal({limit})").isNull())
    raise ValueError(f"unknown rule {rule}")


def column_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each declared rule, one aggregation pass per table whose
    single result row is unpivoted into one row per rule; rules without
    violations report 0."""
    t = Tables(spark, data_dir)
    parts = []
    for table in dict.fromkeys(tb for tb, *_ in COLUMN_RULES):
        rules = [(c, r, lim) for tb, c, r, lim in COLUMN_RULES if tb == table]
        findings = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.lit(r).alias("rule"), F.lit(lim).cast("string").alias("limit_value"),
                                      _violation(c, r, lim).cast("long").alias("violations"))
                             for c, r, lim in rules])
        parts.append(getattr(t, table).agg(findings.alias("_f")).select(F.inline("_f")))
    return _union(parts)


def _rule_sql(tb: str, col: str, rule: str, limit: str | None) -> str:
    cond = {"length": f"length({col}) > {limit}", "not_null": f"{col} IS NULL",
            "precision": f"{col} IS NOT NULL AND TRY_CAST({col} AS DECIMAL({limit})) IS NULL"}[rule]
    lim = "NULL" if limit is None else f"'{limit}'"
    return (f"SELECT '{tb}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, CAST({lim} AS VARCHAR) AS limit_value, "
            f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {tb}")


COLUMN_RULE_CHECK_SQL = " UNION ALL ".join(_rule_sql(*r) for r in COLUMN_RULES)
