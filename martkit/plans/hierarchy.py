"""Reporting lines of the staff hierarchy: every manager above each employee,
and each manager's span of control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.hierarchy import ancestor_pairs
from martkit.sources.tables import Tables


def _chain(t: Tables) -> DataFrame:
    return ancestor_pairs(t.employees, "employee_id", "manager_id")


def employee_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with each manager above them and the level (1 = direct)."""
    t = Tables(spark, data_dir)
    e = t.employees
    names = e.select(F.col("employee_id").alias("manager_id"), F.col("employee_name").alias("manager_name"))
    chain = _chain(t).select(F.col("node").alias("employee_id"), F.col("ancestor").alias("manager_id"),
                             F.col("depth").cast("int").alias("depth"))
    return (chain.join(e.select("employee_id", "employee_name"), "employee_id").join(names, "manager_id")
            .select("employee_id", "employee_name", "manager_id", "manager_name", "depth"))


_CHAIN_CTE = """
WITH RECURSIVE links AS (SELECT e.employee_id, e.manager_id FROM employees e
                         JOIN employees m ON e.manager_id = m.employee_id),
chain(employee_id, manager_id, depth, path) AS (
  SELECT employee_id, manager_id, 1, [employee_id, manager_id] FROM links WHERE manager_id <> employee_id
  UNION ALL
  SELECT c.employee_id, l.manager_id, c.depth + 1, list_append(c.path, l.manager_id)
  FROM chain c JOIN links l ON c.manager_id = l.employee_id
  WHERE NOT list_contains(c.path, l.manager_id))
"""

EMPLOYEE_REPORTING_CHAIN_SQL = _CHAIN_CTE + """
SELECT c.employee_id, e.employee_name, c.manager_id, m.employee_name AS manager_name, CAST(c.depth AS INTEGER) AS depth
FROM chain c JOIN employees e ON c.employee_id = e.employee_id JOIN employees m ON c.manager_id = m.employee_id
"""


def manager_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: direct reports, all reports at any depth, and the deepest level."""
    t = Tables(spark, data_dir)
    e = t.employees
    direct = (e.filter(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("employee_id"))
              .agg(F.count(F.lit(1)).alias("direct_reports")))
    below = (_chain(t).groupBy(F.col("ancestor").alias("employee_id"))
             .agg(F.count_distinct("node").alias("total_reports"), F.max("depth").alias("max_depth")))
    return (e.select("employee_id").join(direct, "employee_id", "left").join(below, "employee_id", "left")
            .select("employee_id",
                    F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
                    F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
                    F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth")))


MANAGER_SPAN_OF_CONTROL_SQL = _CHAIN_CTE + """
, d AS (SELECT manager_id AS employee_id, COUNT(*) AS n FROM employees WHERE manager_id IS NOT NULL GROUP BY 1),
  b AS (SELECT manager_id AS employee_id, COUNT(DISTINCT employee_id) AS n, MAX(depth) AS md FROM chain GROUP BY 1)
SELECT e.employee_id, CAST(COALESCE(d.n, 0) AS BIGINT) AS direct_reports, CAST(COALESCE(b.n, 0) AS BIGINT) AS total_reports,
       CAST(COALESCE(b.md, 0) AS INTEGER) AS max_depth
FROM employees e LEFT JOIN d ON e.employee_id = d.employee_id LEFT JOIN b ON e.employee_id = b.employee_id
"""


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: revenue of the orders they handled and of their whole team
    (themselves and everyone below them at any depth), with the team's order
    count and head count. Orders whose employee is unknown count for nobody;
    NULL amounts count as orders but add no revenue."""
    t = Tables(spark, data_dir)
    e = t.employees
    handled = (t.store_orders.filter(F.col("employee_id").isNotNull())
               .groupBy("employee_id").agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_n")))
    members = (_chain(t).select(F.col("ancestor").alias("lead_id"), F.col("node").alias("employee_id"))
               .unionAll(e.select(F.col("employee_id").alias("lead_id"), "employee_id")))
    team = (members.join(handled, "employee_id", "left").groupBy("lead_id")
            .agg(F.sum("_rev").cast("decimal(18,2)").alias("team_revenue"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("team_orders"),
                 F.count_distinct("employee_id").alias("team_size")))
    return (e.select("employee_id", "employee_name").join(handled, "employee_id", "left")
            .join(team, F.col("employee_id") == F.col("lead_id"))
            .select("employee_id", "employee_name", F.col("_rev").cast("decimal(18,2)").alias("own_revenue"),
                    "team_revenue", "team_orders", "team_size"))


TEAM_SALES_ROLLUP_SQL = _CHAIN_CTE + """
, handled AS (SELECT employee_id, SUM(total_amount) AS rev, COUNT(*) AS n FROM store_orders
              WHERE employee_id IS NOT NULL GROUP BY employee_id),
  members AS (SELECT manager_id AS lead_id, employee_id FROM chain
              UNION ALL SELECT employee_id, employee_id FROM employees),
  team AS (SELECT m.lead_id, CAST(SUM(h.rev) AS DECIMAL(18,2)) AS team_revenue,
                  CAST(COALESCE(SUM(h.n), 0) AS BIGINT) AS team_orders,
                  CAST(COUNT(DISTINCT m.employee_id) AS BIGINT) AS team_size
           FROM members m LEFT JOIN handled h ON m.employee_id = h.employee_id GROUP BY m.lead_id)
SELECT e.employee_id, e.employee_name, CAST(h.rev AS DECIMAL(18,2)) AS own_revenue, t.team_revenue,
       t.team_orders, t.team_size
FROM employees e LEFT JOIN handled h ON e.employee_id = h.employee_id JOIN team t ON e.employee_id = t.lead_id
"""
