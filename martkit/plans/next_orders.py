"""How likely each customer is to order in a coming month, learned from past months."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import Tables

FEATURES = ["per_month", "last_quarter", "last_month"]


def _months_before(month: date, n: int) -> date:
    at = month.year * 12 + month.month - 1 - n
    return date(at // 12, at % 12 + 1, 1)


def order_habits(orders: DataFrame, customers: DataFrame, month: date) -> DataFrame:
    """Each customer's order habits before ``month`` begins, and whether they order in it."""
    start, end = F.lit(month), F.lit(_months_before(month, -1))
    ordered = F.col("order_date")
    history = orders.where(ordered < start).agg(F.greatest(F.months_between(start, F.min("order_date")), F.lit(1.0)).alias("_months"))
    since = lambda months: F.count(F.when((ordered < start) & (ordered >= F.lit(_months_before(month, months))), 1))
    counts = orders.where(ordered < end).groupBy("customer_id").agg(
        F.count(F.when(ordered < start, 1)).alias("_all"), since(3).alias("_quarter"), since(1).alias("_month"),
        F.max((ordered >= start).cast("int")).alias("_ordered"))
    number = lambda c: F.coalesce(c, F.lit(0))
    # Rates instead of counts, so that months with a longer history compare with earlier ones.
    return customers.select("customer_id").join(counts, "customer_id", "left").crossJoin(F.broadcast(history)).select(
        "customer_id", F.log(number("_all") / F.coalesce("_months", F.lit(1.0)) + 0.02).alias("per_month"),
        F.log1p(number("_quarter")).alias("last_quarter"), F.log1p(number("_month")).alias("last_month"),
        number("_ordered").cast("double").alias("label"))


def next_month_buyers(spark: SparkSession, data_dir: str, month: date = date(2025, 12, 1)) -> DataFrame:
    """The chance that each customer orders in ``month``, and whether they did.

    A logistic regression learns from the month before and from the same month a year earlier, which
    shares the season. Nothing dated in ``month`` or later has a part in the chances.
    """
    t = Tables(spark, data_dir)
    habits = lambda at: order_habits(t.store_orders, t.store_customers, at)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assemble.transform(habits(_months_before(month, 1)).union(habits(_months_before(month, 12))))
    scored = assemble.transform(habits(month))
    if known.isEmpty():
        return scored.select("customer_id", F.lit(0.0).alias("probability"), (F.col("label") == 1).alias("ordered"))
    model = LogisticRegression(regParam=1e-4).fit(known)
    # Rounded, as sums taken in another order differ in the last digits.
    chance = F.round(vector_to_array("probability")[1], 6) if model.numClasses > 1 else F.lit(0.0)
    return model.transform(scored).select("customer_id", chance.alias("probability"), (F.col("label") == 1).alias("ordered"))
