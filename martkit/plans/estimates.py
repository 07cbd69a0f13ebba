"""Shares, quantiles, trends and forecasts of sales.

Every figure is an aggregation that Spark reduces per task before the
shuffle: counts per name, a quantile sketch per region, and per-region sums
of (m, y, m*y, y*y) for the least-squares trend, so no region's rows are ever
gathered in one place.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import join_null_safe
from martkit.sources.tables import Tables

# Relative rank accuracy of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def heavy_buyers_approx(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Staged customer names (trimmed, lower-cased) holding at least ``min_share``
    of all sales lines with a name, repeats included.

    Counting per name is exact and distributed, so the share needs no sketch.
    """
    lines = Tables(spark, data_dir).staging_sales
    name = F.lower(F.trim("customer_name"))
    counts = lines.filter(name.isNotNull()).groupBy(name.alias("customer_name")).agg(F.count(F.lit(1)).alias("_n"))
    total = lines.agg(F.count(name).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("customer_name", (F.col("_n") / F.col("_total")).alias("est_share"))
            .filter(F.col("est_share") >= min_share))


HEAVY_BUYERS_APPROX_SQL = """
WITH c AS (SELECT lower(trim(customer_name)) AS customer_name, COUNT(*) AS n FROM staging_sales
           WHERE customer_name IS NOT NULL GROUP BY 1),
     t AS (SELECT COUNT(customer_name) AS total FROM staging_sales)
SELECT customer_name, CAST(n AS DOUBLE) / total AS est_share FROM c, t WHERE CAST(n AS DOUBLE) / total >= 0.01
"""


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per region,
    with the exact number of orders; rank error at most n / QUANTILE_ACCURACY."""
    t = Tables(spark, data_dir)
    o = t.store_orders.filter(F.col("total_amount").isNotNull()).join(t.store_customers, "customer_id")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (o.groupBy("region").agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
            .select("region", "order_count",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def _region_months(t: Tables, start: date, months: int) -> DataFrame:
    """Revenue per (region, month index m), m = 0 for ``start``'s month; only
    months with orders appear."""
    end = date(start.year + (start.month - 1 + months) // 12, (start.month - 1 + months) % 12 + 1, 1)
    o = (t.store_orders.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
                               & F.col("total_amount").isNotNull())
         .join(t.store_customers, "customer_id"))
    m = (F.year("order_date") - start.year) * 12 + F.month("order_date") - start.month
    return o.groupBy("region", m.alias("m")).agg(F.sum("total_amount").cast("double").alias("y"))


def linear_trend(monthly: DataFrame, months: int) -> DataFrame:
    """Least-squares line y = intercept + slope * m over m = 0..months-1 per
    region, months missing from ``monthly`` counting as 0, with r2 (NULL when
    the revenue is constant). Uses only per-region sums of y, m*y and y*y."""
    n = float(months)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sums = monthly.groupBy("region").agg(F.sum("y").alias("sy"), F.sum(F.col("m") * F.col("y")).alias("sxy"),
                                         F.sum(F.col("y") * F.col("y")).alias("syy"),
                                         # Compared as given: float sums of a constant need not cancel out.
                                         ((F.min("y") == F.max("y")) & ((F.count("y") == months) | (F.max("y") == 0))).alias("constant"))
    cxx = sxx - sx * sx / n
    slope = (F.col("sxy") - F.lit(sx) * F.col("sy") / n) / F.lit(cxx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / n
    sst = F.col("syy") - F.col("sy") * F.col("sy") / n
    r2 = F.when(~F.col("constant") & (sst > 0), (slope * slope * F.lit(cxx)) / sst)
    return sums.select("region", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def region_revenue_trend(spark: SparkSession, data_dir: str, start: date = date(2023, 1, 1),
                         months: int = 36) -> DataFrame:
    """Straight-line monthly revenue trend per region over ``months`` months from ``start``."""
    return linear_trend(_region_months(Tables(spark, data_dir), start, months), months)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, start: date = date(2023, 1, 1),
                             months: int = 36, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of revenue per region.

    Trend times season: the per-region straight-line trend, scaled by the
    region's seasonal index for that calendar month (mean ratio of actual to
    trend revenue in that month over the history; 1 where undefined). The
    forecast is never below 0.
    """
    t = Tables(spark, data_dir)
    monthly = _region_months(t, start, months)
    trend = linear_trend(monthly, months)
    regions = trend.select("region")
    grid = regions.crossJoin(F.broadcast(spark.range(months).select(F.col("id").cast("int").alias("m"))))
    history = (join_null_safe(join_null_safe(grid, monthly, ["region", "m"], "left").fillna(0.0, subset=["y"]),
                              trend, ["region"])
               .withColumn("_fit", F.col("intercept") + F.col("slope") * F.col("m"))
               .withColumn("_moy", (F.col("m") + (start.month - 1)) % 12))
    season = (history.filter(F.col("_fit") > 0).groupBy("region", "_moy")
              .agg(F.avg(F.col("y") / F.col("_fit")).alias("_index")))
    future = regions.crossJoin(F.broadcast(
        spark.range(months, months + horizon).select(F.col("id").cast("int").alias("m"))))
    label = F.date_format(F.add_months(F.lit(start), F.col("m")), "yyyy-MM")
    ahead = join_null_safe(future, trend, ["region"]).withColumn("_moy", (F.col("m") + (start.month - 1)) % 12)
    return (join_null_safe(ahead, season, ["region", "_moy"], "left")
            .select("region", label.alias("month"),
                    F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("m"))
                               * F.coalesce(F.col("_index"), F.lit(1.0))).alias("forecast_revenue"),
                    (F.col("intercept") + F.col("slope") * F.col("m")).alias("trend_revenue")))
