"""How long carriers take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import Tables

PERCENTILE = 90


def lead_days(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per shipper and lead time: orders, open and faulty ones, and days in transit.

    ``lead`` counts the days from the order to its last parcel's delivery. It is NULL for orders
    that are still open and for those with a missing or impossible date.
    """
    transit = F.date_diff("delivered_date", "shipped_date")
    sound = F.when(transit >= 0, transit)
    parcels = shipments.groupBy("order_id").agg(
        F.max("delivered_date").alias("delivered"), F.max(F.col("delivered_date").isNull()).alias("open"),
        F.sum(sound).alias("transit_days"), F.count(sound).alias("transits"))
    lead = F.date_diff("delivered", "order_date")
    timed = orders.join(parcels, "order_id").withColumn("lead", F.when(~F.col("open") & (lead >= 0), lead))
    return timed.groupBy("shipper_id", "lead").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("open").alias("open_orders"),
        F.count_if(~F.col("open") & F.col("lead").isNull()).alias("date_errors"),
        F.sum("transit_days").alias("transit_days"), F.sum("transits").alias("transits"))


def shipper_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead and transit times of every shipper, and how many of its orders are still open.

    The percentile is exact: it is read off the number of orders per lead time, so no shipper's
    orders are ever sorted or gathered.
    """
    t = Tables(spark, data_dir)
    days = lead_days(t.store_orders.select("order_id", "shipper_id", "order_date"), t.shipments)
    delivered = F.when(F.col("lead").isNotNull(), F.col("orders"))
    shipper = Window.partitionBy("shipper_id")
    so_far = F.sum(delivered).over(shipper.orderBy(F.col("lead").asc_nulls_first()))
    reached = so_far * 100 >= F.sum(delivered).over(shipper) * PERCENTILE
    report = days.withColumn("reached", F.when(delivered.isNotNull() & reached, F.col("lead"))).groupBy("shipper_id").agg(
        F.sum("orders").alias("shipped_orders"), F.sum("open_orders").alias("open_orders"), F.sum("date_errors").alias("date_errors"),
        F.try_divide(F.sum(F.col("lead") * delivered), F.sum(delivered)).alias("mean_lead_days"),
        F.min("reached").alias("p90_lead_days"), F.try_divide(F.sum("transit_days"), F.sum("transits")).alias("mean_transit_days"))
    return (t.shippers.join(report, "shipper_id", "left").fillna(0, ["shipped_orders", "open_orders", "date_errors"])
            .select("shipper_id", "shipper_name", "shipped_orders", "open_orders", "date_errors", "mean_lead_days", "p90_lead_days",
                    "mean_transit_days"))


SHIPPER_LEAD_TIMES_SQL = """
WITH parcels AS (SELECT order_id, MAX(delivered_date) AS delivered, bool_or(delivered_date IS NULL) AS is_open FROM shipments GROUP BY 1),
timed AS (SELECT o.shipper_id, p.is_open, delivered - o.order_date AS lead FROM store_orders o JOIN parcels p USING (order_id)),
leads AS (SELECT shipper_id, AVG(lead) AS mean_lead_days, CAST(quantile_disc(lead, 0.9) AS INTEGER) AS p90_lead_days
          FROM timed WHERE NOT is_open AND lead >= 0 GROUP BY 1),
counts AS (SELECT shipper_id, COUNT(*) AS shipped_orders, COUNT(*) FILTER (WHERE is_open) AS open_orders,
                  COUNT(*) FILTER (WHERE NOT is_open AND (lead IS NULL OR lead < 0)) AS date_errors FROM timed GROUP BY 1),
transit AS (SELECT o.shipper_id, AVG(s.delivered_date - s.shipped_date) AS mean_transit_days
            FROM shipments s JOIN store_orders o USING (order_id) WHERE s.delivered_date >= s.shipped_date GROUP BY 1)
SELECT s.shipper_id, s.shipper_name, COALESCE(shipped_orders, 0) AS shipped_orders, COALESCE(open_orders, 0) AS open_orders,
       COALESCE(date_errors, 0) AS date_errors, mean_lead_days, p90_lead_days, mean_transit_days
FROM shippers s LEFT JOIN counts USING (shipper_id) LEFT JOIN leads USING (shipper_id) LEFT JOIN transit USING (shipper_id)
"""
