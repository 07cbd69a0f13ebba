"""What customers buy together, and what they may want next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.ranking import top_n_per_group
from martkit.sources.tables import Tables

# Products of one basket are paired block by block, so a huge basket spreads over many tasks.
BLOCK = 64


def basket_lines(orders: DataFrame) -> DataFrame:
    """(customer_id, order_date, product_id) once for each product of a basket: all that one
    customer ordered on one day."""
    return (orders.where("customer_id is not null and order_date is not null and product_id is not null")
            .select("customer_id", "order_date", "product_id").distinct())


def basket_pairs(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, baskets): in how many baskets products a < b occur together.

    A basket is cut into blocks of about ``block`` products. Each block is copied once for every
    block it meets, and only two blocks are ever paired in one place.
    """
    basket = ["customer_id", "order_date"]
    sizes = lines.groupBy(*basket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    placed = (lines.join(sizes, basket).withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*basket, "product_id", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    left = placed.select(*basket, "x", "y", F.col("product_id").alias("a"), F.col("own").alias("own_a"))
    right = placed.select(*basket, "x", "y", F.col("product_id").alias("b"), F.col("own").alias("own_b"))
    # Two blocks meet in one place; products of the same block meet where it meets itself.
    return (left.join(right, [*basket, "x", "y"]).where("a < b and (own_a != own_b or x = y)")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")))


def products_bought_together(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each product, the ``n`` products that most baskets hold with it, ties included.

    ``share`` is the part of the product's baskets that hold the companion too.
    """
    lines = basket_lines(Tables(spark, data_dir).store_orders)
    pairs = basket_pairs(lines)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))).alias("p"), "baskets")
    best = top_n_per_group(both.select("p.*", F.col("baskets").alias("baskets_together")), ["product_id"],
                           [F.col("baskets_together").desc()], n, "rnk")
    held = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    return best.join(held, "product_id").select("product_id", "companion_id", "baskets_together",
                                                (F.col("baskets_together") / F.col("baskets")).alias("share"), "rnk")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT customer_id, order_date, product_id FROM store_orders
               WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT l.product_id, r.product_id AS companion_id, COUNT(*) AS baskets_together
          FROM lines l JOIN lines r ON l.customer_id = r.customer_id AND l.order_date = r.order_date AND l.product_id <> r.product_id
          GROUP BY ALL),
held AS (SELECT product_id, COUNT(*) AS baskets FROM lines GROUP BY ALL)
SELECT product_id, companion_id, baskets_together, CAST(baskets_together AS DOUBLE) / baskets AS share,
       CAST(rank() OVER (PARTITION BY product_id ORDER BY baskets_together DESC) AS INTEGER) AS rnk
FROM pairs JOIN held USING (product_id) QUALIFY rnk <= 3
"""
