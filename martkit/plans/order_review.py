"""Orders that look mistyped or fraudulent against the habits of their customer and product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import Tables

# Weight of the overall habit, in orders, beside a customer's or product's own.
PRIOR_ORDERS = 5


def _with_surprise(orders: DataFrame, key: str, overall: DataFrame, name: str) -> DataFrame:
    """Standard deviations by which an order's ``_size`` exceeds that of the other orders of ``key``."""
    own = (orders.where(F.col("_size").isNotNull()).groupBy(key)
           .agg(F.count("*").alias("_n"), F.sum("_size").alias("_sum"), F.sum(F.col("_size") ** 2).alias("_squares")))
    weight = F.col("_n") - 1 + PRIOR_ORDERS
    mean = (F.col("_sum") - F.col("_size") + PRIOR_ORDERS * F.col("_mean")) / weight
    square = (F.col("_squares") - F.col("_size") ** 2 + PRIOR_ORDERS * F.col("_square")) / weight
    # The floor keeps an order of two from standing out where all others are of one.
    spread = F.greatest(F.sqrt(F.greatest(square - mean ** 2, F.lit(0.0))), F.lit(0.5))
    return (orders.join(own, key, "left").crossJoin(F.broadcast(overall))
            .withColumn(name, (F.col("_size") - mean) / spread).drop("_n", "_sum", "_squares", "_mean", "_square"))


def find_unusual_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, as_of: date, min_surprise: float = 3.0,
                        price_factor: float = 2.0) -> DataFrame:
    """Orders to check, each with its ``reasons``:

    - 'quantity': far above the other orders of its customer and also of its product, on a log scale,
      so that a bulk buyer or an article sold by the hundred is left alone;
    - 'price': charged ``price_factor`` times more or less per unit than the list price;
    - 'date': dated after ``as_of``;
    - 'customer' or 'product': refers to none that exists.

    ``surprise`` is the lesser of the two distances, in standard deviations. A missing quantity,
    amount or date gives no reason.
    """
    sized = orders.withColumn("_size", F.when(F.col("quantity") > 0, F.log("quantity")))
    overall = sized.agg(F.avg("_size").alias("_mean"), F.avg(F.col("_size") ** 2).alias("_square"))
    judged = _with_surprise(_with_surprise(sized, "customer_id", overall, "_customer"), "product_id", overall, "_product")
    known = (judged.join(customers.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
             .join(products.select("product_id", "price", F.lit(True).alias("_listed")), "product_id", "left"))
    surprise = F.when(F.col("_size").isNotNull(), F.least("_customer", "_product"))
    charged = F.col("total_amount") / (F.col("quantity") * F.col("price"))
    signs: dict[str, Column] = {
        "quantity": (surprise >= min_surprise) | (F.col("quantity") <= 0),
        "price": (F.col("quantity") > 0) & (F.col("price") > 0) & ((charged > price_factor) | (charged < 1 / price_factor)),
        "date": F.col("order_date") > F.lit(as_of),
        "customer": F.col("_known").isNull(),
        "product": F.col("_listed").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(sign, reason) for reason, sign in signs.items()]))
    return (known.select("order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount",
                         F.round(surprise, 3).alias("surprise"), reasons.alias("reasons")).where(F.size("reasons") > 0))


def unusual_orders(spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """Orders of the store that someone should check before they reach the reports."""
    t = Tables(spark, data_dir)
    return find_unusual_orders(t.store_orders, t.store_customers, t.products, as_of)
