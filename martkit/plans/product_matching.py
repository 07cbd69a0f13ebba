"""Link free-text product names to catalogue products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import Tables


def _folded(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def longest_names(texts: DataFrame, text: str, catalogue: DataFrame, name: str, id_: str) -> DataFrame:
    """(text, id_): the catalogue entry whose name is the text or starts it, followed by a blank.

    The longest name wins, then the lowest id; case and outer blanks do not count. Each text offers
    its beginnings up to the longest catalogue name, and these meet the names in an equi-join, so
    no text is compared with every entry.
    """
    names = catalogue.groupBy(_folded(name).alias("_name")).agg(F.min(id_).alias(id_)).where("_name is not null")
    longest = names.agg(F.max(F.length("_name")).alias("_longest"))
    # A word that the cut goes through is no beginning, unless the text ends there.
    words = F.split(F.left("_text", F.col("_longest") + 1), " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    whole = F.length("_text") <= F.col("_longest")
    asked = (texts.select(text).withColumn("_text", _folded(text)).crossJoin(F.broadcast(longest))
             .select(text, F.explode(F.when(whole, starts).otherwise(F.slice(starts, 1, F.size(words) - 1))).alias("_name")))
    return asked.join(names, "_name").groupBy(text).agg(F.max_by(id_, F.length("_name")).alias(id_))


def staged_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct product text of the staged orders with its catalogue product, if any, and the
    number of orders that use it."""
    t = Tables(spark, data_dir)
    texts = (t.stg_orders.where("product_name is not null").groupBy("product_name")
             .agg(F.count_distinct("order_id").alias("orders")))
    matched = longest_names(texts, "product_name", t.products, "product_name", "product_id")
    return texts.join(matched, "product_name", "left").select("product_name", "product_id", "orders")


STAGED_PRODUCT_MATCHING_SQL = """
WITH texts AS (SELECT product_name, COUNT(DISTINCT order_id) AS orders FROM stg_orders WHERE product_name IS NOT NULL GROUP BY 1),
names AS (SELECT lower(trim(product_name)) AS name, MIN(product_id) AS product_id FROM products GROUP BY 1),
hits AS (SELECT t.product_name, arg_max(n.product_id, length(n.name)) AS product_id
         FROM texts t JOIN names n ON lower(trim(t.product_name)) = n.name OR starts_with(lower(trim(t.product_name)), n.name || ' ')
         GROUP BY 1)
SELECT product_name, product_id, orders FROM texts LEFT JOIN hits USING (product_name)
"""
