"""Learned views of customers and products with Spark ML: value segments of
customers by recency, frequency and amount, and categories for products
whose category is missing."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.sources.tables import Tables


def rfm_features(t: Tables, as_of: date) -> DataFrame:
    """Per customer: days from the last order to ``as_of``, number of orders and total
    amount. Orders dated later (typing errors) or undated do not count, and
    customers without orders are left out."""
    o = t.store_orders.filter(F.col("order_date") <= F.lit(as_of))
    return (o.join(t.store_customers.select("customer_id"), "customer_id")
            .groupBy("customer_id")
            .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"), F.count(F.lit(1)).alias("frequency"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("monetary")))


def customer_value_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7,
                            as_of: date = date(2025, 12, 31)) -> DataFrame:
    """Cluster customers into ``k`` value segments with k-means on standardised
    log recency, log frequency and log amount. Segment 1 has the highest mean
    amount, k the lowest."""
    rfm = rfm_features(Tables(spark, data_dir), as_of)
    feats = rfm.select("*", F.log1p("recency_days").alias("_r"), F.log1p("frequency").alias("_f"),
                       F.log1p(F.greatest("monetary", F.lit(0.0))).alias("_m"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed),
    ]).fit(feats)
    scored = model.transform(feats).select("customer_id", "recency_days", "frequency", "monetary", "_cluster")
    # One row per cluster, so ordering the k clusters in one task is bounded.
    order = (scored.groupBy("_cluster").agg(F.avg("monetary").alias("_mean"))
             .select("_cluster", F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")).alias("segment")))
    return scored.join(F.broadcast(order), "_cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int"))


def product_category_model(labelled: DataFrame):
    """Fit a naive Bayes text classifier from product names to categories."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="_label"),
        RegexTokenizer(inputCol="product_name", outputCol="_words", pattern="[^\\p{L}\\p{N}]+"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 14),
        NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_pred", modelType="multinomial"),
    ]).fit(labelled)


def product_category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn categories from labelled product names and predict one for every
    product whose category is missing."""
    products = Tables(spark, data_dir).products
    labelled = products.filter(F.col("category").isNotNull())
    model = product_category_model(labelled)
    labels = model.stages[0].labels
    scored = model.transform(products.filter(F.col("category").isNull()))
    to_name = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=labels)
    return to_name.transform(scored).select("product_id", "product_name", "predicted_category")
