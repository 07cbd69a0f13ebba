"""Applying ordered load batches of sales lines to a keyed warehouse.

Parquet tables cannot be updated in place, so loading computes the next state
of each table from the current one and the pending lines. Any number of
batches is applied in one set-based pass that gives exactly the result of
applying them one at a time in order of (loaded_at, batch_id):

* a dimension member's key depends only on the first batch that holds its
  name, so new names are keyed by (first batch, name);
* a sale's customer and product keys come from its first line and its
  quantity, price and date from its last line, in (loaded_at, batch_id,
  line_no) order. Lines move once, into ranges of sale_id, where each sale is
  followed from batch to batch, starting with what the fact holds of it;
* running record counts and totals after each batch follow from per-batch
  changes and a running sum over the (few) batches.

A ledger of applied batch ids makes a repeated or resumed load a no-op for
batches already applied; an exact repeat of a line within the pending input
changes nothing because every rule above is insensitive to identical copies.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.money import TOTAL, line_total
from martkit.operators.keys import insert_ignore
from martkit.plans.cleansing import clean_staging_sales

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
    T.StructField("first_batch_id", T.LongType()), T.StructField("first_loaded_at", T.TimestampNTZType()),
])
DIM_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
    T.StructField("first_batch_id", T.LongType()), T.StructField("first_loaded_at", T.TimestampNTZType()),
])
FACT_SALES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("total_amount", TOTAL),
    T.StructField("sale_date", T.DateType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
])
# Figures of the fact after each batch; load_no counts the loads, each of one or more batches.
FIGURES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("records", T.LongType()), T.StructField("priced", T.LongType()), T.StructField("sales", TOTAL),
    T.StructField("load_no", T.LongType()),
])

FACT_COLUMNS = [f.name for f in FACT_SALES_SCHEMA.fields]
# What each batch changed in the fact: the sale's row after the batch, and what it replaced.
CHANGES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("sale_id", T.LongType()), T.StructField("change", T.StringType()),
    *FACT_SALES_SCHEMA.fields[1:], T.StructField("old_total_amount", TOTAL), T.StructField("old_sale_date", T.DateType()),
])


def numbered_batches(lines: DataFrame) -> DataFrame:
    """(batch_id, loaded_at, place) of each batch in ``lines``; ``place`` counts from 1 in the order of application."""
    # One row per batch, so a plain window numbers them.
    order = Window.orderBy("loaded_at", "batch_id")
    return lines.select("batch_id", "loaded_at").distinct().withColumn("place", F.row_number().over(order))


def first_places(lines: DataFrame, fact_range: Column) -> DataFrame:
    """(customer_name, product_name, key_range, place): the first batch with each name and each range of the fact.

    Every row has one of the first three, and ``lines`` are read once for all of them. ``fact_range`` is the
    range of a line's sale; a line without a product changes no sale. ``lines`` carry the ``place`` of their batch."""
    found = ["customer_name", "product_name", "key_range"]
    # The least of plain numbers is found in a hash table; that of (loaded_at, batch_id) would sort all lines by name.
    return (lines.select("customer_name", "product_name", F.when(F.col("product_name").isNotNull(), fact_range).alias("key_range"), "place")
            .groupingSets([[c] for c in found], *found).agg(F.min("place").alias("place")))


def new_members(firsts: DataFrame, batches: DataFrame, dim: DataFrame, name: str, key: str) -> DataFrame:
    """Names of ``firsts`` not yet in ``dim``, keyed above its maximum in order of
    (first batch holding the name, name), with that first batch recorded.

    ``firsts`` comes from ``first_places``, whose places are those of ``batches``."""
    first = (firsts.filter(F.col(name).isNotNull()).join(F.broadcast(batches), "place")
             .select(name, "place", F.col("batch_id").alias("first_batch_id"), F.col("loaded_at").alias("first_loaded_at")))
    keyed = insert_ignore(dim, first, name, key, [F.col("place").asc(), F.col(name).asc()])
    return keyed.select(key, name, "first_batch_id", "first_loaded_at")


def pending_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of batches that the ledger does not list as applied."""
    return lines.join(ledger.select("batch_id"), "batch_id", "left_anti").select(*lines.columns)


def sale_steps(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, before: DataFrame) -> DataFrame:
    """What each sale was before the load and after each batch that holds it.

    ``lines`` carry the ``place`` of their batch, and the dimensions must already hold every name in them.
    ``before`` has the fact's rows, which are a sale's step at place 0. Every step has the ``keys`` of the
    sale's first line, the measures of the last line so far (``now``) and those of the step before it
    (``old``); ``added`` marks a sale's first step and ``latest`` its last.

    Lines move once, into ranges of sale_id. All that follows from the steps needs no other shuffle of sales,
    and a range of the fact is written by the few tasks that hold it.
    """
    columns = ["sale_id", "place", "line_no", "customer_id", "product_id", "quantity", "price", "sale_date"]
    # Products first: there are fewer of them, so if lines must move to find their customer, they carry a short key and no product name.
    keyed = (lines.filter(F.col("product_name").isNotNull())
             .join(dim_product.select("product_name", "product_id"), "product_name")
             .join(dim_customer.select("customer_name", "customer_id"), "customer_name").select(*columns))
    held = before.withColumns({"place": F.lit(0), "line_no": F.lit(0)}).select(*columns)
    per_batch = keyed.union(held).repartitionByRange("sale_id").groupBy("sale_id", "place").agg(
        F.min_by(F.struct("customer_id", "product_id"), "line_no").alias("keys"),
        F.max_by(F.struct("quantity", "price", "sale_date"), "line_no").alias("now"))
    w = Window.partitionBy("sale_id").orderBy("place")
    return per_batch.select("sale_id", "place", F.first("keys").over(w).alias("keys"), "now", F.lag("now").over(w).alias("old"),
                            F.lag("place").over(w).isNull().alias("added"), F.lead("place").over(w).isNull().alias("latest"))


def _total(measures: str) -> F.Column:
    return line_total(F.col(f"{measures}.quantity"), F.col(f"{measures}.price")).cast(TOTAL)


def next_fact(steps: DataFrame) -> DataFrame:
    """The fact after the load: the last of each sale's ``sale_steps``.

    An update replaces quantity, price, total and date, even with NULL; the
    customer and product keys of an existing sale never change.
    """
    return steps.where("latest").select("sale_id", "keys.*", "now.quantity", "now.price", _total("now").alias("total_amount"), "now.sale_date")


def batch_figures(steps: DataFrame, batches: DataFrame, last: DataFrame) -> DataFrame:
    """Records, priced records and their sales in the fact after each of ``batches``.

    ``steps`` comes from ``sale_steps``; ``last`` holds the same figures before the load (one row). Each
    batch adds the change it makes to each sale.
    """
    now, old = _total("now"), _total("old")
    added = steps.where("place > 0").groupBy("place").agg(
        F.sum(F.col("added").cast("int")).alias("records"),
        F.sum(now.isNotNull().cast("int") - old.isNotNull().cast("int")).alias("priced"),
        F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(old, F.lit(0))).alias("sales"))
    # One row per batch: the running sums run over the batch list, which is small.
    run = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    so_far = lambda c: F.sum(F.coalesce(added[c], F.lit(0))).over(run) + F.coalesce(F.col(f"_{c}"), F.lit(0))
    base = last.select(*[F.col(c).alias(f"_{c}") for c in ("records", "priced", "sales")])
    return (batches.join(added, "place", "left").crossJoin(F.broadcast(base))
            .select("batch_id", "loaded_at", so_far("records").cast("long").alias("records"),
                    so_far("priced").cast("long").alias("priced"), so_far("sales").cast(TOTAL).alias("sales")))


def fact_changes(steps: DataFrame, batches: DataFrame) -> DataFrame:
    """The sales that each of ``batches`` adds to the fact ('insert') or alters ('update').

    ``steps`` comes from ``sale_steps``. A batch that repeats what the fact holds alters nothing.
    """
    changed = steps.where("place > 0").where(~F.col("now").eqNullSafe(F.col("old"))).join(F.broadcast(batches), "place")
    return changed.select(
        "batch_id", "sale_id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        "keys.*", "now.quantity", "now.price", _total("now").alias("total_amount"), "now.sale_date",
        _total("old").alias("old_total_amount"), F.col("old.sale_date").alias("old_sale_date"))
