"""Incremental load of staged sales batches into a keyed warehouse.

Tables of the warehouse folder:

    staging_sales   lines waiting to be loaded; emptied after a load
    dim_customer    customer_id, customer_name (+ first batch that held the name)
    dim_product     product_id, product_name (+ first batch)
    load_figures    records and sales after each batch, stored before the fact
    fact_changes    what each batch changes in the fact, one version a load; kept on request
    fact_sales      one row per sale_id, partitioned by ranges of sale_id: a load
                    replaces only the ranges that its sales fall in
    load_ledger     batches already applied

Dimensions, figures and ledger only grow: a load writes its new rows and no
old ones. They are stored in the order above, then staging is emptied. A run
that stops part-way is repeated safely: the batches it had begun go first,
alone. Their figures are known, names already keyed keep their keys, and
applying a batch to a fact that holds it already sets the same values. A batch
counts as reported once it is in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.money import TOTAL, money_sum
from martkit.operators import loading as ld
from martkit.operators.joins import join_null_safe
from martkit.operators.ranking import top_k
from martkit.plans.cleansing import clean_staging_sales
from martkit.session import checkpoint_dir, join_path, new_run_dir, run_together
from martkit.sources.storage import RangedTable, committed_versions, empty_table, publish, publish_and_read, read_all_versions, read_or_empty
from martkit.sources.tables import STAGING_SALES_SCHEMA, read_table

# Sale ids of one partition of the fact, about 30 MB of Parquet.
RANGE_WIDTH = 1_000_000


class SalesWarehouse:
    """Paths and current state of the incremental sales warehouse in one folder."""

    def __init__(self, spark: SparkSession, root: str, range_width: int = RANGE_WIDTH, keep_changes: bool = False):
        """``keep_changes`` stores every change of the fact; a warehouse does so from its first load or never."""
        self.spark = spark
        self.root = root
        self.keep_changes = keep_changes
        self.facts = RangedTable(spark, self.path("fact_sales"), ld.FACT_SALES_SCHEMA, range_width)

    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def grown(self, table: str, schema) -> DataFrame:
        return read_all_versions(self.spark, self.path(table), schema)

    @property
    def dim_customer(self) -> DataFrame:
        return self.grown("dim_customer", ld.DIM_CUSTOMER_SCHEMA)

    @property
    def dim_product(self) -> DataFrame:
        return self.grown("dim_product", ld.DIM_PRODUCT_SCHEMA)

    @property
    def fact(self) -> DataFrame:
        return self.facts.read().select(*ld.FACT_COLUMNS)

    @property
    def ledger(self) -> DataFrame:
        return self.grown("load_ledger", ld.LEDGER_SCHEMA)

    @property
    def figures(self) -> DataFrame:
        return self.grown("load_figures", ld.FIGURES_SCHEMA)

    @property
    def report(self) -> DataFrame:
        """Record count and total sales after each applied batch; NULL sales if none has an amount."""
        sales = F.when(F.col("priced") > 0, F.col("sales")).cast(TOTAL)
        return (self.figures.join(self.ledger.select("batch_id"), "batch_id", "left_semi")
                .select("batch_id", "loaded_at", F.col("records").alias("total_records"), sales.alias("total_sales")))

    @property
    def load_order(self) -> DataFrame:
        """(batch_id, loaded_at, load_no): applied batches, numbered from 1 in the order they were applied."""
        # One row per batch, so a plain window numbers them.
        order = Window.orderBy("load", "loaded_at", "batch_id")
        return (self.figures.join(self.ledger.select("batch_id"), "batch_id", "left_semi")
                .select("batch_id", "loaded_at", F.col("load_no").alias("load"))
                .select("batch_id", "loaded_at", F.row_number().over(order).alias("load_no")))

    @property
    def changes(self) -> DataFrame:
        """Every change that applied batches made to the fact."""
        stored = self.grown("fact_changes", ld.CHANGES_SCHEMA)
        return (stored.join(self.load_order.select("batch_id", "load_no"), "batch_id")
                .select("batch_id", "load_no", *ld.CHANGES_SCHEMA.names[1:]))

    @property
    def staging(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("staging_sales"), STAGING_SALES_SCHEMA)


def stage_lines(wh: SalesWarehouse, delivered: DataFrame) -> DataFrame:
    """Put delivered lines of batches not yet applied into the staging table."""
    pending = ld.pending_lines(delivered.select(*STAGING_SALES_SCHEMA.names), wh.ledger)
    return publish_and_read(pending, wh.path("staging_sales"))


def load_lines(wh: SalesWarehouse, lines: DataFrame, after_fact: Callable[[list[int]], None] | None = None,
               batches: DataFrame | None = None) -> None:
    """Apply all pending batches of ``lines`` to the warehouse.

    ``after_fact`` is called with the fact's replaced ranges before the batches are recorded as
    applied, so tables derived from the fact can be brought up to date within the same restartable
    step. ``lines`` is read several times, so it should come from a stored table. ``batches`` has the
    batch_id and loaded_at of every batch in ``lines``; without it they are looked up in the lines.
    """
    begun = wh.figures.join(wh.ledger.select("batch_id"), "batch_id", "left_anti").select("batch_id")
    listed = lines if batches is None else batches
    if not begun.isEmpty():
        _apply(wh, lines, listed.join(begun, "batch_id", "left_semi"), after_fact)
    _apply(wh, lines, listed, after_fact)


def _apply(wh: SalesWarehouse, lines: DataFrame, listed: DataFrame, after_fact: Callable[[list[int]], None] | None) -> None:
    """Apply those batches of ``lines`` that ``listed`` names and the ledger does not."""
    checkpoint_dir(wh.spark)
    batches = ld.numbered_batches(ld.pending_lines(listed, wh.ledger)).checkpoint()
    if batches.isEmpty():
        # Every batch is already applied (a rerun or a redelivery): nothing to write.
        return
    # The join picks the lines, but reads them all; with bounds, Parquet skips most of the batches applied before.
    low, high = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    near = lines.where(F.col("batch_id").between(low, high) | F.col("batch_id").isNull())
    kept = join_null_safe(clean_staging_sales(near), F.broadcast(batches), ["batch_id", "loaded_at"])
    firsts = ld.first_places(kept, wh.facts.range_of("sale_id")).checkpoint()
    # The two dimensions are independent: store their new members side by side, both before the fact.
    run_together(
        lambda: publish(ld.new_members(firsts, batches, wh.dim_customer, "customer_name", "customer_id"), wh.path("dim_customer")),
        lambda: publish(ld.new_members(firsts, batches, wh.dim_product, "product_name", "product_id"), wh.path("dim_product")))
    touched = sorted(r.key_range for r in firsts.where("key_range is not null").select("key_range").collect())
    steps = ld.sale_steps(kept, wh.dim_customer, wh.dim_product, wh.facts.read(touched)).checkpoint()

    figures = wh.figures
    known = figures.agg(F.max_by(F.struct("records", "priced", "sales"), F.struct("load_no", "loaded_at", "batch_id")).alias("f"),
                        F.coalesce(F.max("load_no"), F.lit(0)).alias("load_no")).select("f.*", "load_no")
    new = batches.join(figures.select("batch_id"), "batch_id", "left_anti")
    load_no = F.broadcast(known.select((F.col("load_no") + 1).alias("load_no")))
    publish(ld.batch_figures(steps, new, known).crossJoin(load_no), wh.path("load_figures"))
    if wh.keep_changes:
        # A resumed load whose changes are stored must not compare its lines with a fact that may hold them.
        loads = wh.figures.agg(F.max("load_no")).first()[0]
        if len(committed_versions(wh.spark, wh.path("fact_changes"))) < loads:
            publish(ld.fact_changes(steps, batches), wh.path("fact_changes"))
    wh.facts.replace(ld.next_fact(steps).withColumn(RangedTable.RANGE, wh.facts.range_of("sale_id")))
    if after_fact is not None:
        after_fact(touched)
    publish(batches.select(*ld.LEDGER_SCHEMA.names), wh.path("load_ledger"))


def load_staged(wh: SalesWarehouse, batches: DataFrame | None = None) -> DataFrame:
    """Load everything in the staging table, then empty it; returns the fact. ``batches`` is as in ``load_lines``."""
    load_lines(wh, wh.staging, batches=batches)
    publish(empty_table(wh.spark, STAGING_SALES_SCHEMA), wh.path("staging_sales"))
    return wh.fact


def run_incremental_load(spark: SparkSession, data_dir: str, warehouse: str | None = None, keep_changes: bool = False) -> SalesWarehouse:
    """Stage the delivered lines of ``data_dir``, load them, empty staging."""
    wh = SalesWarehouse(spark, warehouse or new_run_dir(spark, "incremental_sales_load"), keep_changes=keep_changes)
    stage_lines(wh, read_table(spark, data_dir, "staging_sales"))
    load_staged(wh)
    return wh


class Stopped(Exception):
    """A load was stopped on purpose."""


def load_report_after_restart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Drill of a restart: the report per batch of a load that stopped half-way and was resumed.

    The load stops right after the fact of the middle batch is written, before that batch is
    reported or recorded as applied. The report must equal that of a load that never stopped.
    """
    wh = SalesWarehouse(spark, warehouse or new_run_dir(spark, "load_report_after_restart"))
    staged = stage_lines(wh, read_table(spark, data_dir, "staging_sales"))
    checkpoint_dir(spark)
    # One entry per batch, not per line.
    batches = ld.numbered_batches(staged).checkpoint()
    order = [r.batch_id for r in batches.orderBy("place").collect()]
    middle = (len(order) + 1) // 2

    def first(rows: DataFrame, n: int) -> DataFrame:
        return rows.where(F.col("batch_id").isin(order[:n]))

    def stop(_: list[int]) -> None:
        raise Stopped

    load_lines(wh, first(staged, middle - 1), batches=first(batches, middle - 1))
    try:
        load_lines(wh, first(staged, middle), after_fact=stop, batches=first(batches, middle))
    except Stopped:
        load_staged(wh, batches)
    return wh.report.select("batch_id", "total_records", "total_sales")


def incremental_sales_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every staged sales batch in arrival order and return the sales fact."""
    wh = run_incremental_load(spark, data_dir, warehouse)
    return wh.fact.select(*ld.FACT_COLUMNS)


def loaded_customer_dimension(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The customer dimension after all staged batches are loaded."""
    return run_incremental_load(spark, data_dir, warehouse).dim_customer.select("customer_id", "customer_name")


def loaded_product_dimension(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The product dimension after all staged batches are loaded."""
    return run_incremental_load(spark, data_dir, warehouse).dim_product.select("product_id", "product_name")


def loaded_sales_summary(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Record count and total sales of the loaded fact."""
    fact = run_incremental_load(spark, data_dir, warehouse).fact
    return fact.agg(F.count(F.lit(1)).alias("total_records"), money_sum("total_amount").alias("total_sales"))


def loaded_top_customers(spark: SparkSession, data_dir: str, warehouse: str | None = None, k: int = 3) -> DataFrame:
    """The k customers with the largest spend in the loaded fact."""
    wh = run_incremental_load(spark, data_dir, warehouse)
    spent = (wh.fact.join(wh.dim_customer, "customer_id").groupBy("customer_name")
             .agg(money_sum("total_amount").alias("total_spent")))
    return top_k(spent, [F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc()], k) \
        .select("position", "customer_name", "total_spent")


def loaded_product_performance(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue per product of the loaded fact, largest first."""
    wh = run_incremental_load(spark, data_dir, warehouse)
    return (wh.fact.join(wh.dim_product, "product_id").groupBy("product_name")
            .agg(money_sum("total_amount").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), "product_name"))


# DuckDB twin SQL: the final state, computed the way one would by replaying the
# batches: first remaining line of a sale supplies its keys, the last its measures.
LOADED_STATE_CTE = """
WITH kept AS (
  SELECT sale_id, upper(substring(customer_name, 1, 1)) || lower(substring(customer_name, 2)) AS customer_name,
         upper(substring(product_name, 1, 1)) || lower(substring(product_name, 2)) AS product_name,
         quantity, price, sale_date, batch_id, line_no, loaded_at
  FROM staging_sales WHERE NOT COALESCE(quantity <= 0 OR price <= 0 OR customer_name IS NULL, FALSE)),
cfirst AS (SELECT customer_name, min(loaded_at) AS la, arg_min(batch_id, (loaded_at, batch_id)) AS b
           FROM kept GROUP BY customer_name),
dim_customer AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY la, b, customer_name) AS BIGINT) AS customer_id, customer_name FROM cfirst),
pfirst AS (SELECT product_name, min(loaded_at) AS la, arg_min(batch_id, (loaded_at, batch_id)) AS b
           FROM kept WHERE product_name IS NOT NULL GROUP BY product_name),
dim_product AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY la, b, product_name) AS BIGINT) AS product_id, product_name FROM pfirst),
lines AS (SELECT k.*, c.customer_id, p.product_id FROM kept k
          JOIN dim_customer c ON k.customer_name = c.customer_name
          JOIN dim_product p ON k.product_name = p.product_name),
fact AS (SELECT sale_id, f.customer_id, f.product_id, l.quantity, l.price, l.sale_date
         FROM (SELECT sale_id,
                      arg_min({'customer_id': customer_id, 'product_id': product_id}, (loaded_at, batch_id, line_no)) AS f,
                      arg_max({'quantity': quantity, 'price': price, 'sale_date': sale_date}, (loaded_at, batch_id, line_no)) AS l
               FROM lines GROUP BY sale_id)),
fact_sales AS (SELECT sale_id, customer_id, product_id, quantity, price,
                      CAST(quantity * price AS DECIMAL(18,2)) AS total_amount, sale_date FROM fact)
"""

INCREMENTAL_SALES_LOAD_SQL = LOADED_STATE_CTE + "SELECT * FROM fact_sales"
LOADED_CUSTOMER_DIMENSION_SQL = LOADED_STATE_CTE + "SELECT * FROM dim_customer"
LOADED_PRODUCT_DIMENSION_SQL = LOADED_STATE_CTE + "SELECT * FROM dim_product"
LOADED_SALES_SUMMARY_SQL = LOADED_STATE_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS total_records, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_sales FROM fact_sales
"""
LOAD_REPORT_AFTER_RESTART_SQL = LOADED_STATE_CTE + """,
batches AS (SELECT DISTINCT batch_id, loaded_at FROM staging_sales),
states AS (SELECT b.batch_id, l.sale_id,
                  arg_max({'total': CAST(l.quantity * l.price AS DECIMAL(18,2))}, (l.loaded_at, l.batch_id, l.line_no)) AS s
           FROM batches b JOIN lines l ON (l.loaded_at, l.batch_id) <= (b.loaded_at, b.batch_id) GROUP BY 1, 2)
SELECT batch_id, COUNT(sale_id) AS total_records, CAST(SUM(s.total) AS DECIMAL(18,2)) AS total_sales
FROM batches LEFT JOIN states USING (batch_id) GROUP BY 1
"""


def staged_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load does with every staged line, and how often the line was delivered.

    'deleted' lines are invalid and 'no_product' lines name no product. Of the others, the last one
    of a sale is 'current', which is what the fact holds, and earlier ones are 'superseded'.
    """
    lines = read_table(spark, data_dir, "staging_sales")
    invalid = F.coalesce((F.col("quantity") <= 0) | (F.col("price") <= 0) | F.col("customer_name").isNull(), F.lit(False))
    dropped = F.when(invalid, "deleted").when(F.col("product_name").isNull(), "no_product")
    once = lines.groupBy("batch_id", "line_no").agg(
        F.min("sale_id").alias("sale_id"), F.min("loaded_at").alias("loaded_at"), F.min(dropped).alias("dropped"),
        F.count(F.lit(1)).alias("deliveries"))
    place = F.struct("loaded_at", "batch_id", "line_no")
    last = once.where("dropped is null").groupBy("sale_id").agg(F.max(place).alias("_last"))
    outcome = F.coalesce("dropped", F.when(place == F.col("_last"), "current").otherwise("superseded"))
    return once.join(last, "sale_id", "left").select("batch_id", "line_no", "sale_id", "deliveries", outcome.alias("outcome"))


STAGED_LINE_OUTCOMES_SQL = """
WITH once AS (SELECT *, COUNT(*) AS deliveries FROM staging_sales GROUP BY ALL),
judged AS (SELECT *, CASE WHEN quantity <= 0 OR price <= 0 OR customer_name IS NULL THEN 'deleted'
                          WHEN product_name IS NULL THEN 'no_product' END AS dropped FROM once)
SELECT batch_id, line_no, sale_id, deliveries,
       CASE WHEN dropped IS NOT NULL THEN dropped
            WHEN row_number() OVER (PARTITION BY sale_id, dropped ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1 THEN 'current'
            ELSE 'superseded' END AS outcome
FROM judged
"""


def sales_fact_change_feed(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every change that each staged batch makes to the sales fact.

    Applied in the order of ``load_no`` to an empty table, the changes give the fact, so a copy
    elsewhere can follow without a full reload.
    """
    return run_incremental_load(spark, data_dir, warehouse, keep_changes=True).changes


def monthly_sales_restatement(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """How far each month's sales moved after they were first reported.

    A month is reported after the first batch that arrives once the month is over, or after the last
    batch if there is none. A corrected date moves a sale from one month to another. Undated sales
    belong to no month.
    """
    wh = run_incremental_load(spark, data_dir, warehouse, keep_changes=True)
    gone = F.struct(F.trunc("old_sale_date", "month").alias("start"), F.lit(-1).alias("records"), (-F.col("old_total_amount")).alias("sales"))
    come = F.struct(F.trunc("sale_date", "month").alias("start"), F.lit(1).alias("records"), F.col("total_amount").alias("sales"))
    moves = (wh.changes.select("load_no", F.inline(F.array(gone, come))).where("start is not null")
             .groupBy("start", "load_no").agg(F.sum("records").alias("records"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")))

    # The first batch at or after each month's end: one row per batch and month, latest first.
    later = Window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    batches = wh.load_order
    ends = moves.select("start").distinct().select("start", F.add_months("start", 1).cast("timestamp_ntz").alias("at"), F.lit(None).cast("int").alias("load_no"))
    reports = (ends.union(batches.select(F.lit(None).cast("date"), "loaded_at", "load_no"))
               .select("start", F.min("load_no").over(later).alias("report_no")).where("start is not null"))

    reported = F.col("report_no").isNull() | (F.col("load_no") <= F.col("report_no"))
    at_report = lambda c: F.sum(F.when(reported, F.col(c)).otherwise(0))
    return (moves.join(reports, "start").groupBy("start")
            .agg(at_report("records").alias("reported_records"), at_report("sales").cast(TOTAL).alias("reported_sales"),
                 F.sum("records").alias("current_records"), F.sum("sales").cast(TOTAL).alias("current_sales"))
            .where("reported_records > 0 or current_records > 0")
            .select(F.date_format("start", "yyyy-MM").alias("month"), "reported_records", "reported_sales", "current_records", "current_sales",
                    (F.col("current_sales") - F.col("reported_sales")).cast(TOTAL).alias("restated_amount")))


_SALE_STATES_CTE = LOADED_STATE_CTE + """,
batches AS (SELECT batch_id, loaded_at, CAST(row_number() OVER (ORDER BY loaded_at, batch_id) AS INTEGER) AS load_no
            FROM (SELECT DISTINCT batch_id, loaded_at FROM staging_sales)),
states AS (SELECT sale_id, load_no, batch_id, arg_max({'quantity': quantity, 'price': price, 'sale_date': sale_date}, line_no) AS s
           FROM lines JOIN batches USING (batch_id) GROUP BY ALL)
"""
SALES_FACT_CHANGE_FEED_SQL = _SALE_STATES_CTE + """,
steps AS (SELECT *, lag(s) OVER w AS old, row_number() OVER w AS step FROM states WINDOW w AS (PARTITION BY sale_id ORDER BY load_no))
SELECT batch_id, load_no, sale_id, CASE WHEN step = 1 THEN 'insert' ELSE 'update' END AS change, f.customer_id, f.product_id,
       s.quantity, s.price, CAST(s.quantity * s.price AS DECIMAL(18,2)) AS total_amount, s.sale_date,
       CAST(old.quantity * old.price AS DECIMAL(18,2)) AS old_total_amount, old.sale_date AS old_sale_date
FROM steps JOIN fact_sales f USING (sale_id) WHERE step = 1 OR s IS DISTINCT FROM old
"""
# The state of every sale at each month's report, found anew for every month.
MONTHLY_SALES_RESTATEMENT_SQL = _SALE_STATES_CTE + """,
months AS (SELECT DISTINCT date_trunc('month', s.sale_date) AS start FROM states WHERE s.sale_date IS NOT NULL),
reports AS (SELECT start, COALESCE(min(load_no) FILTER (WHERE loaded_at >= start + INTERVAL 1 MONTH), max(load_no)) AS report_no
            FROM months CROSS JOIN batches GROUP BY start),
seen AS (SELECT start, sale_id, arg_max(s, load_no) FILTER (WHERE load_no <= report_no) AS then_, arg_max(s, load_no) AS now_
         FROM reports CROSS JOIN states GROUP BY ALL),
sums AS (SELECT start, COUNT(*) FILTER (WHERE date_trunc('month', then_.sale_date) = start) AS reported_records,
                COALESCE(SUM(then_.quantity * then_.price) FILTER (WHERE date_trunc('month', then_.sale_date) = start), 0) AS reported_sales,
                COUNT(*) FILTER (WHERE date_trunc('month', now_.sale_date) = start) AS current_records,
                COALESCE(SUM(now_.quantity * now_.price) FILTER (WHERE date_trunc('month', now_.sale_date) = start), 0) AS current_sales
         FROM seen GROUP BY start)
SELECT strftime(start, '%Y-%m') AS month, reported_records, CAST(reported_sales AS DECIMAL(18,2)) AS reported_sales, current_records,
       CAST(current_sales AS DECIMAL(18,2)) AS current_sales, CAST(current_sales - reported_sales AS DECIMAL(18,2)) AS restated_amount
FROM sums WHERE reported_records > 0 OR current_records > 0
"""
