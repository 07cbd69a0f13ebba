"""Streaming loads of staged sales lines.

Delivered batch files land in a folder and are read as a file stream with
the declared staging schema. Progress lives in the query's checkpoint
location, so a restarted query resumes after the last committed micro-batch.

``run_warehouse_stream`` keeps the lines that wait for the rest of their batch
in an ``arrived`` table. A batch may come in any number of files, so a list of
deliveries says how many lines each batch has. Batches are applied once they
and all earlier ones are complete, by
exactly the rules of the batch load (``martkit.plans.sales_load``): the
dimensions are written before the fact, and the load ledger skips batches
already applied, so a micro-batch that is replayed after a failure, or a
batch file delivered twice, changes nothing. Daily totals are kept as
partial sums for each range of the fact: after each micro-batch the partials
of the ranges it replaced are recomputed from the stored fact,
before the batch is recorded as applied. A correction that moves a sale to
another day, or a line that arrives long after its sale day, therefore
updates the right days, and the work per micro-batch follows the ranges it
touches, not the size of the fact.

``run_line_dedup_stream`` delivers each staged line once: Spark's streaming
deduplication keeps the keys already seen in the checkpointed state store,
and the file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from martkit.functions.money import TOTAL
from martkit.operators.loading import pending_lines
from martkit.plans.sales_load import SalesWarehouse, load_lines
from martkit.session import checkpoint_dir, join_path
from martkit.sources.storage import RangedTable, publish_and_read, read_or_empty
from martkit.sources.tables import STAGING_SALES_SCHEMA

# Bytes of the files of a micro-batch, unless their number is given. A backlog of many small files is worked off in few
# steps, each with the fixed cost of a load, and a large one in steps that Spark spreads over its tasks.
TRIGGER_SIZE = 1 << 30

DAILY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()), T.StructField("sales", T.LongType()),
    T.StructField("total_sum", T.DecimalType(28, 2)), T.StructField("priced", T.LongType()),
])


def staged_line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files in ``landing`` and its subfolders, in micro-batches of so many files or of ``TRIGGER_SIZE`` bytes."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", TRIGGER_SIZE)
    return spark.readStream.schema(STAGING_SALES_SCHEMA).option("recursiveFileLookup", True).option(*limit).parquet(landing)


def daily_partials(wh: SalesWarehouse) -> RangedTable:
    """Per fact range and sale_date: sales, sum and count of non-null totals."""
    return RangedTable(wh.spark, wh.path("daily_partials"), DAILY_PARTIAL_SCHEMA, wh.facts.width)


def refresh_daily_partials(wh: SalesWarehouse, ranges: list[int]) -> None:
    """Recompute the daily partial sums of the given fact ranges from the stored fact."""
    daily_partials(wh).replace(
        wh.facts.read(ranges).groupBy(RangedTable.RANGE, "sale_date")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(28,2)").alias("total_sum"),
             F.count("total_amount").alias("priced")).hint("rebalance", RangedTable.RANGE))


def daily_totals(wh: SalesWarehouse) -> DataFrame:
    """Sales and total per sale_date (NULL date is a day), from the partial sums."""
    return (daily_partials(wh).read().groupBy("sale_date")
            .agg(F.sum("sales").cast("long").alias("sales"),
                 F.when(F.sum("priced") > 0, F.sum("total_sum")).cast(TOTAL).alias("total_sales")))


def complete_lines(arrived: DataFrame, deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of the batches not yet applied that are complete, as are all batches before them.

    ``deliveries`` holds (batch_id, loaded_at, n_lines). Lines that arrived twice count once, but both are returned."""
    due = deliveries.join(ledger.select("batch_id"), "batch_id", "left_anti")
    here = arrived.groupBy("batch_id").agg(F.countDistinct("line_no").alias("_here"))
    place = F.struct("loaded_at", "batch_id")
    gap = (due.join(here, "batch_id", "left").where(F.coalesce("_here", F.lit(0)) < F.col("n_lines"))
           .agg(F.min(place).alias("_gap")))
    # Stored, as every reader of the lines asks for it; it has one row per batch.
    ready = due.join(F.broadcast(gap)).where(F.col("_gap").isNull() | (place < F.col("_gap"))).select("batch_id").checkpoint()
    return arrived.join(F.broadcast(ready), "batch_id", "left_semi").select(*STAGING_SALES_SCHEMA.names)


def run_warehouse_stream(spark: SparkSession, landing: str, deliveries: str, warehouse: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> SalesWarehouse:
    """Apply every complete batch among the delivered files to the warehouse, then stop.

    ``deliveries`` is a Parquet table of (batch_id, loaded_at, n_lines); a batch missing from it waits.
    """
    wh = SalesWarehouse(spark, warehouse)
    checkpoint_dir(spark)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # Lines of applied batches leave the table here. Copies stay until then: to the load they are as one.
        waiting = read_or_empty(spark, wh.path("arrived"), STAGING_SALES_SCHEMA).unionByName(batch)
        arrived = publish_and_read(pending_lines(waiting, wh.ledger), wh.path("arrived"))
        lines = complete_lines(arrived, spark.read.parquet(deliveries), wh.ledger)
        load_lines(wh, lines, after_fact=lambda ranges: refresh_daily_partials(wh, ranges))

    query = (staged_line_stream(spark, landing, files_per_trigger).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return wh


def run_line_dedup_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          files_per_trigger: int | None = None, redelivery_window: str | None = None) -> DataFrame:
    """Write each distinct (batch_id, line_no) once to a Parquet table at ``output``.

    By default every key ever seen stays in the state store, so a redelivery
    is caught however late it comes. With ``redelivery_window`` (for example
    ``"7 days"``) keys are kept only that long past the newest ``loaded_at``
    seen, which bounds the state; this is exact when batches arrive in
    ``loaded_at`` order and are redelivered within the window.
    """
    lines = staged_line_stream(spark, landing, files_per_trigger)
    keys = ["batch_id", "line_no"]
    if redelivery_window:
        # Watermarks need a zoned timestamp; the cast keeps the order of loaded_at.
        lines = (lines.withColumn("_arrived", F.col("loaded_at").cast("timestamp"))
                 .withWatermark("_arrived", redelivery_window)
                 .dropDuplicatesWithinWatermark(keys).drop("_arrived"))
    else:
        lines = lines.dropDuplicates(keys)
    query = (lines.writeStream.format("parquet")
             .option("path", output)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # Reading the sink folder honours its commit log, so only committed files count.
    return spark.read.schema(STAGING_SALES_SCHEMA).parquet(output)


def stream_paths(root: str) -> dict[str, str]:
    """Standard layout of one streaming deployment under ``root``."""
    return {name: join_path(root, name) for name in ("landing", "deliveries", "warehouse", "checkpoint", "dedup_out",
                                                     "dedup_checkpoint")}
