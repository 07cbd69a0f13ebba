"""Consecutive numbering and ranking of rows, overall or within groups,
without putting a large group into a single task.

A window whose partition (the whole table, or one group such as a month)
holds many rows sorts that partition in one task. Here rows are
range-partitioned by (group, order) instead, so one group may span many
partitions, and stored once (range bounds are sampled, so the assignment must
not be recomputed). Each partition numbers its own rows and adds what earlier
partitions hold of the same group. The table of offsets has one row per
partition and group present in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import join_null_safe
from martkit.session import checkpoint_dir


def _spread(df: DataFrame, order: list[Column], group: list[str], partitions: int | None) -> DataFrame:
    """``df`` in stored ranges of (group, order), numbered by ``_part``."""
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    return df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def number_rows(df: DataFrame, order: list[Column], name: str = "row_num", start: int = 1,
                partitions: int | None = None, group: list[str] | None = None) -> DataFrame:
    """Add column ``name`` = start, start+1, ... following ``order`` (within
    each ``group`` if given; NULL is a group value).

    ``order`` must be a total order within a group (add a unique tie-breaker),
    otherwise rows that tie may be numbered either way.
    """
    group = group or []
    ranged = _spread(df, order, group, partitions)
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order))
    numbered = join_null_safe(ranged.withColumn("_local", local), offsets, ["_part", *group])
    return (numbered.withColumn(name, (F.col("_off") + F.col("_local") + F.lit(start - 1)).cast("long"))
            .select(*df.columns, name))


def rank_rows(df: DataFrame, value: Column, tie_breakers: list[Column], descending: bool = True,
              row_number_col: str | None = "row_num", rank_col: str | None = "rank_num",
              dense_rank_col: str | None = "dense_rank_num", partitions: int | None = None,
              group: list[str] | None = None) -> DataFrame:
    """Row number, rank (gaps after ties) and dense rank over ``value``,
    overall or within each ``group``.

    NULL values sort last and tie with each other. ``tie_breakers`` decide the
    row number among equal values, so rows that tie may span partitions; the
    offsets then carry the place where their value began.
    """
    group = group or []
    key_order = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_last()
    order = [key_order, *tie_breakers]
    by_value = Window.partitionBy("_part", *group).orderBy(key_order)
    by_row = Window.partitionBy("_part", *group).orderBy(*order)
    ranged = (_spread(df.withColumn("_value", value), order, group, partitions)
              .withColumns({"_rn": F.row_number().over(by_row), "_rk": F.rank().over(by_value),
                            "_dr": F.dense_rank().over(by_value)}))

    # One row per partition and group: its size, its first and last value, and where the last one begins.
    parts = ranged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_dr").alias("_values"), F.max("_rk").alias("_last_rk"),
        F.min_by(F.struct("_value"), "_rn").alias("_lo"), F.max_by(F.struct("_value"), "_rn").alias("_hi"))
    in_order = Window.partitionBy(*group).orderBy("_part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    same_end = Window.partitionBy(*group, "_hi").orderBy("_part")
    parts = (parts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .withColumn("_began", F.min(F.col("_off") + F.col("_last_rk")).over(same_end))
             .withColumn("_goes_on", F.coalesce(F.lag("_hi").over(in_order) == F.col("_lo"), F.lit(False)))
             .withColumn("_carried", F.when(F.col("_goes_on"), F.lag("_began").over(in_order)))
             .withColumn("_dense_off", F.coalesce(F.sum("_values").over(earlier), F.lit(0))
                         - F.sum(F.col("_goes_on").cast("int")).over(in_order)))
    offsets = parts.select("_part", *group, "_off", "_carried", "_dense_off")
    out = join_null_safe(ranged, offsets, ["_part", *group])
    rank = F.when((F.col("_dr") == 1) & F.col("_carried").isNotNull(), F.col("_carried")).otherwise(F.col("_off") + F.col("_rk"))
    named = {row_number_col: F.col("_off") + F.col("_rn"), rank_col: rank, dense_rank_col: F.col("_dense_off") + F.col("_dr")}
    return out.select(*df.columns, *[c.cast("int").alias(n) for n, c in named.items() if n])
