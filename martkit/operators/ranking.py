"""Top-k and top-n-per-group.

``top_n_per_group`` filters directly on a rank over a partitioned window;
Spark then inserts a partial group limit before the shuffle, so every task
keeps at most n rows per group and a hot group never reaches one task whole.
``rank_in_bands`` ranks all rows of large groups without storing anything.
``top_k`` is ``orderBy().limit()``, which Spark runs as a per-task top-k
followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import join_null_safe


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rnk", ties: bool = True) -> DataFrame:
    """Rows ranked 1..n within each group; with ``ties`` equal values share a
    rank (gaps after ties) so a group may return more than n rows."""
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).filter(F.col(rank_col) <= n)


def rank_in_bands(df: DataFrame, group: list[str], value: str, width: int, rank_col: str) -> DataFrame:
    """Rank by the number ``value`` within each group, largest first, NULLs last, gaps after ties.

    Each task ranks one band of values, ``width`` wide, and adds the rows of the group's higher
    bands. Nothing is sampled or stored, so the plan can serve as a view.
    """
    banded = df.withColumn("_band", F.floor(F.col(value) / width))
    higher = Window.partitionBy(*group).orderBy(F.col("_band").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    bands = (banded.groupBy(*group, "_band").agg(F.count(F.lit(1)).alias("_n"))
             .select(*group, "_band", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above")))
    in_band = Window.partitionBy(*group, "_band").orderBy(F.col(value).desc_nulls_last())
    ranked = join_null_safe(banded.withColumn(rank_col, F.rank().over(in_band)), bands, [*group, "_band"])
    return ranked.select(*df.columns, (F.col(rank_col) + F.col("_above")).cast("int").alias(rank_col))


def top_k(df: DataFrame, order: list[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first k rows in ``order`` (a total order), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
