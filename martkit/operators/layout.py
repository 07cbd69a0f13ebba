"""Physical layout of stored tables: year-range partitions and clustering.

Range partitions become directory partitions on a derived label column, so a
filter on the label prunes whole directories at planning time. Clustering
rewrites a table so equal join keys share files and rows are sorted by the
filter column inside each file, which tightens Parquet min/max statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangePartition:
    """A partition holding values below ``upper`` (exclusive); None means no limit."""
    name: str
    upper: int | None


def range_label(value: Column, ranges: list[RangePartition]) -> Column:
    """Name of the first range whose upper bound exceeds ``value``."""
    expr = None
    for r in ranges:
        if r.upper is None:
            expr = F.lit(r.name) if expr is None else expr.otherwise(r.name)
            break
        cond = value < F.lit(r.upper)
        expr = F.when(cond, r.name) if expr is None else expr.when(cond, r.name)
    return expr


def labels_covering(ranges: list[RangePartition], lo: int, hi: int) -> list[str]:
    """Names of the ranges that can hold a value in [lo, hi] (ranges are in
    ascending order, each below its upper bound)."""
    names, lower = [], None
    for r in ranges:
        below_hi = lower is None or lower <= hi
        above_lo = r.upper is None or r.upper > lo
        if below_hi and above_lo:
            names.append(r.name)
        lower = r.upper
    return names


def range_catalog(spark: SparkSession, ranges: list[RangePartition], expression: str) -> DataFrame:
    """The declared partitions: name, position, expression and bound text."""
    rows = [(r.name, i + 1, expression, "MAXVALUE" if r.upper is None else str(r.upper))
            for i, r in enumerate(ranges)]
    return spark.createDataFrame(rows, "partition_name string, partition_ordinal int, "
                                       "partition_expression string, partition_description string")


def cluster(df: DataFrame, group_by: list[str], sort_by: list[str], partitions: int | None = None) -> DataFrame:
    """Rows with equal ``group_by`` values in the same partition (file), sorted
    by ``sort_by`` inside each. Only the physical order changes."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *group_by).sortWithinPartitions(*sort_by)
