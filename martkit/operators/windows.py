"""Time-series windows over per-period totals: running total, moving average,
previous value. Each runs on already aggregated rows, partitioned by series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.money import TOTAL, cents, exact_mean_double


def running_total(df: DataFrame, series: list[str], order: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` from the series' first row up to this one (NULLs skipped)."""
    w = Window.partitionBy(*series).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w).cast(TOTAL))


def moving_average(df: DataFrame, series: list[str], order: str, value: str, out: str,
                   rows_before: int = 2) -> DataFrame:
    """Mean of the non-null ``value`` in this row and ``rows_before`` rows before it.

    Rows, not calendar periods: a gap in the series is not filled. The mean of
    the two-place decimal values is exact, rounded to 6 places, as a double.
    """
    w = Window.partitionBy(*series).orderBy(order).rowsBetween(-rows_before, 0)
    s = F.sum(cents(value)).over(w)
    c = F.count(value).over(w)
    return df.withColumn(out, exact_mean_double(s, c))


def previous_value(df: DataFrame, series: list[str], order: str, value: str, out: str) -> DataFrame:
    """``value`` of the previous row in the series; NULL for the first."""
    w = Window.partitionBy(*series).orderBy(order)
    return df.withColumn(out, F.lag(value).over(w))
