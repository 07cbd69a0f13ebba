"""Dimensional modelling: calendar dimension, keyed dimensions, snowflake splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import date_key
from martkit.operators.numbering import number_rows


def calendar_dimension(dates: DataFrame, date_col: str) -> DataFrame:
    """One row per distinct non-null date: date_key (yyyymmdd), full_date, year,
    quarter, month, day and the full English weekday name."""
    d = F.col("full_date")
    return (dates.select(F.col(date_col).alias("full_date")).filter(d.isNotNull()).distinct()
            .select(date_key(d).alias("date_key"), d,
                    F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day"), F.date_format(d, "EEEE").alias("weekday")))


def keyed_dimension(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` as column ``key``, placed first."""
    numbered = number_rows(rows, order, name=key)
    return numbered.select(key, *[c for c in rows.columns])


def split_out(rows: DataFrame, columns: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Move ``columns`` into their own dimension keyed 1, 2, ... ascending,
    NULLs first (NULL is a member). Returns (child dimension, parent rows with
    ``key`` in place of the columns). Joining back, NULL matching NULL,
    restores the columns."""
    members = rows.select(*columns).distinct()
    child = keyed_dimension(members, key, [F.col(c).asc_nulls_first() for c in columns])
    cond = None
    for c in columns:
        eq = rows[c].eqNullSafe(child[c])
        cond = eq if cond is None else (cond & eq)
    parent = rows.join(child, cond, "left").select(*[rows[c] for c in rows.columns if c not in columns], child[key])
    return child, parent
