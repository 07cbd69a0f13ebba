"""Joins that Spark's DataFrame API does not offer in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL; the key columns appear once."""
    lt, rt = left.alias("_lhs"), right.alias("_rhs")
    cond = None
    for c in on:
        eq = F.col(f"_lhs.{c}").eqNullSafe(F.col(f"_rhs.{c}"))
        cond = eq if cond is None else (cond & eq)
    joined = lt.join(rt, cond, how)
    if how in ("full", "outer", "right"):
        keys = [F.coalesce(F.col(f"_lhs.{c}"), F.col(f"_rhs.{c}")).alias(c) for c in on]
    else:
        keys = [F.col(f"_lhs.{c}").alias(c) for c in on]
    rest = [F.col(f"_lhs.{c}") for c in left.columns if c not in on] + \
        [F.col(f"_rhs.{c}") for c in right.columns if c not in on]
    return joined.select(*keys, *rest)
