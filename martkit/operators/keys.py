"""Surrogate keys: consecutive numbers above the dimension's current maximum.

Keys follow a caller-given total order (for example first appearance, then
name), never arrival order inside Spark, so a rerun assigns the same keys.
Numbering is distributed (``number_rows``); existing keys are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.numbering import number_rows


def max_key(dim: DataFrame, key: str) -> int:
    """Current largest key of a dimension, 0 when it is empty."""
    value = dim.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(members: DataFrame, order: list[Column], key: str, above: int = 0) -> DataFrame:
    """Number ``members`` above+1, above+2, ... in ``order`` as column ``key``."""
    return number_rows(members, order, name=key, start=above + 1)


def insert_ignore(dim: DataFrame, candidates: DataFrame, natural_key: str, key: str,
                  order: list[Column]) -> DataFrame:
    """New members only: candidates whose natural key is not yet in ``dim``
    (NULL keys skipped), keyed above the dimension's maximum in ``order``.

    ``candidates`` must have one row per natural key.
    """
    unseen = (candidates.filter(F.col(natural_key).isNotNull())
              .join(dim.select(natural_key), natural_key, "left_anti"))
    return assign_keys(unseen, order, key, above=max_key(dim, key))
