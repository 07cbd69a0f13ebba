"""Keep one record per key: the newest by a date, ties to the lowest id.

Implemented as an aggregation (``max_by`` over an ordering struct) instead of
a ``row_number`` window: the aggregation reduces every key, including a hot
one such as all records without an email, to one row per task before the
shuffle, so no group ever has to fit into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], latest: str, lowest_id: str) -> DataFrame:
    """One row per ``keys``: the greatest ``latest`` (NULL counts as oldest),
    ties broken by the smallest ``lowest_id`` (a unique numeric column)."""
    order = F.struct(F.col(latest).isNotNull(), F.col(latest), -F.col(lowest_id))
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.max_by(row, order).alias("_kept")).select("_kept.*")
