"""History tables: versions with periods of validity, and lookups as of a moment.

A version is valid from ``valid_from`` (included) to ``valid_to`` (excluded; NULL while it is the
latest). The periods of one key leave no gap and do not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(records: DataFrame, keys: list[str], at: str, tie: str, tracked: list[str]) -> DataFrame:
    """One row per change of the ``tracked`` columns: keys, version, tracked, valid_from, valid_to.

    Records of a key follow each other by ``at``; of several at the same moment only the one with
    the highest ``tie`` counts. NULL equals NULL, so only a real change opens a version.
    """
    state = F.struct(*tracked)
    moments = records.groupBy(*keys, F.col(at).alias("valid_from")).agg(F.max_by(state, tie).alias("_state"))
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.lag("_state").over(in_order)
    opened = moments.withColumn("_new", before.isNull() | ~F.col("_state").eqNullSafe(before)).where("_new")
    return (opened.withColumns({"version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order)})
            .select(*keys, "version", "_state.*", "valid_from", "valid_to"))


def as_of(rows: DataFrame, history: DataFrame, keys: list[str], at: str, columns: list[str], bucket_days: int = 92) -> DataFrame:
    """``rows`` with the ``columns`` of the version that was valid at the moment ``at``.

    Every row comes back once; the columns are NULL if ``at`` or a key is NULL, the key is unknown,
    or the moment lies before its first version. Time is cut into buckets of ``bucket_days``. A
    version is listed in each bucket that it touches, so rows and versions meet in an equi-join on
    key and bucket, and a key with many rows or a long history spreads over its buckets.
    """
    bucket = lambda moment: F.floor(F.unix_date(F.col(moment).cast("date")) / bucket_days)
    # No version begins after this bucket, so it also takes all later moments.
    last = F.broadcast(history.agg(F.max(bucket("valid_from")).alias("_last")))
    listed = (history.crossJoin(last)
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("valid_from").alias("_valid_from"),
                      F.col("valid_to").alias("_valid_to"), *[F.col(c).alias(f"_found_{c}") for c in columns],
                      F.explode(F.sequence(bucket("valid_from"), F.coalesce(bucket("valid_to"), F.col("_last")))).alias("_bucket")))
    moment = F.col(at).cast("timestamp_ntz")
    found = ((F.least(bucket(at), "_last") == F.col("_bucket")) & (F.col("_valid_from") <= moment)
             & (F.col("_valid_to").isNull() | (F.col("_valid_to") > moment)))
    for k in keys:
        found &= F.col(k) == F.col(f"_{k}")
    return rows.crossJoin(last).join(listed, found, "left").select(*rows.columns, *[F.col(f"_found_{c}").alias(c) for c in columns])
