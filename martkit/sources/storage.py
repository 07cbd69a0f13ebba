"""Versioned Parquet tables: publish a new version, read the newest complete one.

Parquet has no in-place update, so every change to a warehouse table computes
the table's next state and writes it as a new version folder ``v000001``,
``v000002``, ... under the table folder. Spark writes a ``_SUCCESS`` marker
only after all files of a write are committed, so readers take the newest
version that has the marker: they never see a half-written table, and the
previous version stays readable until the next one is complete. A table that
only grows is read as all its versions together, so each adds just new rows.

A table that is updated in places is partitioned by a range of its key, and
Spark replaces only the partitions that a write holds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import join_path

_VERSION = re.compile(r"^v(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of the table that finished writing, ascending."""
    fs, p, jvm = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return join_path(table_dir, f"v{versions[-1]:06d}") if versions else None


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest complete version of a table, or None if it has none yet."""
    path = current_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, in a form that Spark knows to be empty: a join with it moves no data."""
    return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def read_or_empty(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    df = read_current(spark, table_dir, schema)
    return df if df is not None else empty_table(spark, schema)


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
            sort_within: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table and return its folder.

    The write goes to a version folder that no reader uses yet; the version
    becomes current only once Spark has committed it.
    """
    spark = df.sparkSession
    fs, _, _ = _fs(spark, table_dir)
    versions = committed_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    # A folder left by a failed write has no _SUCCESS marker: skip its number.
    while fs.exists(_fs(spark, join_path(table_dir, f"v{nxt:06d}"))[1]):
        nxt += 1
    target = join_path(table_dir, f"v{nxt:06d}")
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def publish_and_read(df: DataFrame, table_dir: str, **kwargs) -> DataFrame:
    """Publish ``df`` and return the stored version, which cuts the lineage."""
    path = publish(df, table_dir, **kwargs)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not kwargs.get("partition_by") \
        else df.sparkSession.read.parquet(path)


def read_all_versions(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Every row ever published to a table whose versions hold new rows only."""
    paths = [join_path(table_dir, f"v{n:06d}") for n in committed_versions(spark, table_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else empty_table(spark, schema)


class RangedTable:
    """A Parquet table partitioned by ranges of an integer key, ``width`` keys each.

    A write replaces the ranges that its rows fall in and leaves the files of all others alone.
    Choose ``width`` so that a range stays within a few hundred megabytes.
    """

    RANGE = "key_range"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, width: int):
        self.spark, self.path, self.schema, self.width = spark, path, schema, width

    def range_of(self, key: str) -> Column:
        return F.floor(F.col(key) / self.width)

    def read(self, ranges: list[int] | None = None) -> DataFrame:
        """All rows, or those of some ranges only, with the column ``key_range``."""
        schema = T.StructType([*self.schema.fields, T.StructField(self.RANGE, T.LongType())])
        if not path_exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(self.path)
        return rows if ranges is None else rows.where(F.col(self.RANGE).isin(ranges))

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows``, which carry ``key_range``, as the whole content of their ranges.

        Every task writes a file for each range it holds, so rows should already lie in few tasks a range.
        """
        (rows.select(*self.schema.names, self.RANGE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.RANGE).parquet(self.path))
