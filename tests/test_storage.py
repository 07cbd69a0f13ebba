"""Versioned and ranged tables: commits, failed writes, partial rewrites."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sources.storage import RangedTable, committed_versions, publish, read_all_versions, read_current, read_or_empty

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    publish(spark.createDataFrame([(1, 10)], SCHEMA), table)
    bad = spark.range(3).select(F.col("id").alias("k"),
                                F.when(F.col("id") == 2, F.raise_error("boom")).otherwise(F.lit(1)).cast("long").alias("v"))
    with pytest.raises(Exception):
        publish(bad, table)
    assert committed_versions(spark, table) == [1]
    assert [tuple(r) for r in read_current(spark, table).collect()] == [(1, 10)]
    publish(spark.createDataFrame([(2, 20)], SCHEMA), table)
    assert [tuple(r) for r in read_current(spark, table).collect()] == [(2, 20)]


def test_only_ranges_of_the_written_rows_are_replaced(spark, scratch_dir):
    t = RangedTable(spark, os.path.join(scratch_dir, "r"), SCHEMA, 10)
    put = lambda rows: t.replace(spark.createDataFrame(rows, SCHEMA).withColumn(t.RANGE, t.range_of("k")))
    assert t.read().count() == 0
    put([(i, 1) for i in range(-10, 30)])
    # The new content may be derived from the ranges that it replaces.
    t.replace(t.read([1]).withColumn("v", F.col("v") + 1).where("k < 15"))
    got = {r.k: r.v for r in t.read().collect()}
    assert got == {k: 2 if k >= 10 and k < 15 else 1 for k in range(-10, 30) if not 15 <= k < 20}
    assert {r.k for r in t.read([-1, 7]).collect()} == set(range(-10, 0))


def test_a_growing_table_holds_all_versions(spark, scratch_dir):
    table = os.path.join(scratch_dir, "g")
    assert read_all_versions(spark, table, SCHEMA).count() == 0
    for k in (1, 2):
        publish(spark.createDataFrame([(k, k)], SCHEMA), table)
    assert sorted(r.k for r in read_all_versions(spark, table, SCHEMA).collect()) == [1, 2]


def test_join_with_a_table_not_yet_written_moves_no_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "none")
    publish(spark.range(5).select(F.col("id").alias("k"), F.col("id").alias("v")), os.path.join(scratch_dir, "rows"))
    rows = read_current(spark, os.path.join(scratch_dir, "rows"), SCHEMA)
    for none in (read_or_empty(spark, table, SCHEMA), read_all_versions(spark, table, SCHEMA), RangedTable(spark, table, SCHEMA, 10).read()):
        assert none.schema.names[:2] == SCHEMA.names and none.count() == 0
        left = rows.join(none.select("k"), "k", "left_anti")
        assert "Exchange" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 5
