"""Distributed numbering and ranking agree with a single-task window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators.numbering import number_rows, rank_rows


def _table(spark):
    # Totals with ties and NULLs, spread over many partitions.
    rows = [(i, f"p{i % 37}", None if i % 11 == 0 else (i * 7919) % 50) for i in range(2000)]
    return spark.createDataFrame(rows, "id long, name string, total int").repartition(7)


def test_number_rows_distributed_matches_window(spark):
    df = _table(spark)
    order = [F.col("total").desc_nulls_last(), F.col("id").asc()]
    single = {r.id: r.n for r in df.select("id", (F.row_number().over(Window.orderBy(*order)) + 4).alias("n")).collect()}
    spread = {r.id: r.n for r in number_rows(df, order, "n", start=5, partitions=5).collect()}
    assert single == spread
    assert sorted(single.values()) == list(range(5, 2005))


def test_rank_rows_matches_window_functions(spark):
    df = _table(spark)
    got = rank_rows(df, F.col("total"), [F.col("id").asc()])
    w = Window.orderBy(F.col("total").desc_nulls_last())
    ref = df.select("id", F.row_number().over(Window.orderBy(F.col("total").desc_nulls_last(), "id")).alias("rn"),
                    F.rank().over(w).alias("rk"), F.dense_rank().over(w).alias("dr"))
    expected = {r.id: (r.rn, r.rk, r.dr) for r in ref.collect()}
    assert {r.id: (r.row_num, r.rank_num, r.dense_rank_num) for r in got.collect()} == expected


def test_grouped_numbering_and_rank_match_windows(spark):
    rows = [(None if i % 13 == 0 else f"m{i % 3}", i, None if i % 17 == 0 else (i * 31) % 20) for i in range(3000)]
    df = spark.createDataFrame(rows, "month string, id long, total int").repartition(5)
    got = rank_rows(df, F.col("total"), [F.col("id").asc()], group=["month"])
    w = Window.partitionBy("month").orderBy(F.col("total").desc_nulls_last())
    ref = df.select("id", F.row_number().over(Window.partitionBy("month").orderBy(F.col("total").desc_nulls_last(), "id")).alias("rn"),
                    F.rank().over(w).alias("rk"), F.dense_rank().over(w).alias("dr"))
    expected = {r.id: (r.rn, r.rk, r.dr) for r in ref.collect()}
    assert {r.id: (r.row_num, r.rank_num, r.dense_rank_num) for r in got.collect()} == expected


def test_ranks_of_values_that_span_many_partitions(spark):
    # One value holds most rows, so its ties run over several partitions, between values that fill none.
    values = [1] * 40 + [5] * 900 + [7, 8] + [None] * 500
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int").repartition(6)
    for descending in (True, False):
        got = rank_rows(df, F.col("v"), [F.col("id").asc()], descending=descending, partitions=9)
        w = Window.orderBy(F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last())
        ref = df.select("id", F.rank().over(w).alias("rk"), F.dense_rank().over(w).alias("dr"))
        assert {(r.id, r.rank_num, r.dense_rank_num) for r in got.collect()} == {tuple(r) for r in ref.collect()}
