"""Small cases for the semantic choices: exact money rounding, ties in ranks,
gaps in monthly series, range routing and the two forms of a full join."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.functions.money import div_round_half_away, exact_mean_double, percent_change
from martkit.operators.layout import RangePartition, range_label
from martkit.operators.ranking import top_n_per_group
from martkit.operators.windows import moving_average, previous_value


def test_percent_change_rounds_once_half_away_from_zero(spark):
    rows = [("1.00", "0.00"), ("130.00", "100.00"), ("1500.00", "2300.00"), (None, "5.00"), ("5.00", None),
            ("102.345", "100.00")]
    df = spark.createDataFrame(rows, "c string, p string").select(
        F.col("c").cast("decimal(18,2)").alias("c"), F.col("p").cast("decimal(18,2)").alias("p"))
    got = [r[0] for r in df.select(percent_change("c", "p")).collect()]
    assert got == [None, Decimal("30.00"), Decimal("-34.78"), None, None, Decimal("2.35")]


def test_integer_rounding_and_exact_mean(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(div_round_half_away("n", "d")).collect()] == [3, -3, 2, -2, None]
    mean = spark.createDataFrame([(469, 2)], "s long, c long").select(exact_mean_double("s", "c")).first()[0]
    assert mean == 2.345


def test_rank_ties_keep_every_row_up_to_n(spark):
    df = spark.createDataFrame([("r", t) for t in (9, 8, 7, 7, 6)], "g string, t int")
    got = top_n_per_group(df, ["g"], [F.col("t").desc()], 3, "rnk").orderBy(F.desc("t")).collect()
    assert [(r.t, r.rnk) for r in got] == [(9, 1), (8, 2), (7, 3), (7, 3)]


def test_series_reach_across_missing_months(spark):
    df = spark.createDataFrame([("Laptop", "2025-01", "1000.00"), ("Laptop", "2025-04", "2300.00"),
                                ("Laptop", "2025-05", "1500.00")], "p string, m string, v string") \
        .withColumn("v", F.col("v").cast("decimal(18,2)"))
    prev = {r.m: r.prev for r in previous_value(df, ["p"], "m", "v", "prev").collect()}
    assert prev == {"2025-01": None, "2025-04": Decimal("1000.00"), "2025-05": Decimal("2300.00")}
    avg = {r.m: r.avg for r in moving_average(df, ["p"], "m", "v", "avg").collect()}
    assert avg == {"2025-01": 1000.0, "2025-04": 1650.0, "2025-05": 1600.0}


def test_range_routing(spark):
    ranges = [RangePartition("p_old", 2025), RangePartition("p_2025", 2026), RangePartition("p_max", None)]
    df = spark.createDataFrame([(2019,), (2025,), (2030,)], "y int")
    assert [r[0] for r in df.select(range_label(F.col("y"), ranges)).collect()] == ["p_old", "p_2025", "p_max"]


def test_union_form_doubles_matches_full_join_does_not(spark, scratch_dir):
    from martkit.plans.order_reports import customer_employee_full_join, customer_employee_union_all
    from martkit.sources.tables import SCHEMAS
    # Made-up people for the test: ids 1 and 2 on the customer side, 2 and 3 on the employee side.
    c = [(1, "Ann", None, None, None, None, None, None), (2, "Bob", None, None, None, None, None, None)]
    e = [(2, "Cy", None, dt.date(2020, 1, 1)), (3, "Dee", None, dt.date(2021, 1, 1))]
    spark.createDataFrame(c, SCHEMAS["store_customers"]).write.parquet(f"{scratch_dir}/store_customers.parquet")
    spark.createDataFrame(e, SCHEMAS["employees"]).write.parquet(f"{scratch_dir}/employees.parquet")
    assert customer_employee_union_all(spark, scratch_dir).count() == 4
    assert customer_employee_full_join(spark, scratch_dir).count() == 3
