"""Incremental sales load: DuckDB twin SQL, replays, resumes and edge cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.operators import loading as ld
from martkit.plans import sales_load as sl
from martkit.sources.tables import STAGING_SALES_SCHEMA
from tests.oracle import assert_same

CASES = [
    (sl.incremental_sales_load, sl.INCREMENTAL_SALES_LOAD_SQL),
    (sl.loaded_customer_dimension, sl.LOADED_CUSTOMER_DIMENSION_SQL),
    (sl.loaded_product_dimension, sl.LOADED_PRODUCT_DIMENSION_SQL),
    (sl.loaded_sales_summary, sl.LOADED_SALES_SUMMARY_SQL),
    (sl.staged_line_outcomes, sl.STAGED_LINE_OUTCOMES_SQL),
    (sl.load_report_after_restart, sl.LOAD_REPORT_AFTER_RESTART_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, STAGING_SALES_SCHEMA)


T1 = dt.datetime(2025, 1, 1, 2, 0)
T2 = dt.datetime(2025, 1, 2, 2, 0)


def _batch_rows():
    # Made-up sales lines for the test.
    d = dt.date(2025, 1, 1)
    return [
        # batch 10: a new sale twice (first keys, last measures), a zero quantity, a NULL quantity
        (1, "ann", "lamp", 1, Decimal("2.00"), d, 10, 1, T1),
        (1, "bob", "desk", 5, Decimal("3.00"), d, 10, 2, T1),
        (2, "cy", "lamp", 0, Decimal("1.00"), d, 10, 3, T1),
        (3, "cy", "Lamp", None, Decimal("1.00"), d, 10, 4, T1),
        # batch 11: sale 1 again with a new customer and a NULL price
        (1, "dee", "desk", 7, None, d, 11, 1, T2),
        (4, "ACME", None, 1, Decimal("1.00"), d, 11, 2, T2),
    ]


def test_upsert_keys_and_measures(spark, scratch_dir):
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"))
    sl.load_lines(wh, _lines(spark, _batch_rows()))
    fact = {r.sale_id: r for r in wh.fact.collect()}
    cust = {r.customer_name: r.customer_id for r in wh.dim_customer.collect()}
    prod = {r.product_name: r.product_id for r in wh.dim_product.collect()}
    assert cust == {"Ann": 1, "Bob": 2, "Cy": 3, "Acme": 4, "Dee": 5}
    assert prod == {"Desk": 1, "Lamp": 2}
    assert set(fact) == {1, 3}
    assert (fact[1].customer_id, fact[1].product_id) == (cust["Ann"], prod["Lamp"])
    assert (fact[1].quantity, fact[1].price, fact[1].total_amount) == (7, None, None)
    assert fact[3].quantity is None and fact[3].total_amount is None
    report = {r.batch_id: (r.total_records, r.total_sales) for r in wh.report.collect()}
    assert report == {10: (2, Decimal("15.00")), 11: (2, None)}


def test_replay_and_new_member(spark, scratch_dir):
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"))
    rows = _batch_rows()
    sl.load_lines(wh, _lines(spark, rows[:4]))
    before = sorted(tuple(r) for r in wh.dim_customer.collect())
    sl.load_lines(wh, _lines(spark, rows[:4]))  # the same batch again changes nothing
    assert sorted(tuple(r) for r in wh.dim_customer.collect()) == before
    sl.load_lines(wh, _lines(spark, rows))
    keys = {r.customer_name: r.customer_id for r in wh.dim_customer.collect()}
    assert keys["Acme"] == 4 and keys["Dee"] == 5 and keys["Ann"] == 1
    one_pass = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh2"))
    sl.load_lines(one_pass, _lines(spark, rows))
    assert sorted(map(tuple, one_pass.fact.collect())) == sorted(map(tuple, wh.fact.collect()))


def test_rerun_resumes(spark, sf001, scratch_dir):
    wh_dir = os.path.join(scratch_dir, "wh")
    first = sorted(map(tuple, sl.incremental_sales_load(spark, sf001, wh_dir).collect()))
    again = sorted(map(tuple, sl.incremental_sales_load(spark, sf001, wh_dir).collect()))
    assert first == again
    wh = sl.SalesWarehouse(spark, wh_dir)
    assert wh.staging.count() == 0
    assert wh.ledger.count() == wh.ledger.select("batch_id").distinct().count()


def test_keys_do_not_depend_on_the_number_of_partitions(spark, sf001, scratch_dir):
    expected = sorted(map(tuple, sl.loaded_customer_dimension(spark, sf001, os.path.join(scratch_dir, "a")).collect()))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = sorted(map(tuple, sl.loaded_customer_dimension(spark, sf001, os.path.join(scratch_dir, "b")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert got == expected


@pytest.mark.parametrize("table", ["dim_product", "load_figures", "fact_sales", "load_ledger"])
def test_a_load_stopped_before_any_table_is_resumed_exactly(spark, scratch_dir, monkeypatch, table):
    rows = _batch_rows()
    expected = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "ok"))
    sl.load_lines(expected, _lines(spark, rows))
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "stopped"))

    def stop_at(real):
        def write(rows, path=None):
            if table in (path or wh.facts.path):
                raise RuntimeError("stopped")
            return real(rows, path) if path else real(rows)
        return write

    with monkeypatch.context() as m:
        m.setattr(sl, "publish", stop_at(sl.publish))
        m.setattr(wh.facts, "replace", stop_at(wh.facts.replace))
        with pytest.raises(RuntimeError):
            sl.load_lines(wh, _lines(spark, rows[:4]))
    sl.load_lines(wh, _lines(spark, rows))
    for name in ("report", "fact"):
        assert sorted(map(str, getattr(wh, name).collect())) == sorted(map(str, getattr(expected, name).collect()))


def test_a_load_leaves_other_ranges_of_the_fact_alone(spark, scratch_dir):
    d = dt.date(2025, 1, 1)
    line = lambda sale, batch, at: (sale, "ann", "lamp", batch, Decimal("2.00"), d, batch, 1, at)
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"), range_width=100)
    files = lambda: {os.path.join(p, f) for p, _, fs in os.walk(wh.facts.path) for f in fs if f.endswith(".parquet")}
    sl.load_lines(wh, _lines(spark, [line(5, 1, T1), line(105, 2, T1), line(205, 3, T1)]))
    before = files()
    sl.load_lines(wh, _lines(spark, [line(105, 4, T2), line(106, 5, T2)]))
    assert len(before & files()) == 2 and len(files()) == 3
    assert {r.sale_id: r.quantity for r in wh.fact.collect()} == {5: 1, 105: 4, 106: 5, 205: 3}


def test_a_load_moves_its_lines_once(spark, scratch_dir):
    # Lines made up for the test: each sale is corrected by the second batch.
    lines = spark.range(20_000).selectExpr(
        "id % 10000 as sale_id", "'ann' as customer_name", "'lamp' as product_name", "cast(id % 7 + 1 as int) as quantity",
        "cast(2 as decimal(10,2)) as price", "date'2025-01-01' as sale_date", "id div 10000 as batch_id",
        "cast(id % 10000 as int) as line_no", "cast(timestamp_seconds(id div 10000) as timestamp_ntz) as loaded_at")
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"))
    batches = ld.numbered_batches(lines)
    kept = lines.join(batches, ["batch_id", "loaded_at"])
    dims = [spark.createDataFrame([(1, n)], f"{c}_id long, {c}_name string") for c, n in (("customer", "ann"), ("product", "lamp"))]
    steps = ld.sale_steps(kept, *dims, wh.facts.read()).checkpoint()
    none = spark.createDataFrame([(0, 0, Decimal(0))], "records long, priced long, sales decimal(18,2)")
    sales = lambda plan: [x for x in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x and "sale_id" in x]
    assert not sales(ld.next_fact(steps)) + sales(ld.fact_changes(steps, batches)) + sales(ld.batch_figures(steps, batches, none))
    assert ld.next_fact(steps).count() == 10_000 and ld.fact_changes(steps, batches).count() == 20_000


def test_first_places_come_from_one_read_and_skip_what_is_missing(spark):
    lines = spark.createDataFrame(
        [("Ann", "Lamp", 7, 2), ("Ann", "Desk", 12, 1), ("Bob", None, 25, 1), (None, "Lamp", 8, 3), ("Ann", "Lamp", 7, 2)],
        "customer_name string, product_name string, sale_id long, place int")
    reads = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Scan ")
    firsts = ld.first_places(lines, F.floor(F.col("sale_id") / 10))
    assert reads(firsts) == 1
    found = lambda c: sorted((r[c], r.place) for r in firsts.where(f"{c} is not null").collect())
    assert found("customer_name") == [("Ann", 1), ("Bob", 1)]
    assert found("product_name") == [("Desk", 1), ("Lamp", 2)]
    assert found("key_range") == [(0, 2), (1, 1)]  # Bob's line names no product, so its range is left alone


def test_a_load_reads_its_lines_a_few_times_only(spark, scratch_dir):
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    rows = _batch_rows()
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), STAGING_SALES_SCHEMA)
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"))
    sl.load_lines(wh, lines)
    assert wh.fact.count() == 2
    # For the list of batches, for names and ranges, and twice to move the lines into sampled ranges of sale_id.
    assert reads.value <= 4 * len(rows)


def test_a_load_skips_what_is_applied_and_keeps_lines_without_a_batch(spark, scratch_dir, monkeypatch):
    # Made-up lines: the batches of _batch_rows, and a sale whose batch is unknown.
    stored = os.path.join(scratch_dir, "lines")
    _lines(spark, [*_batch_rows(), (9, "eve", "lamp", 1, Decimal("4.00"), None, None, 1, T2)]).write.parquet(stored)
    lines = spark.read.schema(STAGING_SALES_SCHEMA).parquet(stored)
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"))
    sl.load_lines(wh, lines.where("batch_id = 10"))
    plans, real = [], ld.first_places
    monkeypatch.setattr(ld, "first_places", lambda kept, r: plans.append(kept._jdf.queryExecution().executedPlan().toString()) or real(kept, r))
    sl.load_lines(wh, lines, batches=lines.select("batch_id", "loaded_at").distinct())
    assert len(plans) == 1 and "GreaterThanOrEqual(batch_id,11)" in plans[0]
    assert {r.sale_id: (r.quantity, r.price) for r in wh.fact.collect()} == {
        1: (7, None), 3: (None, Decimal("1.00")), 9: (1, Decimal("4.00"))}
    assert {r.customer_name for r in wh.dim_customer.collect()} == {"Ann", "Bob", "Cy", "Acme", "Dee", "Eve"}


def test_lines_that_move_to_their_customer_carry_no_product_name(spark):
    lines = spark.createDataFrame([("Ann", "Lamp", 1, 1, 1, 2, Decimal("3.00"), None), ("Bob", None, 2, 1, 2, 1, Decimal("1.00"), None)],
                                  "customer_name string, product_name string, sale_id long, place int, line_no int, quantity int, price decimal(10,2), sale_date date")
    customers = spark.createDataFrame([(5, "Ann"), (6, "Bob")], "customer_id long, customer_name string")
    products = spark.createDataFrame([(7, "Lamp")], "product_id long, product_name string")
    steps = ld.sale_steps(lines, customers.hint("merge"), F.broadcast(products), spark.createDataFrame([], ld.FACT_SALES_SCHEMA))
    plan = steps._jdf.queryExecution().executedPlan().toString().splitlines()
    moved = [below for line, below in zip(plan, plan[1:]) if "hashpartitioning(customer_name" in line and "quantity" in below]
    assert len(moved) == 1 and "product_id" in moved[0] and "product_name" not in moved[0]
    assert [(r.sale_id, r["keys"].customer_id, r["keys"].product_id) for r in steps.collect()] == [(1, 5, 7)]
