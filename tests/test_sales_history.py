"""The change feed of the sales fact, restated months, the sales cube and reports over stored layouts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from martkit.plans import layout, sales_cube
from martkit.plans import sales_load as sl
from martkit.sources.tables import STAGING_SALES_SCHEMA, Tables
from tests.oracle import assert_same

CASES = [
    (sl.sales_fact_change_feed, sl.SALES_FACT_CHANGE_FEED_SQL),
    (sl.monthly_sales_restatement, sl.MONTHLY_SALES_RESTATEMENT_SQL),
    (sales_cube.sales_cube_build, sales_cube.SALES_CUBE_BUILD_SQL),
    (layout.region_category_sales_layouts, layout.REGION_CATEGORY_SALES_LAYOUTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)


JAN, FEB = dt.date(2025, 1, 31), dt.date(2025, 2, 1)


def _lines():
    # Made-up sales lines for the test: three batches, the last of which corrects earlier sales.
    at = lambda month, day: dt.datetime(2025, month, day)
    line = lambda sale, who, quantity, day, batch, no, loaded: (sale, who, "lamp", quantity, Decimal("2.00"), day, batch, no, loaded)
    return [
        line(1, "ann", 1, JAN, 1, 1, at(1, 31)), line(2, "bob", 2, JAN, 1, 2, at(1, 31)),
        line(3, "cy", 3, JAN, 2, 1, at(2, 1)), line(1, "ann", 1, JAN, 2, 2, at(2, 1)),
        line(2, "dee", 2, FEB, 3, 1, at(2, 9)), line(3, "cy", None, JAN, 3, 2, at(2, 9)), line(4, "cy", 5, None, 3, 3, at(2, 9)),
    ]


def _dec(value):
    return None if value is None else Decimal(value)


CHANGES = [(1, 1, 1, "insert", 1, 2, None), (1, 1, 2, "insert", 2, 4, None), (2, 2, 3, "insert", 3, 6, None),
           (3, 3, 2, "update", 2, 4, 4), (3, 3, 3, "update", 3, None, 6), (3, 3, 4, "insert", 3, 10, None)]


def _shown(wh):
    rows = wh.changes.select("batch_id", "load_no", "sale_id", "change", "customer_id", "total_amount", "old_total_amount").collect()
    return sorted(map(tuple, rows), key=lambda r: r[:3])


def test_changes_by_hand_in_one_load_or_several(spark, scratch_dir):
    expected = [(*c[:5], _dec(c[5]), _dec(c[6])) for c in CHANGES]
    lines = spark.createDataFrame(_lines(), STAGING_SALES_SCHEMA)
    for name, steps in (("one", [3]), ("several", [1, 2, 2, 3])):
        wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, name), keep_changes=True)
        for last in steps:
            sl.load_lines(wh, lines.where(f"batch_id <= {last}"))
        assert _shown(wh) == expected


@pytest.mark.parametrize("table", ["load_figures", "fact_changes", "fact_sales", "load_ledger"])
def test_a_stopped_load_neither_loses_nor_repeats_changes(spark, scratch_dir, monkeypatch, table):
    lines = spark.createDataFrame(_lines(), STAGING_SALES_SCHEMA)
    wh = sl.SalesWarehouse(spark, os.path.join(scratch_dir, "wh"), keep_changes=True)
    sl.load_lines(wh, lines.where("batch_id = 1"))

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
            sl.load_lines(wh, lines.where("batch_id <= 2"))
    assert {r[0] for r in _shown(wh)} == {1}
    sl.load_lines(wh, lines)
    assert _shown(wh) == [(*c[:5], _dec(c[5]), _dec(c[6])) for c in CHANGES]


def test_restated_months_by_hand(spark, scratch_dir):
    spark.createDataFrame(_lines(), STAGING_SALES_SCHEMA).write.parquet(scratch_dir + "/staging_sales.parquet")
    got = sorted(map(tuple, sl.monthly_sales_restatement(spark, scratch_dir, scratch_dir + "/wh").collect()))
    # January is reported after batch 2; then one sale moves to February and another loses its amount.
    assert got == [("2025-01", 3, Decimal(12), 2, Decimal(2), Decimal(-10)), ("2025-02", 1, Decimal(4), 1, Decimal(4), Decimal(0))]


def test_cube_counts_buyers_by_short_keys(spark, odd):
    t = Tables(spark, odd)
    cube = sales_cube.sales_cube(t.store_orders, t.store_customers, t.products)
    expansions = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand [" in line]
    # The plan lists the later step, which adds the places, first.
    assert len(expansions) == 2 and "city" in expansions[0] and "city" not in expansions[1]
