"""Shares, quantiles, trends, forecasts and learned models against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.plans import estimates as est
from martkit.plans import segments as seg
from martkit.sources.tables import Tables
from tests.oracle import assert_same


def test_heavy_buyers_match_sql(spark, sf001, odd):
    assert_same(est.heavy_buyers_approx(spark, sf001), sf001, est.HEAVY_BUYERS_APPROX_SQL)
    assert_same(est.heavy_buyers_approx(spark, odd), odd, est.HEAVY_BUYERS_APPROX_SQL)


def test_quantiles_within_rank_bound(spark, odd):
    t = Tables(spark, odd)
    rows = (t.store_orders.filter(F.col("total_amount").isNotNull()).join(t.store_customers, "customer_id")
            .select("region", "total_amount").collect())
    by_region = defaultdict(list)
    for r in rows:
        by_region[r.region].append(r.total_amount)
    got = {r.region: r for r in est.order_amount_quantiles(spark, odd).collect()}
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        assert got[region].order_count == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[region], name)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_trend_matches_least_squares(spark, odd):
    t = Tables(spark, odd)
    o = (t.store_orders.filter((F.col("order_date") >= "2023-01-01") & (F.col("order_date") <= "2025-12-31")
                               & F.col("total_amount").isNotNull()).join(t.store_customers, "customer_id")
         .select("region", "order_date", "total_amount").collect())
    series = defaultdict(lambda: np.zeros(36))
    for r in o:
        series[r.region][(r.order_date.year - 2023) * 12 + r.order_date.month - 1] += float(r.total_amount)
    got = {r.region: r for r in est.region_revenue_trend(spark, odd).collect()}
    assert set(got) == set(series)
    m = np.arange(36.0)
    for region, y in series.items():
        slope, intercept = np.polyfit(m, y, 1)
        resid = y - (intercept + slope * m)
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert got[region].slope == pytest.approx(slope, rel=1e-6)
        assert got[region].intercept == pytest.approx(intercept, rel=1e-6)
        assert got[region].r2 == pytest.approx(r2, rel=1e-6)


def test_forecast_covers_every_region(spark, sf001):
    f = est.monthly_revenue_forecast(spark, sf001).collect()
    regions = {r.region for r in est.region_revenue_trend(spark, sf001).collect()}
    assert {(r.region, r.month) for r in f} == {(g, m) for g in regions for m in ("2026-01", "2026-02", "2026-03")}
    assert all(r.forecast_revenue >= 0 for r in f)


def test_segments_rank_by_amount(spark, sf001):
    s = seg.customer_value_segments(spark, sf001)
    means = s.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()
    assert [r.segment for r in means] == [1, 2, 3, 4]
    assert all(a.m >= b.m for a, b in zip(means, means[1:]))
    assert s.count() == s.select("customer_id").distinct().count()


def test_category_model_held_out_accuracy(spark, sf001):
    labelled = Tables(spark, sf001).products.filter(F.col("category").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    model = seg.product_category_model(train)
    scored = model.transform(test).join(
        train.select("category").distinct().withColumn("_known", F.lit(1)), "category")
    acc = scored.filter(F.col("_pred") == F.col("_label")).count() / scored.count()
    majority = labelled.groupBy("category").count().agg(F.max("count")).first()[0] / labelled.count()
    assert acc > majority
    out = seg.product_category_inference(spark, sf001)
    assert out.count() == Tables(spark, sf001).products.filter(F.col("category").isNull()).count()


def test_constant_revenue_has_no_r2(spark):
    rows = [("even", m, 333.33) for m in range(36)] + [("gap", m, 333.33) for m in range(35)] + [(None, 3, 0.0)]
    got = {r.region: r for r in est.linear_trend(spark.createDataFrame(rows, "region string, m int, y double"), 36).collect()}
    assert got["even"].r2 is None and got[None].r2 is None and 0 < got["gap"].r2 < 1
    assert abs(got["even"].slope) < 1e-9 and abs(got["even"].intercept - 333.33) < 1e-9
