"""Hard negatives against a brute-force search over small rows."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, v array<long>, kind string"


def expected(rows, anchors, positives=5, negatives=10, low=30, high=90):
    rows = [r for r in {r[0]: r for r in rows}.values() if r[1] is not None and r[2] and None not in r[2]]
    out = []
    for a in rows:
        if a[0] not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in rows if r[0] != a[0] and len(r[2]) == len(a[2]))
        for s, i, _ in [x for x in scored if x[2] == a[1]][:positives]:
            fits = [x for x in scored if x[2] != a[1] and low * -s <= 100 * -x[0] <= high * -s][:negatives]
            out += [(a[0], i, n + 1, x[1], -s, -x[0]) for n, x in enumerate(fits)]
    return sorted(out)


def made(n: int, seed: int = 1):
    """Vectors made up for the test: many repeat one vector, so that scores tie."""
    rng = np.random.default_rng(seed)
    return [(i, int(rng.integers(3)), [3] * 9 if i % 3 == 0 else rng.integers(-9, 12, 9).tolist(), "x") for i in range(n)]


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 47, 65), (130, 64, 70), (5, 200, 300)])
def test_strassen_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(2)
    for top in (200, 1 << 28):
        a, b = rng.integers(-top, top, (m, k)), rng.integers(-top, top, (k, n))
        assert np.array_equal(hn.strassen(a, b), a @ b)


def test_equals_brute_force_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hn, "COLUMNS", 7)
    rows = made(400) + [(1000, None, [1] * 9, "x"), (1001, 1, None, "x"), (1002, 1, [1, None] * 4, "x"), (1003, 1, [], "x"),
                        (1004, 1, [5, 5], "x"), (1006, 1, [4, 4], "x"), (1008, 2, [4, 3], "x")]
    df = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5)
    got = hn.hard_negatives(df, df.where("vec_id % 8 = 0"))
    assert sorted(map(tuple, got.collect())) == expected(rows, {r[0] for r in rows if r[0] % 8 == 0})


def test_other_bounds_and_no_rows(spark):
    rows = made(60, 4)
    df = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(df, df.where("vec_id < 9"), positives=2, negatives=3, window=(0, 100))
    assert sorted(map(tuple, got.collect())) == expected(rows, set(range(9)), 2, 3, 0, 100)
    assert hn.hard_negatives(df, df.where("false")).count() == 0
    assert hn.hard_negatives(df.where("false"), df.where("false")).count() == 0
