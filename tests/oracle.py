"""Compare a Spark result with DuckDB twin SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    eb, gb = as_bag(expected), as_bag(got)
    if eb != gb:
        missing = list((eb - gb).items())[:5]
        extra = list((gb - eb).items())[:5]
        raise AssertionError(f"{len(expected)} expected vs {len(got)} rows; missing {missing}; extra {extra}")
