"""Hierarchy walks and identity groups against recursive SQL and a brute-force union-find."""

from __future__ import annotations

import random
import re

import pytest

from martkit.operators.graph import components
from martkit.plans import hierarchy as hy
from martkit.plans import identity as ident
from tests.oracle import assert_same

CASES = [
    (hy.employee_reporting_chain, hy.EMPLOYEE_REPORTING_CHAIN_SQL),
    (hy.manager_span_of_control, hy.MANAGER_SPAN_OF_CONTROL_SQL),
    (hy.team_sales_rollup, hy.TEAM_SALES_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_twin(spark, sf001, odd, query, sql):
    assert_same(query(spark, sf001), sf001, sql)
    assert_same(query(spark, odd), odd, sql)


def test_cycle_stops_before_repeating(spark, scratch_dir):
    rows = [(1, "a", 2, None), (2, "b", 3, None), (3, "c", 1, None), (4, "d", 4, None), (5, "e", 99, None), (6, "f", 5, None)]
    spark.createDataFrame(rows, "employee_id long, employee_name string, manager_id long, hire_date date") \
        .write.parquet(f"{scratch_dir}/employees.parquet")
    got = {(r.employee_id, r.manager_id, r.depth) for r in hy.employee_reporting_chain(spark, scratch_dir).collect()}
    assert got == {(1, 2, 1), (1, 3, 2), (2, 3, 1), (2, 1, 2), (3, 1, 1), (3, 2, 2), (6, 5, 1)}


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for row_id, cid, email, phone in rows:
        find(row_id)
        keys = [("c", cid)]
        if email is not None and email.strip(" ").lower() != "":
            keys.append(("e", email.strip(" ").lower()))
        digits = re.sub(r"[^0-9]", "", phone) if phone is not None else ""
        if len(digits) >= 8:
            keys.append(("p", digits))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(row_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = row_id
    groups = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g}


def test_identity_groups_match_duckdb_twin(spark, sf001, odd):
    assert_same(ident.customer_identity_groups(spark, sf001), sf001, ident.CUSTOMER_IDENTITY_GROUPS_SQL)
    assert_same(ident.customer_identity_groups(spark, odd), odd, ident.CUSTOMER_IDENTITY_GROUPS_SQL)


def test_identity_groups_match_union_find(spark, odd):
    from martkit.sources.tables import Tables
    stg = Tables(spark, odd).stg_customers.select("row_id", "customer_id", "email", "phone").collect()
    expected = _union_find([tuple(r) for r in stg])
    got = {r.row_id: (r.group_id, r.group_size) for r in ident.customer_identity_groups(spark, odd).collect()}
    assert got == expected


def test_long_chain_in_random_order_is_one_group(spark):
    order = random.Random(3).sample(range(1000), 1000)
    links = [(r, str(k)) for i, r in enumerate(order) for k in (i, i + 1)]
    got = components(spark.range(1000), "id", spark.createDataFrame(links, "id long, key string")).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
