"""Pieces of DuckDB SQL shared by the DuckDB twin queries.

DuckDB and Spark round decimal means and quotients differently, so twin
SQL computes them from integer hundredths and rounds once, halves away from
zero, exactly as the Spark side does.
"""


def mean(expr: str) -> str:
    """Mean of a two-place decimal expression, from its exact sum, as DOUBLE."""
    return f"(CAST(SUM(CAST(({expr}) * 100 AS HUGEINT)) AS DOUBLE) / NULLIF(COUNT({expr}) * 100, 0))"


def mean_window(expr: str, window: str) -> str:
    """``mean`` over a window: ``window`` is the text inside OVER (...)."""
    s = f"SUM(CAST(({expr}) * 100 AS HUGEINT)) OVER ({window})"
    return f"(CAST({s} AS DOUBLE) / NULLIF(COUNT({expr}) OVER ({window}) * 100, 0))"


def percent_change2(cur: str, prev: str) -> str:
    """(cur - prev) / prev * 100 to 2 places, halves away from zero, as DECIMAL(18,2)."""
    n = f"((CAST({cur} * 100 AS HUGEINT) - CAST({prev} * 100 AS HUGEINT)) * 10000)"
    d = f"CAST({prev} * 100 AS HUGEINT)"
    k = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return (f"(CASE WHEN {cur} IS NULL OR {prev} IS NULL OR {prev} = 0 THEN NULL "
            f"ELSE CAST(CAST({k} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END)")


MONEY_SUM = "CAST(SUM({}) AS DECIMAL(18,2))"
