"""Approximate reports against exact answers computed by DuckDB: distinct
counts within 5%, quantiles within 1% of the group size in rank."""

import bisect
import os
from collections import defaultdict

import pytest

from lendwatch import reports
from lendwatch.operators import sql_text

from helpers import duck_rows

DATASETS = ["sf0.01", "odd"]


def _close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 1e-9


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_callers_within_five_percent(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(tables, sql_text("distinct_callers_exact"))[1]}
    got = {r["call_date"]: (r["callers"], r["calls"]) for r in reports.approx_distinct_callers(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (callers, calls) in got.items():
        assert _close(callers, exact[day][0]), day
        assert calls == exact[day][1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_customers_by_store_within_five_percent(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(tables, sql_text("customers_by_store_exact"))[1]}
    got = {r["store"]: (r["customers"], r["loans"]) for r in reports.approx_customers_by_store(spark, tables).collect()}
    assert set(got) == set(exact)
    for store, (customers, loans) in got.items():
        assert _close(customers, exact[store][0]), store
        assert loans == exact[store][1]


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    slack = max(1.0, 0.01 * n)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return lo - slack <= target <= hi + slack


def _groups(rows):
    out = defaultdict(list)
    for key, v in rows:
        if v is not None:
            out[key].append(v)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_wait_quantiles_by_rank(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    values = _groups(duck_rows(tables, sql_text("wait_values_numeric"))[1])
    rows = reports.approx_wait_quantiles(spark, tables).collect()
    assert {r["call_date"] for r in rows} == set(values)
    for r in rows:
        vals = values[r["call_date"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9), r


@pytest.mark.parametrize("dataset", DATASETS)
def test_balance_quartiles_by_rank(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    raw = duck_rows(tables, sql_text("balance_quantiles_values"))[1]
    values = _groups(raw)
    months = {m for m, _ in raw}
    rows = reports.approx_balance_quantiles(spark, tables).collect()
    assert {r["month"] for r in rows} == months
    for r in rows:
        vals = values.get(r["month"], [])
        assert r["n"] == len(vals)
        if vals:
            for col, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
                assert _rank_ok(vals, r[col], q), (r, col)
